"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderclock.session import written

#: An id with more than this share of all links is joined by broadcast; there are at most twice ``CROWDS`` such ids.
CROWDS = 100


def _with_lowest(links: DataFrame, count: int) -> DataFrame:
    """Links ``(v, m)`` with ``low``, the smallest ``m`` of their ``v``.

    An id may hold most of the ``count`` links.  The few ids with very many links
    are sent to the links instead of gathering those links in one task.
    """
    lowest = links.groupBy("v").agg(F.min("m").alias("low"), F.count("*").alias("links"))
    crowded = F.broadcast(lowest.filter(F.col("links") > count // CROWDS).drop("links"))
    others = lowest.filter(F.col("links") <= count // CROWDS).drop("links")
    return links.join(crowded, "v").union(links.join(crowded, "v", "left_anti").join(others, "v"))


def components(links: DataFrame, label: str) -> DataFrame:
    """The smallest id reachable from each linked id: ``(id, component_id)``.

    ``links`` has the long columns ``a`` and ``b``.  Alternating star
    contractions keep the links fewer than the ids they join and need a number
    of rounds that grows with the logarithm of the longest chain.  Each round is
    written to the shared work folder.  Ids without a link are not returned, and
    links that hold a null join nothing.
    """
    edges = written(links.filter("a != b").select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("m"))
                    .distinct(), label)
    count, seen = edges.count(), None
    while True:
        both = edges.union(edges.select(F.col("m"), F.col("v"))).toDF("v", "m")
        large = written(_with_lowest(both, count).filter("m > v").select(
            F.col("m").alias("v"), F.least("v", "low").alias("m")).distinct(), label)
        small = _with_lowest(large, count).select(F.explode(F.array(
            F.struct("v", F.col("low").alias("m")),
            F.struct(F.col("m").alias("v"), F.col("low").alias("m")))).alias("e")).select("e.*")
        edges = written(small.filter("v != m").distinct(), label)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("v", "m").cast("decimal(20,0)"))).first()
        if now == seen:
            return edges.select(F.col("v").alias("id"), F.col("m").alias("component_id")).union(
                edges.select("m", "m").distinct())
        count, seen = now[0], now
