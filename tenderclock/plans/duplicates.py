"""Records that were probably entered more than once: organisations and lots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderclock.operators.components import components
from tenderclock.session import written

WORD = r"[\p{L}\p{Nd}]+"


def _tidy(text: Column) -> Column:
    """Lower case, without white space around it and with single spaces inside; null if nothing is left."""
    return F.nullif(F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " ")), F.lit(""))


def organisation_duplicates(contragents: DataFrame) -> DataFrame:
    """``(id, representative_id, group_size)`` for organisations that share a tax code, register code or full name.

    Links chain, so a group holds all organisations reachable over shared values; its lowest id
    represents it.  All holders of a value are linked to the lowest id among them, never to each other.
    """
    codes = [F.struct(F.lit(kind).alias("kind"), _tidy(F.col(kind)).alias("value"))
             for kind in ("inn", "ogrn", "full_name")]
    held = written(contragents.select("id", F.explode(F.array(*codes)).alias("c"))
                   .select("id", "c.*").filter("value is not null"), "organisation-codes")
    lowest = held.groupBy("kind", "value").agg(F.min("id").alias("first")).withColumnRenamed("first", "a")
    links = held.join(lowest, ["kind", "value"]).select("a", F.col("id").alias("b"))
    groups = components(links, "organisation-links")
    sizes = groups.groupBy("component_id").agg(F.count("*").alias("group_size"))
    return groups.join(sizes, "component_id").select("id", F.col("component_id").alias("representative_id"), "group_size")


def similar_lots(lots: DataFrame, least: float = 0.75) -> DataFrame:
    """Pairs of lot descriptions whose shared words are at least ``least`` of all their words.

    Lots with the same set of words are one group, named by its lowest id; a group of several lots is a
    pair with itself.  Two sets can only be that similar if they share one of their rarest words (the
    more rare words each has to show, the lower ``least``) and are of similar size.  So only sets that meet on such a
    word and size are compared, and a pair is taken where its rarest common word is the one it met on.
    """
    words = F.array_sort(F.array_distinct(F.regexp_extract_all(F.lower("subject"), F.lit(WORD), F.lit(0))))
    groups = written(lots.select("id", words.alias("words")).filter(F.size("words") > 0)
                     .groupBy("words").agg(F.min("id").alias("lot"), F.count("*").alias("lots")), "lot-words")
    spread = groups.select("lot", "lots", F.explode("words").alias("word"))
    common = spread.groupBy("word").agg(F.count("*").alias("uses"))
    ranked = written(spread.join(common, "word").groupBy("lot", "lots").agg(
        F.array_sort(F.collect_list(F.struct("uses", "word"))).alias("words")), "ranked-lot-words")

    size = F.size("words")
    # the shared words needed with a partner of any fitting size: at least this many of the own ones
    shown = F.slice("words", 1, size - F.ceil(size * least - 1e-9).cast("int") + 1)
    rare = ranked.select("lot", "lots", "words", size.alias("size"), F.explode(shown).alias("word"))
    fitting = F.sequence(F.ceil(F.col("size") * least - 1e-9).cast("int"), F.col("size"))
    larger = rare.select(F.col("lot").alias("a"), F.col("lots").alias("a_lots"), F.col("words").alias("a_words"),
                         "word", F.explode(fitting).alias("size"))
    both = F.array_intersect("a_words", "words")
    shared = F.size(both)
    similarity = shared / (F.size("a_words") + F.size("words") - shared)
    once = (F.size("a_words") > F.size("words")) | (F.col("a") < F.col("lot"))
    pairs = larger.join(rare, ["word", "size"]).filter(
        (F.col("a") != F.col("lot")) & once & (similarity >= least) & (F.get(both, F.lit(0)) == F.col("word"))).select(
        F.least("a", "lot").alias("lot_a"), F.greatest("a", "lot").alias("lot_b"), similarity.alias("similarity"),
        F.when(F.col("a") < F.col("lot"), F.col("a_lots")).otherwise(F.col("lots")).alias("lots_a"),
        F.when(F.col("a") < F.col("lot"), F.col("lots")).otherwise(F.col("a_lots")).alias("lots_b"))
    same = groups.filter("lots > 1").select(F.col("lot").alias("lot_a"), F.col("lot").alias("lot_b"),
                                            F.lit(1.0).alias("similarity"), F.col("lots").alias("lots_a"),
                                            F.col("lots").alias("lots_b"))
    return pairs.union(same)
