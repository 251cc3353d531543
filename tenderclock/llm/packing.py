"""Packing documents into training sequences by conflict-constrained best fit.

Sequences under construction are ordered by the room they have left, and carry
a bitmap of the sources and one of the duplicate clusters they hold.  A piece goes
into the fullest sequence that has room for it; if that one already holds its
source or cluster, the search moves on to the next roomier one.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderclock.llm.fingerprints import fingerprint, link_fingerprints, passage_keys
from tenderclock.session import written as saved


def best_fit(sizes: list[int], sources: list[int], clusters: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """The sequence and the start of each piece; ``sources`` and ``clusters`` are bitmaps (0: no conflict).

    Pieces are taken as they come, so largest first packs best.
    """
    rooms: list[tuple[int, int]] = []
    held: list[tuple[int, int]] = []
    bins, starts = [], []
    for size, source, cluster in zip(sizes, sources, clusters):
        at = bisect_left(rooms, (size, -1))
        while at < len(rooms) and (held[rooms[at][1]][0] & source or held[rooms[at][1]][1] & cluster):
            at += 1
        room, number = rooms.pop(at) if at < len(rooms) else (capacity, len(held))
        if number == len(held):
            held.append((0, 0))
        held[number] = held[number][0] | source, held[number][1] | cluster
        bins.append(number)
        starts.append(capacity - room)
        if room > size:
            insort(rooms, (room - size, number))
    return bins, starts


def cluster_bits(marks: list) -> list[int]:
    """A bitmap for each piece, such that two pieces share a bit exactly if they share a mark."""
    owner = np.repeat(np.arange(len(marks)), [len(m) for m in marks])
    pairs = pd.DataFrame({"mark": np.concatenate([np.empty(0, np.int64), *marks]), "owner": owner}).drop_duplicates()
    pairs = pairs[pairs.duplicated("mark", keep=False)]
    # marks that the same pieces hold need one bit only
    held = pairs.groupby("mark")["owner"].agg(tuple)
    bits = [0] * len(marks)
    for n, owners in enumerate(held.unique()):
        for piece in owners:
            bits[piece] |= 1 << n
    return bits


def _sketch(text: Column) -> Column:
    """The fingerprint and the passage keys of a text."""
    @F.pandas_udf("print long, keys array<long>")
    def sketch(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"print": np.array([fingerprint(t) for t in texts], np.uint64).view(np.int64),
                             "keys": [passage_keys(t) for t in texts]})
    return sketch(text)


def pack_documents(documents: DataFrame, capacity: int = 8192, id_col: str = "doc_id", text_col: str = "text",
                   source_col: str = "source", cluster_col: str | None = None, one_per_source: bool = True,
                   group: int = 8000, in_order: bool = False) -> DataFrame:
    """``(id, piece, n_bytes, sequence, start)``: one row for each piece of each document row.

    A document longer than ``capacity`` bytes is cut into full pieces and a rest.
    No sequence holds two pieces of one source (unless ``one_per_source`` is
    False) or of one duplicate cluster.  Without ``cluster_col``, near copies are kept
    apart: documents joined by close fingerprints, and those that share most of their
    five-word passages; upper and lower case are the same.  A null source or cluster
    conflicts with nothing.  Null and empty texts are one piece of no bytes.

    Pieces are dealt by a hash into groups of about ``group``, each packed on its
    own, so the copies of a cluster and the documents of a source spread evenly.
    With ``in_order``, a group is instead a stretch of up to ``group`` documents that
    follow each other in the files that ``documents`` is read from, so a mixed stream stays
    mixed once it is packed, and sequence numbers follow it.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    marks = (F.when(F.col(cluster_col).isNotNull(), F.array(F.xxhash64(cluster_col))) if cluster_col
             else _sketch(F.lower(text)))
    # Spark reads large files first, so only a row's file and its place there tell the order
    place = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place")] if in_order else []
    sizes = saved(documents.select(*place, F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                                   F.octet_length(text).cast("long").alias("size"), marks.alias("marks"),
                                   F.monotonically_increasing_id().alias("row")), "pack-sizes")
    count = F.greatest(F.ceil(F.col("size") / capacity), F.lit(1)).cast("int")
    if in_order:
        # part numbers grow by a digit when they need one, so shorter names come first
        files = sizes.groupBy("file").agg((F.max("place") + 1).alias("rows")).withColumn(
            "before", F.sum("rows").over(Window.orderBy(F.length("file"), "file")) - F.col("rows"))
        sizes = sizes.join(F.broadcast(files.drop("rows")), "file").withColumn("place", F.col("before") + F.col("place"))
        pack = F.floor(F.col("place") / group)
    else:
        total = sizes.agg(F.sum(count)).first()[0] or 0
        sizes = sizes.withColumn("place", F.lit(None))
        pack = F.pmod(F.xxhash64("row", "piece"), F.lit(total // group + 1))
    if not cluster_col:
        sizes = sizes.withColumn("print", F.col("marks.print"))
        linked = saved(link_fingerprints(sizes.groupBy("print").agg(F.min("row").alias("first_id"))), "pack-clusters")
        sizes = sizes.join(linked, "print").withColumn(
            "marks", F.array_append("marks.keys", F.xxhash64("component_id")))
    pieces = (sizes.select("id", "source", "marks", "size", "row", "place",
                           F.explode(F.sequence(F.lit(0), count - 1)).alias("piece"))
              .withColumn("n_bytes", F.least(F.lit(capacity), F.col("size") - F.col("piece").cast("long") * capacity))
              .withColumn("pack", pack))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["n_bytes", "id", "piece"], ascending=[False, True, True], kind="stable")
        source = pd.factorize(rows["source"])[0]
        bits = cluster_bits([() if m is None else m for m in rows["marks"]])
        owners = [0 if n < 0 or not one_per_source else 1 << int(n) for n in source]
        bins, starts = best_fit(rows["n_bytes"].tolist(), owners, bits, capacity)
        return pd.DataFrame({"id": rows["id"], "named": rows["named"], "piece": rows["piece"], "n_bytes": rows["n_bytes"],
                             "sequence": (rows["pack"].to_numpy() << 24) + bins, "start": starts})

    kind = dict(sizes.dtypes)["id"]
    # a column of numbers with nulls would lose digits in Python, so a null id goes there as 0 and a mark
    marked = pieces.drop("size", "row", "place").withColumns({
        "named": F.col("id").isNotNull(), "id": F.coalesce("id", F.lit(0).cast(kind))})
    packed = marked.groupBy("pack").applyInPandas(
        pack, f"id {kind}, named boolean, piece int, n_bytes long, sequence long, start long")
    return packed.withColumn("id", F.when(F.col("named"), F.col("id"))).drop("named").withColumnRenamed("id", id_col)
