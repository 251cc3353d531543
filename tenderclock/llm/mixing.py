"""Mixing sources to target weights by proportionate-fair scheduling.

Each source is cut into blocks of equal size, so no short last block takes a whole slot.
In an ideal stream all sources flow at once, each at the rate of its weight; when one
runs out, its weight goes to the others in proportion.  A block is released at the slot
in which the ideal stream begins it and due by the slot in which it ends it, and every
slot takes the released block with the earliest deadline.  After any number of slots,
each source is then less than one block away from its target.  Blocks of different
sources differ a little in size, or more if a source is smaller than a block.

Releases and deadlines come from the exact weights over the whole stream, so no error
adds up.  Nothing is dropped or repeated.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderclock.session import written as saved


class IdealStream:
    """All sources flowing at once, each with a number of blocks and a weight; the clock runs to ``blocks / rates``."""

    def __init__(self, blocks: np.ndarray, weights: np.ndarray) -> None:
        self.blocks, self.rates = blocks, weights / weights.sum()
        ends = blocks / self.rates
        self.times = np.unique(np.append(ends, 0.0))
        self.slots = np.zeros(len(self.times))
        for end, count in zip(ends, blocks):
            self.slots += np.interp(self.times, [0, end], [0, count])

    def windows(self, source: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The slot in which each block is released and the one before which it is due."""
        begin = np.interp(block / self.rates[source], self.times, self.slots)
        end = np.interp((block + 1) / self.rates[source], self.times, self.slots)
        # a millionth of a slot is rounding error
        return np.floor(begin + 1e-6).astype(np.int64), np.ceil(end - 1e-6).astype(np.int64)

    def begun(self, slot: int) -> np.ndarray:
        """How many blocks of each source have begun before ``slot``."""
        if slot >= self.blocks.sum():
            return self.blocks
        time = np.interp(slot, self.slots, self.times)
        return np.minimum(np.ceil(time * self.rates).astype(np.int64), self.blocks)


def schedule(blocks: np.ndarray, weights: np.ndarray, stretch: int = 1 << 18) -> Iterator[np.ndarray]:
    """The source of every slot, ``stretch`` slots at a time, earliest deadline first."""
    ideal = IdealStream(np.asarray(blocks, np.int64), np.asarray(weights, float))
    total, count = int(ideal.blocks.sum()), len(ideal.blocks)
    known = np.zeros(count, np.int64)
    due: list[int] = []
    for first in range(0, total, stretch):
        last = min(first + stretch, total)
        begun = np.maximum(ideal.begun(last), known)
        fresh = begun - known
        source = np.repeat(np.arange(count), fresh)
        block = np.arange(len(source)) - np.repeat(np.cumsum(fresh) - fresh - known, fresh)
        release, deadline = ideal.windows(source, block)
        order = np.argsort(release, kind="stable")
        keys = (deadline * count + source)[order].tolist()
        ready = np.searchsorted(release[order], np.arange(first, last), side="right").tolist()
        taken, at = [], 0
        for upto in ready:
            for key in keys[at:upto]:
                heappush(due, key)
            at = upto
            taken.append(heappop(due))
        for key in keys[at:]:
            heappush(due, key)
        known = begun
        yield np.array(taken, np.int64) % count


def _timetable(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The slot of every block of every source."""
    held = [batch for batch in batches if len(batch)]
    if not held:
        return
    plan = pd.concat(held).sort_values("name")
    names, done, begin = plan["name"].to_numpy(), np.zeros(len(plan), np.int64), 0
    for source in schedule(plan["blocks"].to_numpy(np.int64), plan["weight"].to_numpy(float)):
        block = pd.Series(source).groupby(source).cumcount().to_numpy() + done[source]
        yield pd.DataFrame({"name": names[source], "block": block, "slot": begin + np.arange(len(source))})
        done += np.bincount(source, minlength=len(names))
        begin += len(source)


def mix_sources(documents: DataFrame, weights: dict | None = None, id_col: str = "doc_id",
                source_col: str = "source", text_col: str = "text", block_bytes: int = 1 << 16,
                buckets: int = 1024, smoothing: float = 0.5) -> DataFrame:
    """``(id, source, slot, place)``: one row per document row, in stream order by slot and place.

    ``slot`` numbers the blocks of the mixed stream and ``place`` is where the
    document begins in its block, in bytes.  A source's blocks hold up to ``block_bytes``
    and differ by one byte at most.  Documents of a source come in the
    order of a hash of their id.  A document longer than a block takes the room of
    several.  ``weights`` names a positive weight for each source; without them, or
    for sources they leave out, a source weighs its size in bytes to the power of
    ``smoothing``.  Rows without a source are a source of their own.

    One row per source is gathered on the driver, so this is meant for up to
    about a thousand sources.
    """
    size = F.greatest(F.coalesce(F.octet_length(F.col(text_col).cast("string")), F.lit(0)), F.lit(1)).cast("long")
    rows = saved(documents.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
                                  size.alias("size")).withColumn("draw", F.xxhash64("id", F.lit(17)))
                 .withColumn("bucket", F.pmod("draw", F.lit(buckets)).cast("int")), "mix-sizes")
    name = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    rows = rows.withColumn("name", name)
    held = rows.groupBy("name", "bucket").agg(F.sum("size").alias("held"))
    source = Window.partitionBy("name")
    before = held.select("name", "bucket", F.sum("held").over(source).alias("total"),
                         (F.sum("held").over(source.orderBy("bucket")) - F.col("held")).alias("before"))
    totals = {r.name: r.total for r in held.groupBy("name").agg(F.sum("held").alias("total")).collect()}
    given = {"" if s is None else f"={s}": w for s, w in (weights or {}).items()}
    blocks = {s: -(-t // block_bytes) for s, t in totals.items()}
    # a slot holds one block, so sources of smaller blocks need more slots for the same weight
    plan = pd.DataFrame([(s, blocks[s], float(given.get(s) or t ** smoothing) * blocks[s] / t)
                         for s, t in totals.items()], columns=["name", "blocks", "weight"])
    timetable = saved(documents.sparkSession.createDataFrame(plan, "name string, blocks long, weight double")
                      .coalesce(1).mapInPandas(_timetable, "name string, block long, slot long"), "mix-slots")

    inside = Window.partitionBy("name", "bucket").orderBy("draw", "id", "size").rowsBetween(
        Window.unboundedPreceding, 0)
    placed = (rows.withColumn("running", F.sum("size").over(inside)).join(before, ["name", "bucket"])
              .withColumn("start", F.expr("before + running - size"))
              .withColumn("blocks", F.expr(f"(total + {block_bytes - 1}) div {block_bytes}"))
              # the first blocks are one byte longer where the source does not divide evenly
              .withColumn("short", F.expr("total div blocks")).withColumn("longer", F.expr("total % blocks"))
              .withColumn("rest", F.expr("start - longer * (short + 1)"))
              .select("id", "source", "name",
                      F.expr("if(rest < 0, start div (short + 1), longer + rest div short)").alias("block"),
                      F.expr("if(rest < 0, start % (short + 1), rest % short)").alias("place"))
              .join(timetable, ["name", "block"]))
    return placed.select(F.col("id").alias(id_col), F.col("source").alias(source_col), "slot", "place")


def in_mixed_order(documents: DataFrame, weights: dict | None = None, id_col: str = "doc_id",
                   source_col: str = "source", text_col: str = "text", smoothing: float = 0.5) -> DataFrame:
    """The documents themselves, sorted into the mixed stream; all rows and columns are kept."""
    slots = mix_sources(
        documents, weights, id_col, source_col, text_col, smoothing=smoothing).groupBy(
        F.col(id_col).alias("_mixed_id")).agg(F.min(F.struct("slot", "place")).alias("_mixed_at"))
    found = documents.join(slots, F.col(id_col).eqNullSafe(F.col("_mixed_id")), "left")
    return found.repartitionByRange("_mixed_at").sortWithinPartitions("_mixed_at").drop("_mixed_id", "_mixed_at")
