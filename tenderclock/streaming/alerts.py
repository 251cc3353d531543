"""Alerts for events that pass their due time while no newer fetch calls them done.

Payloads arrive as a stream and in any order.  For every event of a viewer, the stream's state
keeps the versions that fetches have shown.  When a batch brings new versions of an event, its
alerts are worked out anew and written with the number of the batch; the newest
batch of an event replaces its earlier ones.  A fetch that arrives late can so
take back an alert or add one, and a batch that is run again after a stop overwrites its own folder.

An alert counts once its time has come, that is, once some payload was fetched then or later.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

from tenderclock.sources import payloads as pl
from tenderclock.streaming.ingest import payload_stream

ALERTS = "viewer_id bigint, id bigint, event_us bigint, alert_us bigint"
VERSION = ("fetched_us", "payload_id", "event_us", "is_open", "position")
CLOCKS = 64  # groups over which the payloads' fetch times are spread


def alerts_of(versions: np.ndarray) -> dict[int, int]:
    """Due time -> first alert, of one event's versions ``(fetched, payload, due, open)`` in time order.

    A version holds until the next one is fetched.  Times are microseconds.
    """
    found: dict[int, int] = {}
    ends = np.append(versions[1:, 0], np.iinfo(np.int64).max)
    for (fetched, _, due, is_open), end in zip(versions.tolist(), ends.tolist()):
        at = max(fetched, due)
        if is_open and at < end:
            found[due] = min(at, found.get(due, at))
    return found


def versions_in(batches: Iterator[pd.DataFrame]) -> np.ndarray:
    """The versions ``(fetched, payload, due, open)`` of one event's rows, in the order of their positions.

    Most events have a few rows only, so they are read as plain arrays, which costs far less than joining frames.
    """
    rows = np.concatenate([np.column_stack([b[c].to_numpy(np.int64) for c in VERSION]) for b in batches])
    return rows[np.argsort(rows[:, 4], kind="stable"), :4]


def _update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add new versions to an event's state and give all its alerts, or one empty row if it has none.

    Groups without an event only keep the latest fetch time, and give that.
    """
    viewer, event, clock = key
    new = versions_in(batches)
    held = np.frombuffer(state.get[0], np.int64).reshape(-1, 4) if state.exists else new[:0]
    if not pd.isna(clock):
        latest = np.vstack([held, new])[:, 0].max()
        state.update((np.array([latest, 0, 0, 0], np.int64).tobytes(),))
        yield pd.DataFrame({"viewer_id": [None], "id": [None], "event_us": [None], "alert_us": [latest]})
        return
    # of an event that a payload repeats, the last one counts
    known = {(v[0], v[1]): v for v in np.vstack([held, new])}
    versions = np.stack([known[k] for k in sorted(known)])
    state.update((versions.tobytes(),))
    found = alerts_of(versions) or {None: None}
    yield pd.DataFrame([(viewer, event, due, at) for due, at in found.items()], columns=["viewer_id", "id", "event_us", "alert_us"],
                       dtype=None if None in found else np.int64)


def alert_stream(payloads: DataFrame) -> DataFrame:
    """Each event's alerts whenever its versions change, and the latest fetch times (rows without an event)."""
    events = pl.loaded_events(payloads).filter("id is not null").select(
        "viewer_id", "id", F.lit(None).cast("int").alias("clock"), "position", "payload_id",
        F.unix_micros("fetched_at").alias("fetched_us"), F.coalesce(F.unix_micros("event_ts"), F.lit(0)).alias("event_us"),
        (~F.col("status").eqNullSafe("done")).cast("int").alias("is_open"))
    none = F.lit(None).cast("bigint")
    clocks = payloads.select(
        none.alias("viewer_id"), none.alias("id"), F.pmod("payload_id", F.lit(CLOCKS)).cast("int").alias("clock"),
        F.lit(0).alias("position"), "payload_id", F.unix_micros("fetched_at").alias("fetched_us"),
        F.lit(0).cast("bigint").alias("event_us"), F.lit(0).alias("is_open"))
    rows = events.union(clocks).fillna(0, ["fetched_us", "payload_id"])
    return rows.groupBy("viewer_id", "id", "clock").applyInPandasWithState(
        _update, ALERTS, "held binary", "update", "NoTimeout")


def alerts_at(spark: SparkSession, sink: str) -> DataFrame:
    """``(viewer_id, id, event_ts, alert_at)``: the alerts that stand after all batches written to ``sink``."""
    rows = spark.read.schema(f"{ALERTS}, batch_id bigint").parquet(sink)
    now = rows.filter("viewer_id is null").agg(F.max("alert_us").alias("now"))
    newest = F.max("batch_id").over(Window.partitionBy("viewer_id", "id"))
    current = rows.filter("viewer_id is not null").withColumn("newest", newest).filter("batch_id = newest")
    return current.join(F.broadcast(now), F.col("alert_us") <= F.col("now")).select(
        "viewer_id", "id", F.timestamp_micros("event_us").alias("event_ts"),
        F.timestamp_micros("alert_us").alias("alert_at"))


def run_alerts(spark: SparkSession, source: str, sink: str, checkpoint: str,
               files_per_batch: int | None = None) -> DataFrame:
    """Take up all payload files under ``source`` that are new and return the alerts that now stand."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    query = (alert_stream(payload_stream(spark, source, files_per_batch)).writeStream.outputMode("update")
             .foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return alerts_at(spark, sink)
