"""A stored table of each viewer's events, from which the current ones are read.

The table only grows: a run appends the versions that it brings and the table lacks.
An event's current version is the latest by payload (``fetched_at``, then ``payload_id``)
and position.  Applying payloads in any order, or twice, therefore gives the same
current rows, and a run that stops half-way leaves nothing that the next one has to undo.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

VERSION = ["viewer_id", "id", "payload_id"]
STORE_SCHEMA = ("viewer_id bigint, id bigint, payload_id bigint, fetched_at timestamp, "
                "position int, name string, event_ts timestamp, lot_number int, status string")


def read_versions(spark: SparkSession, store: str) -> DataFrame:
    """All stored versions (none before the first upsert)."""
    try:
        return spark.read.schema(STORE_SCHEMA).parquet(store)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], STORE_SCHEMA)


def keep_latest(events: DataFrame, *keys: str) -> DataFrame:
    """One row per (viewer_id, id) and ``keys``: greatest fetched_at, then payload_id, then position.

    Planned with a partial ``WindowGroupLimit``: each map task forwards at
    most one row per key, so a viewer with many payloads is never gathered.
    """
    w = Window.partitionBy("viewer_id", "id", *keys).orderBy(
        F.col("fetched_at").desc(), F.col("payload_id").desc(), F.col("position").desc())
    return (events.withColumn("version_rank", F.row_number().over(w))
            .filter(F.col("version_rank") == 1).drop("version_rank"))


def upsert_events(spark: SparkSession, store: str, events: DataFrame) -> DataFrame:
    """Append the versions among ``events`` that the store lacks and return its current rows."""
    fields = [name for name, _ in spark.createDataFrame([], STORE_SCHEMA).dtypes]
    versions = keep_latest(events.filter(F.col("id").isNotNull()).select(*fields), "payload_id")
    new = versions.join(read_versions(spark, store).select(*VERSION), VERSION, "left_anti")
    new.select(*fields).write.mode("append").parquet(store)
    return keep_latest(read_versions(spark, store))
