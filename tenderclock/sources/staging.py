"""Staging source tables as parquet under one root, for the other jobs to read."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tenderclock.schemas import CORE_SCHEMAS
from tenderclock.sources.tables import read_table


def stage_table(spark: SparkSession, source: str, stage_root: str, name: str) -> tuple[str, int]:
    """Copy one table to ``<stage_root>/<name>``, replacing it; return its row count."""
    path = f"{stage_root.rstrip('/')}/{name}"
    written = Observation(f"staged_{name}")
    (read_table(spark, source, name).observe(written, F.count(F.lit(1)).alias("rows"))
     .write.mode("overwrite").parquet(path))
    return name, written.get["rows"]


def stage_tables(spark: SparkSession, source: str, stage_root: str,
                 names: tuple[str, ...] = tuple(CORE_SCHEMAS), concurrency: int = 4) -> DataFrame:
    """Copy each table, under its declared schema, to ``<stage_root>/<name>``.

    A rerun replaces the staged copies.  Tables are staged as concurrent
    Spark jobs (each table is independent), and each returns the number of
    rows written, counted by an observation on the write itself.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(concurrency, len(names)))) as pool:
        counts = list(pool.map(lambda n: stage_table(spark, source, stage_root, n), names))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
