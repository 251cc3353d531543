"""Small hand-built tables for edge cases, under the declared schemas."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tenderclock.schemas import ALL_SCHEMAS

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    """A UTC instant from ``YYYY-MM-DD HH:MM[:SS[.ffffff]]``."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def frame(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Rows of table ``name``; columns not given are null."""
    schema = ALL_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)
