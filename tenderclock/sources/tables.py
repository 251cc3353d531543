"""Loading the calendar's source tables under their declared schemas."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderclock.schemas import ALL_SCHEMAS, OPTIONAL_SCHEMAS


class Tables:
    """The calendar's inputs under one root, read lazily on first use.

    Each attribute named after a table of :mod:`tenderclock.schemas` is that
    table under its declared schema; an optional table that is absent is
    ``None``.  ``overrides`` replaces tables by given frames (or ``None``).
    """

    def __init__(self, spark: SparkSession, root: str | None,
                 overrides: dict[str, DataFrame | None] | None = None) -> None:
        self._spark = spark
        self._root = root
        self._frames: dict[str, DataFrame | None] = dict(overrides or {})

    def __getattr__(self, name: str) -> DataFrame | None:
        if name.startswith("_") or name not in ALL_SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = self._read(name)
        return self._frames[name]

    def _read(self, name: str) -> DataFrame | None:
        if self._root is None:
            if name in OPTIONAL_SCHEMAS:
                return None
            raise KeyError(f"table {name} was not given")
        if name in OPTIONAL_SCHEMAS:
            try:
                return read_table(self._spark, self._root, name)
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
                return None
        return read_table(self._spark, self._root, name)

    def replace(self, **changes: DataFrame | None) -> "Tables":
        """A copy with some tables replaced."""
        return Tables(self._spark, self._root, {**self._frames, **changes})


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select and cast a frame to the declared schema of table ``name``."""
    schema = ALL_SCHEMAS[name]
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema (never inferred)."""
    return spark.read.schema(ALL_SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_jdbc_table(spark: SparkSession, url: str, name: str, properties: dict[str, str],
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read one table from a database over JDBC, split on a numeric column when given."""
    reader = spark.read.options(**properties)
    if partition_column is not None:
        df = reader.jdbc(url, name, column=partition_column, lowerBound=lower_bound,
                         upperBound=upper_bound, numPartitions=num_partitions)
    else:
        df = reader.jdbc(url, name)
    return conform(df, name)


def load_tables(spark: SparkSession, root: str) -> Tables:
    """The twelve core tables under ``root``, and each optional table found there."""
    return Tables(spark, root)


def tables_from(spark: SparkSession, frames: dict[str, DataFrame | None]) -> Tables:
    """Tables given as frames (missing optional tables count as absent)."""
    return Tables(spark, None, {name: conform(df, name) if df is not None else None
                                for name, df in frames.items()})
