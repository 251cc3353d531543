"""The JDBC reader against an in-memory embedded Derby database (in this process only)."""

from __future__ import annotations

import uuid

from tenderclock.sources.tables import read_jdbc_table, read_table
from tests.conftest import data_dir
from tests.support import spark_rows

DRIVER = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_partitioned_jdbc_read_matches_parquet(spark):
    url = f"jdbc:derby:memory:tc{uuid.uuid4().hex[:8]};create=true"
    source = read_table(spark, data_dir("odd"), "lot_stats")
    source.write.jdbc(url, "lot_stats", mode="overwrite", properties=DRIVER)
    bounds = source.selectExpr("min(lot_id)", "max(lot_id)").first()
    df = read_jdbc_table(spark, url, "lot_stats", DRIVER, partition_column="lot_id",
                         lower_bound=bounds[0], upper_bound=bounds[1], num_partitions=4)
    assert df.columns == ["lot_id", "applics_count"]
    assert df.rdd.getNumPartitions() == 4
    assert spark_rows(df) == spark_rows(source)
