"""Cross-operator properties: customer grains, and the feed's round trip to the client."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tenderclock.operators import parties
from tenderclock.params import DEFAULT_PARAMS
from tenderclock.plans import feed
from tenderclock.session import use_session_zone
from tenderclock.sources.tables import load_tables
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark):
    use_session_zone(spark, DEFAULT_PARAMS)
    return load_tables(spark, data_dir(request.param))


def test_procedure_customers_are_the_union_of_lot_customers(tables):
    rollup = parties.customer_rollup(tables.lot_customers, tables.contragents, tables.lots, 1)
    lots = (rollup.filter(F.col("grain") == "lot")
            .select("procedure_id", F.explode("customers").alias("c"))
            .groupBy("procedure_id").agg(F.sort_array(F.collect_set("c")).alias("union")))
    procs = rollup.filter(F.col("grain") == "procedure").select("procedure_id", "customers")
    by_lots = {r.procedure_id: r.union for r in lots.collect()}
    by_procedure = {r.procedure_id: r.customers for r in procs.collect()}
    assert by_procedure and by_procedure == by_lots
