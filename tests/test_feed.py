"""Properties of the deadline feed over real tables."""

from __future__ import annotations

import dataclasses

import pytest
from pyspark.sql import functions as F

from tenderclock.params import DEFAULT_PARAMS
from tenderclock.plans import feed
from tenderclock.session import use_session_zone
from tenderclock.sources.tables import load_tables
from tests.conftest import data_dir
from tests.support import spark_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark):
    use_session_zone(spark, DEFAULT_PARAMS)
    return load_tables(spark, data_dir(request.param))


def test_feed_has_43_columns_in_order(tables):
    df = feed.calendar_feed(tables)
    assert tuple(df.columns) == feed.FEED_COLUMNS
    assert len(df.columns) == 43


def test_feed_is_sorted_with_nulls_last(tables):
    rows = feed.calendar_feed(tables).select(*feed.FEED_ORDER).collect()
    def key(r):
        return tuple((v is None, v) for v in r)
    assert [key(r) for r in rows] == sorted(key(r) for r in rows)


@pytest.mark.parametrize("viewer", [1, 2])
def test_all_viewers_feed_equals_single_viewer_feed(tables, viewer):
    params = dataclasses.replace(DEFAULT_PARAMS, viewer_id=viewer)
    single = feed.calendar_feed(tables, params)
    every = feed.calendar_feed_all_viewers(tables, DEFAULT_PARAMS)
    mine = every.filter(F.col("viewer_id") == viewer).drop("viewer_id")
    as_json = {"procedure": F.to_json("procedure"), "customers": F.to_json("customers")}
    assert spark_rows(single.withColumns(as_json)) == spark_rows(mine.withColumns(as_json))


def test_feed_plan_has_no_nested_loop_product_or_python(tables):
    plan = feed.calendar_feed(tables)._jdf.queryExecution().executedPlan().toString()
    for node in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython",
                 "ArrowEvalPython"):
        assert node not in plan


def test_feed_dates_lie_in_the_window(tables):
    dates = [r[0] for r in feed.calendar_feed(tables).select("date").collect()]
    assert all("2024-11-26T00:00:00.000" < d <= "2025-05-03T00:00:00.000+00:00" for d in dates)


@pytest.mark.parametrize("viewer", [1, 2])
def test_all_viewers_counts_equal_single_viewer_counts(tables, viewer):
    from tenderclock.plans import reports
    params = dataclasses.replace(DEFAULT_PARAMS, viewer_id=viewer)
    single = reports.viewer_calendar_counts(tables, params)
    every = feed.calendar_counts_all_viewers(tables, DEFAULT_PARAMS)
    mine = every.filter(F.col("viewer_id") == viewer).drop("viewer_id")
    assert spark_rows(single) == spark_rows(mine)
    assert spark_rows(single)


def test_dedupe_limits_each_key_before_its_shuffle(tables):
    plan = feed.merged_tasks(tables)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_window_test_reaches_the_task_scan(tables):
    plan = feed.due_in_window(tables, DEFAULT_PARAMS).procedures._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "calendar_todos" in line and "PushedFilters" in line]
    assert any("GreaterThanOrEqual(date" in line and "LessThan(date" in line for line in scans)
