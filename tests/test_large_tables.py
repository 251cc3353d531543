"""What keeps the calendar's jobs small on large tables: few columns on the way, no sorts of busy keys."""

from __future__ import annotations

import glob

import pandas as pd
import pytest

from tenderclock import jobs
from tenderclock.operators import parties
from tenderclock.params import DEFAULT_PARAMS
from tenderclock.plans import feed, reach, reports
from tenderclock.session import use_session_zone
from tenderclock.sources.tables import load_tables, tables_from
from tenderclock.streaming import alerts
from tests.builders import frame, ts
from tests.conftest import data_dir

LONG_TEXTS = {"customers", "lot_name", "procedure", "procedure_name", "features"}


@pytest.fixture(scope="module")
def tables(spark):
    use_session_zone(spark, DEFAULT_PARAMS)
    return load_tables(spark, data_dir("sf0.001"))


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feeds_are_put_together_before_their_long_texts_are_added(tables):
    assert not LONG_TEXTS & set(feed.feed_events_all_viewers(tables).columns)


def test_repeats_on_a_lot_are_merged_before_procedures_are_looked_up(spark):
    """A made-up lot with many tasks of one kind, of which one is done and one of another kind."""
    tasks = [{"id": n, "type_id": 1, "procedure_id": 7, "lot_id": 70, "instance_type": 2 if n == 50 else 1,
              "date": ts("2025-02-14 12:00"), "completed_date": ts("2025-02-14 12:00") if n == 40 else None} for n in range(100)]
    rows = {"calendar_todos": tasks, "vocab_calendar_todo_types": [{"id": 1, "type": 1, "pseudo": "sign"}],
            "lots": [{"id": 70, "procedure_id": 7, "number": 1, "status": 1, "actual": True}], "lot_stats": [{"lot_id": 70}]}
    made_up = tables_from(spark, {name: frame(spark, name, held) for name, held in rows.items()})
    assert sorted(r.id for r in feed.lot_tasks(made_up).collect()) == [0, 40, 50]


def test_daily_summaries_read_no_names(tables):
    assert "short_name" not in plan_of(reach.daily_viewers(tables))


def test_calendar_counts_read_no_names(tables):
    assert "short_name" not in plan_of(feed.calendar_counts_all_viewers(tables))


def test_own_tasks_are_merged_without_customer_lists(tables):
    assert "customers#" not in plan_of(feed.merged_tasks(tables))


def test_missing_references_are_found_without_joins(tables):
    assert "Join" not in plan_of(reports.missing_reference_report(tables))


def test_versions_follow_their_positions_across_batches():
    """Made-up rows of one event that a payload repeats."""
    rows = pd.DataFrame({"position": [2, 1], "fetched_us": [5, 5], "payload_id": [9, 9], "event_us": [30, 20], "is_open": [0, 1]})
    assert alerts.versions_in(iter([rows[:1], rows[1:]])).tolist() == [[5, 9, 20, 1], [5, 9, 30, 0]]


def test_tasks_are_not_sorted_to_meet_their_customers(spark):
    plan = plan_of(jobs.attach_customers(spark, data_dir("sf0.001")))
    assert plan.count("ShuffledHashJoin") >= 3


def test_tasks_are_not_sorted_to_meet_their_lots(tables):
    assert plan_of(feed.lot_tasks(tables)).count("ShuffledHashJoin") == 2


def test_procedures_are_not_sorted_to_meet_their_organizer(tables):
    attached = parties.attach_organizer(tables.procedures, tables.contragents, tables.users)
    assert "ShuffledHashJoin [organizer_contragent_id" in plan_of(attached)


def test_tasks_are_counted_per_lot_before_keywords_are_made(tables):
    lines = plan_of(reports.keyword_index(tables)).splitlines()
    generated = next(n for n, line in enumerate(lines) if "Generate" in line)
    counted = [n for n, line in enumerate(lines) if "HashAggregate(keys=[procedure_id" in line and "lot_id" in line]
    assert counted and min(counted) > generated
