"""Audits and digests against the calendars they describe."""

from __future__ import annotations

import dataclasses
import datetime as dt
import json
from collections import Counter

import pytest

from tenderclock import jobs
from tenderclock.params import DEFAULT_PARAMS as P
from tenderclock.plans import feed
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_task_is_shown_or_explained(spark, folder):
    tables = jobs.tables_at(spark, data_dir(folder))
    found = {r.id: r for r in jobs.calendar_exclusion_audit(spark, data_dir(folder)).collect()}
    assert len(found) == tables.calendar_todos.count()
    shown = {i for i, r in found.items() if r.outcome == "shown"}
    assert shown == {r.id for r in feed.calendar_feed(tables, P).select("id").collect()}
    live = {r.id for r in jobs.live_tasks(spark, data_dir(folder)).collect()}
    gated = {r.id for r in jobs.trade_start_gate(spark, data_dir(folder)).collect()}
    visible = {r.id for r in jobs.role_visibility(spark, data_dir(folder)).collect()}
    typed = {r.id for r in jobs.attach_task_type(spark, data_dir(folder)).select("id").collect()}
    for i, r in found.items():
        reasons = [("unknown_type", typed), ("not_live", live), ("trade_start", gated), ("not_visible", visible)]
        first = next((name for name, kept in reasons if i not in kept), None)
        assert r.outcome == first if first else r.outcome in ("merged", "outside_window", "shown")
        assert (r.survivor_id is not None) == (r.outcome == "merged")
        if r.survivor_id is not None:
            assert r.survivor_id < i and found[r.survivor_id].outcome in ("shown", "outside_window")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_changes_are_those_between_two_whole_calendars(spark, folder):
    tables = jobs.tables_at(spark, data_dir(folder))
    before = dataclasses.replace(P, as_of=P.as_of - dt.timedelta(days=1))

    def statuses(params):
        rows = feed.calendar_feed_all_viewers(tables, params).select("viewer_id", "id", "status").collect()
        return {(r.viewer_id, r.id): r.status for r in rows}

    was, now = statuses(before), statuses(P)
    assert was.keys() == now.keys()
    found = jobs.deadline_changes_all_viewers(spark, data_dir(folder)).collect()
    assert Counter((r.viewer_id, r.id, r.status_before, r.status_now) for r in found) == Counter(
        (*key, was[key], now[key]) for key in now if was[key] != now[key])


def test_client_verdicts_match_the_published_rows(spark):
    folder = data_dir("sf0.001")
    rows: dict = {}
    for r in jobs.publish_feeds_json(spark, folder).collect():
        rows.setdefault(r.viewer_id, {})[r.position] = json.loads(r.body)
    found = {r.viewer_id: r for r in jobs.client_feed_check(spark, folder).collect()}
    assert found.keys() == rows.keys()
    for viewer, feed_rows in rows.items():
        blocking = [p for p, b in feed_rows.items() if None in (b["id"], b["lot_number"], b["date"])]
        assert tuple(found[viewer])[1:] == (not blocking, len(feed_rows), len(blocking), min(blocking, default=None))
