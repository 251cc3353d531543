"""The calendar's task counts for a small made-up calendar, worked out by hand from the rules."""

from __future__ import annotations

import datetime as dt

import pytest

from tenderclock.plans import feed, reports
from tenderclock.session import use_session_zone
from tenderclock.params import DEFAULT_PARAMS
from tenderclock.sources.tables import tables_from
from tests.builders import frame, ts

SIGN, BUY, TRADE, OTHER = 1, 2, 3, 4  # an organizer's, a customer's and a trading task type, and one for nobody
LATE, SOON = "2025-02-10 09:00", "2025-02-20 21:30"  # overdue, and due on the 21st by business time

# procedure 10: organised by 1, one protocol for its lots 11 and 12, bought by 5
# procedure 20: organised by 5; 1 buys lot 21, and 5 buys lot 22
# procedure 30: organised by 1, and nobody knows whether its protocol is shared
# procedure 40: organised by 1, but superseded
TASKS = [
    (SIGN, 10, 11, 1, LATE, None, "counted"), (SIGN, 10, 12, 1, LATE, None, "a copy of the first on another lot"),
    (SIGN, 10, 12, 2, LATE, None, "counted: its kind is not shared by the lots"),
    (SIGN, 10, 12, 1, LATE, LATE, "counted as done"), (BUY, 10, 11, 1, LATE, None, "for the buyer, which 1 is not"),
    (BUY, 20, 21, 1, SOON, None, "counted"), (BUY, 20, 22, 1, SOON, None, "another buyer's lot"),
    (SIGN, 20, 21, 1, SOON, None, "another organizer's"),
    (BUY, 30, 31, 1, SOON, None, "counted: without a known buyer the organizer sees it"),
    (TRADE, 30, 31, 1, SOON, None, "one bid, and the lot is not trading"), (TRADE, 30, 32, 1, SOON, None, "counted: two bids"),
    (OTHER, 30, 31, 1, SOON, None, "for nobody"), (SIGN, 40, 41, 1, SOON, None, "superseded"),
    (SIGN, 30, 31, 1, "2024-11-26 00:00", None, "on the window's lower bound; removes the next one"),
    (SIGN, 30, 31, 1, SOON, None, "a later copy of the one before")]


@pytest.fixture(scope="module")
def tables(spark):
    use_session_zone(spark, DEFAULT_PARAMS)
    lots = [(11, 10), (12, 10), (21, 20), (22, 20), (31, 30), (32, 30), (41, 40)]
    rows = {
        "vocab_calendar_todo_types": [{"id": i, "type": t, "pseudo": p} for i, t, p in (
            (SIGN, 1, "sign"), (BUY, 2, "buy"), (TRADE, 1, "trade-start"), (OTHER, 3, "other"))],
        "procedures": [{"id": i, "organizer_contragent_id": o, "unified_protocol_for_all_lots": u, "actual": i != 40}
                       for i, o, u in ((10, 1, True), (20, 5, False), (30, 1, None), (40, 1, True))],
        "lots": [{"id": i, "procedure_id": p, "number": i % 10, "status": 1, "actual": True} for i, p in lots],
        "lot_stats": [{"lot_id": 31, "applics_count": 1}, {"lot_id": 32, "applics_count": 2}],
        "lot_customers": [{"lot_id": i, "customer_id": c, "actual": True} for i, c in (
            (11, 5), (12, 5), (21, 1), (22, 5), (31, 5), (32, 5))],
        "contragents": [{"id": 1}, {"id": 5}],
        "calendar_todos": [{"id": n, "type_id": t, "procedure_id": p, "lot_id": lot, "instance_type": kind, "date": ts(due),
                            "completed_date": done and ts(done)} for n, (t, p, lot, kind, due, done, _) in enumerate(TASKS)]}
    return tables_from(spark, {name: frame(spark, name, held) for name, held in rows.items()})


EXPECTED = {(dt.date(2025, 2, 10), "overdue"): 2, (dt.date(2025, 2, 10), "done"): 1, (dt.date(2025, 2, 21), "upcoming"): 3}


def test_counts_of_one_viewer(tables):
    found = {(r.sorting_day, r.status): r.tasks for r in reports.viewer_calendar_counts(tables).collect()}
    assert found == EXPECTED


def test_counts_of_all_viewers(tables):
    found = {}
    for r in feed.calendar_counts_all_viewers(tables).collect():
        found.setdefault(r.viewer_id, {})[r.sorting_day, r.status] = r.tasks
    assert found == {1: EXPECTED, 5: {(dt.date(2025, 2, 10), "overdue"): 1, (dt.date(2025, 2, 21), "upcoming"): 2}}
