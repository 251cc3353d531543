"""Hand-written edge cases of the calendar's rules, each on a few built rows."""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import functions as F

from tenderclock.functions import clock
from tenderclock.operators import parties, tasks as ops
from tenderclock.params import DEFAULT_PARAMS as P
from tenderclock.sources import payloads as pl
from tests.builders import frame, ts


def _status(spark, rows, params=P):
    df = spark.createDataFrame(rows, "id long, date timestamp, completed_date timestamp, lot_status int")
    out = ops.with_status(df, params).select("id", "status").collect()
    return {r.id: r.status for r in out}


def test_task_status_branches(spark):
    rows = [
        (1, ts("2025-02-21 10:00"), ts("2025-02-10 10:00"), 1),   # completed, due next week
        (2, ts("2025-02-14 21:00"), None, 1),
        (3, ts("2025-02-14 20:59"), None, 1),
        (4, ts("2025-02-14 11:58"), None, 2),
        (5, ts("2025-02-14 11:57"), None, 2),
        (6, ts("2025-02-14 12:02"), None, 1),
        (7, ts("2025-01-14 12:00"), None, 5),
        (8, None, None, 5),
        (9, None, None, 1),
    ]
    assert _status(spark, rows) == {1: "done", 2: "upcoming", 3: "current", 4: "current",
                                    5: "overdue", 6: "overdue", 7: "current", 8: "current",
                                    9: "overdue"}


def test_business_midnight_is_upcoming_although_past(spark):
    late = dataclasses.replace(P, as_of=ts("2025-02-14 23:00"))
    assert _status(spark, [(1, ts("2025-02-14 21:30"), None, 1)], late) == {1: "upcoming"}


def test_overdue_days_count_from_business_day(spark):
    df = spark.createDataFrame([(1, ts("2025-02-14 09:00")), (2, ts("2024-12-01 09:00")),
                                (3, ts("2025-02-13 22:00"))], "id long, date timestamp")
    df = df.withColumns({"status": F.lit("overdue"),
                         "sorting_day": clock.business_day(F.col("date"), P)})
    out = {r.id: r.overdue_days for r in ops.with_overdue_days(df, P).collect()}
    assert out == {1: 0.0, 2: 75.0, 3: 0.0}


def test_date_window_bounds_at_millisecond_precision(spark):
    df = spark.createDataFrame([
        (1, ts("2024-11-26 00:00:00")), (2, ts("2024-11-26 00:00:00.001")),
        (3, ts("2024-11-26 00:00:00.000900")), (4, ts("2025-05-03 00:00:00")),
        (5, ts("2025-05-03 00:00:00.000999")), (6, ts("2025-05-03 00:00:00.001")), (7, None)],
        "id long, date timestamp")
    kept = sorted(r.id for r in ops.date_window(df, P).collect())
    assert kept == [2, 4, 5]


def test_business_sort_keys_with_and_without_time(spark):
    df = spark.createDataFrame([(1, ts("2025-02-14 22:00"), False), (2, ts("2025-02-14 22:00"), True),
                                (3, None, True)], "id long, date timestamp, no_time boolean")
    out = {r.id: (r.sorting_day, r.sorting_date) for r in ops.with_business_keys(df, P).collect()}
    assert out[1] == (dt.date(2025, 2, 15), "2025-02-15T01:00:00.000+03:00")
    assert out[2] == (dt.date(2025, 2, 15), "2025-02-15T23:23:59.999+03:00")
    assert out[3] == (None, None)


def test_iso_text_truncates_to_milliseconds(spark):
    df = spark.createDataFrame([(ts("2025-01-10 08:30:15.123456"),)], "d timestamp")
    assert df.select(clock.iso_text(F.col("d"))).first()[0] == "2025-01-10T08:30:15.123+00:00"


def test_registry_numbers(spark):
    df = spark.createDataFrame([(1, "A", None), (2, "A", "A"), (3, "A", "B"), (4, None, None),
                                (5, "A", "A ")],
                               "id long, registry_number string, eis_registry_number string")
    out = {r.id: (r.procedure_general_number, r.procedure_secondary_number, r.procedure_is_from_eis)
           for r in ops.with_registry_numbers(df).collect()}
    assert out == {1: ("A", None, False), 2: ("A", None, True), 3: ("B", "A", False),
                   4: (None, None, False), 5: ("A ", "A", False)}


def _rollup(spark, links, lots, orgs):
    return parties.customer_rollup(frame(spark, "lot_customers", links), frame(spark, "contragents", orgs),
                                   frame(spark, "lots", lots), viewer_id=1)


def test_customer_rollup_two_grains(spark):
    orgs = [{"id": i, "short_name": f"Org {i}"} for i in (1, 2, 3)]
    lots = [{"id": 11, "procedure_id": 7}, {"id": 12, "procedure_id": 7}]
    links = [{"lot_id": 11, "customer_id": c, "actual": True} for c in (1, 2)] + \
            [{"lot_id": 12, "customer_id": c, "actual": True} for c in (2, 3)] + \
            [{"lot_id": 12, "customer_id": 1, "actual": False}]
    out = {(r.grain, r.lot_id): ([c.customer_id for c in r.customers], r.is_user_customer)
           for r in _rollup(spark, links, lots, orgs).collect()}
    assert out == {("lot", 11): ([1, 2], True), ("lot", 12): ([2, 3], False),
                   ("procedure", None): ([1, 2, 3], True)}


def test_customer_rollup_dangling_link(spark):
    out = _rollup(spark, [{"lot_id": 11, "customer_id": 99, "actual": True}],
                  [{"lot_id": 11, "id": 11, "procedure_id": 7}], [{"id": 1}]).collect()
    assert len(out) == 2
    for r in out:
        assert r.is_user_customer is None
        assert len(r.customers) == 1 and all(v is None for v in r.customers[0])


def test_attach_customers_null_unified_matches_nothing(spark):
    orgs = [{"id": 1}]
    lots = [{"id": 11, "procedure_id": 7}]
    links = [{"lot_id": 11, "customer_id": 1, "actual": True}]
    rollup = _rollup(spark, links, lots, orgs)
    tasks = spark.createDataFrame([(1, 7, 11, None, None), (2, 7, 11, None, True),
                                   (3, 7, 11, None, False), (4, 7, 11, 5, None)],
                                  "id long, procedure_id long, lot_id long, subprocedure_id long, "
                                  "unified_protocol_for_all_lots boolean")
    out = {r.id: r.is_user_customer for r in parties.attach_customers(tasks, rollup).collect()}
    assert out == {1: None, 2: True, 3: True, 4: True}


def test_role_visibility_null_flag_differs_from_false(spark):
    df = spark.createDataFrame([(1, 2, True, None), (2, 2, True, False), (3, 1, True, None),
                                (4, 1, False, True), (5, 2, None, True), (6, None, True, True)],
                               "id long, type int, is_user_organizer boolean, is_user_customer boolean")
    assert sorted(r.id for r in ops.role_visibility(df).collect()) == [1, 3, 5]


def test_trade_start_gate(spark):
    df = spark.createDataFrame([(1, "trade-start", 1, 1), (2, "trade-start", 1, 2),
                                (3, "trade-start", 1, None), (4, None, 2, 5),
                                (5, "trade-start", 12, None), (6, "other", None, None),
                                (7, "Trade-Start", 1, 1)],
                               "id long, pseudo string, lot_status int, applics_count int")
    assert sorted(r.id for r in ops.trade_start_gate(df).collect()) == [2, 5, 6, 7]


def test_lot_counts_include_superseded(spark):
    lots = frame(spark, "lots", [{"id": 1, "procedure_id": 5, "actual": True},
                                 {"id": 2, "procedure_id": 5, "actual": False}])
    r = ops.lot_counts(lots).first()
    assert (r.lots_count, r.single_lot) == (2, False)


def _protocol_tasks(spark, single_lot):
    return spark.createDataFrame([(1, 7, 11, None, single_lot, 5)],
                                 "id long, procedure_id long, lot_id long, subprocedure_id long, "
                                 "single_lot boolean, step_status int")


GOOD = ('{"id":1,"name":"n","date":"2025-02-14T12:00:00.000+00:00","event_full_number":"A/1",'
        '"lot_number":1,"lot_name":"l","organizer_name":null,"organizer_inn":"1","organizer_kpp":"2",'
        '"organizer_ogrn":"3","user_fullname":"u","status":"overdue"}')


def _payloads(spark, bodies):
    return frame(spark, "feed_payloads", [{"payload_id": i, "viewer_id": 1, "fetched_at": ts("2025-02-14 00:00"),
                                           "body": b} for i, b in enumerate(bodies)])


def test_payload_acceptance_is_all_or_nothing(spark):
    no_lot = GOOD.replace('"lot_number":1', '"lot_number":null')
    missing = GOOD.replace('"status":"overdue"', '"other":1')
    bad_date = GOOD.replace(".000+00:00", ".00+00:00")
    text_id = GOOD.replace('"id":1', '"id":"7"')
    bodies = [f"[{GOOD},{GOOD},{no_lot}]", "[]", f"  [{GOOD}]\n", GOOD, f"[{GOOD}", None,
              f"[{missing}]", f"[{bad_date}]", f"[{text_id}]", "[1]"]
    out = {r.payload_id: (r.accepted, r.element_count)
           for r in pl.payload_acceptance(_payloads(spark, bodies)).collect()}
    assert out == {0: (False, 3), 1: (True, 0), 2: (True, 1), 3: (False, None), 4: (False, None),
                   5: (False, None), 6: (False, 1), 7: (False, 1), 8: (True, 1), 9: (False, 1)}


def test_bodies_that_are_not_one_json_array_are_unreadable(spark):
    """Corrupted bodies made up for this test."""
    late_id = GOOD.replace('"id":1', '"id":"12\\n"')
    bodies = [f"[{GOOD}][{GOOD}]", f"[{GOOD}] x]", f"[{GOOD}".replace('"', "'") + "]", "[NaN]", f"[{GOOD}],[{GOOD}]",
              f"[{GOOD}]" + ',"w":[1]', '["{}"]', f"[{late_id}]", f"[{GOOD.replace('1,', '1.0,', 1)}]"]
    payloads = _payloads(spark, bodies)
    out = {r.payload_id: (r.accepted, r.element_count) for r in pl.payload_acceptance(payloads).collect()}
    assert out == {**{i: (False, None) for i in range(6)}, 6: (False, 1), 7: (False, 1), 8: (False, 1)}
    assert {r.payload_id for r in pl.ingest_events(payloads).collect()} == {6, 7, 8}


def test_ingest_keeps_every_element_with_nulls(spark):
    odd = '{"id":"x","name":5,"lot_number":"3","status":{"a":1}}'
    rows = pl.ingest_events(_payloads(spark, [f"[{GOOD},{odd},7,null]"])).orderBy("position").collect()
    assert [r.position for r in rows] == [0, 1, 2, 3]
    assert (rows[0].id, rows[0].lot_number, rows[0].organizer_name) == (1, 1, None)
    assert (rows[1].id, rows[1].name, rows[1].lot_number, rows[1].status) == (None, "5", 3, '{"a":1}')
    assert all(v is None for v in rows[2][2:]) and all(v is None for v in rows[3][2:])


def test_event_times_use_the_texts_own_offset(spark):
    df = spark.createDataFrame([("2025-02-15T01:00:00.000+03:00",), ("2025-02-30T01:00:00.000Z",)],
                               "date string")
    rows = pl.with_event_times(df).collect()
    assert rows[0].event_day == dt.date(2025, 2, 15)
    assert rows[0].event_ts == dt.datetime(2025, 2, 14, 22, 0)
    assert rows[0].event_local == dt.datetime(2025, 2, 15, 1, 0)
    assert (rows[1].event_ts, rows[1].event_day) == (None, None)


def test_account_match_is_exact(spark):
    from tenderclock.operators import accounts
    # Made-up account and phrases for the test.
    directory = spark.createDataFrame([("user1", "synthetic-1"), ("user2", "synthetic-2"),
                                       ("user2", "synthetic-2")], "username string, secret_phraze string")
    attempts = spark.createDataFrame([(1, "user1", "synthetic-1"), (2, "USER1", "synthetic-1"),
                                      (3, "user1", "synthetic-2"), (4, None, None)],
                                     "attempt_id long, username string, password string")
    out = {r.attempt_id: r.matched for r in accounts.account_match(attempts, directory).collect()}
    assert out == {1: True, 2: False, 3: False, 4: False}
