"""Histories, duplicates, reach, payload changes and alerts on hand-built rows (all made up)."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F

from tenderclock import jobs
from tenderclock.operators.components import components
from tenderclock.plans import duplicates, histories, reach
from tenderclock.schemas import CORE_SCHEMAS
from tenderclock.sources import payloads as pl
from tenderclock.sources.tables import tables_from
from tenderclock.streaming import alerts
from tests.builders import frame, ts
from tests.conftest import data_dir


def plain(df):
    """Rows as tuples with times as short UTC text."""
    times = [F.date_format(c, "MM-dd HH:mm").alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes]
    return sorted(map(tuple, df.select(*times).collect()), key=repr)


def tasks_at(spark, rows, no_time=False):
    """Tables with one lot per task; a row is (organizer, published, due, completed)."""
    tables = {name: [] for name in ("calendar_todos", "procedures", "lots")}
    for i, (organizer, published, due, completed) in enumerate(rows, 1):
        tables["procedures"].append({"id": i, "organizer_contragent_id": organizer, "actual": True,
                                     "date_published": published and ts(published)})
        tables["lots"].append({"id": i, "procedure_id": i, "actual": True})
        tables["calendar_todos"].append({"id": i, "type_id": 1, "procedure_id": i, "lot_id": i, "date": due and ts(due),
                                         "completed_date": completed and ts(completed)})
    tables["vocab_calendar_todo_types"] = [{"id": 1, "no_time": no_time}]
    return tables_from(spark, {name: frame(spark, name, rows) for name, rows in tables.items()})


def test_touching_grants_form_one_period(spark):
    grants = [(1, "2025-01-01", "2025-03-01"), (1, "2025-02-01", "2025-04-01"), (1, "2025-04-01", "2025-05-01"),
              (1, "2025-02-01", "2025-04-01"), (1, "2025-06-01", "2025-06-01"), (1, "2025-07-01", None),
              (2, None, "2025-01-05"), (2, "2025-01-06", "2025-01-07"), (3, None, None)]
    held = frame(spark, "contragent_features", [
        {"contragent_id": c, "feature_id": 9, "actual": True, "date_begin": b and ts(b), "date_end": e and ts(e)}
        for c, b, e in grants] + [{"contragent_id": 4, "feature_id": 9, "actual": None}, {"contragent_id": 4, "feature_id": 8,
                                                                                        "actual": True}])
    published = [(1, "2025-05-01"), (1, "2025-01-01"), (1, "2025-04-30 23:59"), (2, "2025-01-05"), (3, "1999-01-01"), (3, None)]
    procs = frame(spark, "procedures", [{"id": i, "organizer_contragent_id": c, "date_published": d and ts(d)}
                                        for i, (c, d) in enumerate(published)])
    found = histories.feature_periods(held, frame(spark, "features", [{"id": 9, "name": "x"}]), procs)
    assert plain(found) == sorted([
        (1, 9, "x", "01-01 00:00", "05-01 00:00", 2), (1, 9, "x", "07-01 00:00", None, 0),
        (2, 9, "x", None, "01-05 00:00", 0), (2, 9, "x", "01-06 00:00", "01-07 00:00", 0), (3, 9, "x", None, None, 1)], key=repr)


def test_open_tasks_peak_between_two_turns(spark):
    day, late = "2025-02-01 ", "2025-02-03 10:00"
    rows = [(5, day + "09:00", None, day + "11:00"), (5, day + "10:00", None, day + "12:00"), (5, day + "11:00", None, None),
            (6, day + "23:00", None, None), (6, "2025-02-02 01:00", None, late), (6, "2025-02-20", None, None),
            (7, day + "09:00", None, day + "09:00"), (None, day + "09:00", None, None), (8, None, None, None)]
    assert plain(histories.open_task_peaks(tasks_at(spark, rows))) == [
        (5, 2, "02-01 10:00", "02-01 12:00"), (6, 2, "02-02 01:00", "02-03 10:00")]


def test_completion_curve_counts_open_tasks(spark):
    rows = [(1, "2025-02-10", None, "2025-02-11 01:00"), (1, "2025-02-12 01:00", None, None),
            (1, "2025-02-01", None, "2025-02-04"), (1, "2025-02-01", None, "2025-01-01"), (1, "2025-03-01", None, None)]
    assert plain(histories.completion_curve(tasks_at(spark, rows))) == [(1, 1, 3, 1, pytest.approx(2 / 3)), (1, 3, 1, 1, 0.0)]


def test_close_deadlines_form_runs(spark):
    rows = [(1, None, f"2025-02-01 {t}", None) for t in ("10:00", "10:04", "10:08", "10:13", "23:58")]
    rows += [(1, None, "2025-02-02 00:01", None), (2, None, "2025-02-02 00:01", None), (None, None, "2025-02-01 10:00", None)]
    rows += [(1, None, "2025-02-01 10:10", "2025-01-01")]
    found = plain(histories.deadline_clashes(tasks_at(spark, rows)))
    assert found == [(1, "02-01 10:00", "02-01 10:08", 3, 3), (1, "02-01 23:58", "02-02 00:01", 2, 2)]
    assert not plain(histories.deadline_clashes(tasks_at(spark, rows, no_time=True)))


def test_step_transitions_have_exact_medians(spark):
    steps = [(1, "a", "2025-05-01"), (2, "b", "2025-05-03"), (3, None, "2025-05-03"), (4, "a", "2025-06-01"),
             (5, "b", "2025-06-02"), (6, "c", None)]
    taken = [(1, 1), (1, 1), (1, 2), (1, 3), (2, 4), (2, 5), (2, 6), (None, 5), (3, 99)]
    found = histories.step_transitions(
        frame(spark, "calendar_todos", [{"id": i, "lot_id": lot, "procedure_step_id": s} for i, (lot, s) in enumerate(taken)]),
        frame(spark, "procedure_steps", [{"id": i, "step_id": c, "date_end": d and ts(d)} for i, c, d in steps]))
    assert plain(found) == sorted([("a", "b", 2, 1.5), ("b", None, 1, 0.0)], key=repr)


def test_components_of_an_id_with_most_links(spark):
    chance = random.Random(3)
    links = [(9_000, i) if i % 2 else (i, 9_000) for i in range(1_000, 4_000)]
    links += [(chance.randrange(5_000, 8_000), chance.randrange(5_000, 8_000)) for _ in range(1_200)]
    links += [(1_000, 17), (8_500, 8_500), (None, 8_600)]
    group = {}
    for a, b in links:
        if a is not None and a != b:
            merged = group.get(a, {a}) | group.get(b, {b})
            group.update(dict.fromkeys(merged, merged))
    found = components(spark.createDataFrame(links, "a long, b long"), "test").collect()
    assert sorted(map(tuple, found)) == sorted((i, min(ids)) for i, ids in group.items())


def test_components_follow_chains_in_any_order(spark):
    ids = list(range(200))
    random.Random(1).shuffle(ids)
    links = [*zip(ids, ids[1:]), (1000, 1001), (1001, 1000)]
    found = {r.id: r.component_id for r in components(spark.createDataFrame(links, "a long, b long"), "test").collect()}
    assert found == {i: 0 for i in ids} | {1000: 1000, 1001: 1000}


def test_organisations_are_grouped_over_shared_values(spark):
    rows = [(5, " 77 ", "1", "A"), (4, "77", None, "ООО  «Ёлка»"), (9, None, "", "ооо «ёлка» "), (6, "", "2", " "),
            (7, None, "3", ""), (8, None, "2", None), (1, "78", "77", "ООО Ёлка")]
    orgs = frame(spark, "contragents", [{"id": i, "inn": a, "ogrn": b, "full_name": c, "kpp": "1"} for i, a, b, c in rows])
    assert plain(duplicates.organisation_duplicates(orgs)) == [(4, 4, 3), (5, 4, 3), (6, 6, 2), (8, 6, 2), (9, 4, 3)]
    assert duplicates.organisation_duplicates(orgs.limit(0)).count() == 0


def test_similar_lots_are_all_found(spark):
    draw = random.Random(7)
    words = [chr(97 + i) * 2 for i in range(14)]
    texts = [" ".join(draw.sample(words, draw.randint(1, 9))) for _ in range(300)]
    texts += ["Поставка бумаги А4", "ПОСТАВКА: бумаги, А4", "поставка бумаги а4 срочно", None, " — ", "x_x x"]
    found = plain(duplicates.similar_lots(frame(spark, "lots", [{"id": i, "subject": t} for i, t in enumerate(texts)])))
    groups = {}
    for i, t in enumerate(texts):
        cut = frozenset("".join(c if c.isalnum() else " " for c in (t or "").lower()).split())
        if cut:
            groups.setdefault(cut, []).append(i)
    expected = [(g[0], g[0], 1.0, len(g), len(g)) for g in groups.values() if len(g) > 1]
    for a, x in groups.items():
        for b, y in groups.items():
            if x[0] < y[0] and 4 * len(a & b) >= 3 * len(a | b):
                expected.append((x[0], y[0], len(a & b) / len(a | b), len(x), len(y)))
    assert (300, 302, 0.75, 2, 1) in found
    assert found == sorted(expected, key=repr)


def test_reach_is_close_to_the_exact_number(spark):
    days = {f"2025-02-{d:02d}": {v for v in range(3000) if v % d == 0} for d in (1, 2, 3, 7)}
    rows = [(d, v) for d, held in days.items() for v in held]
    sketches = spark.createDataFrame(rows, "day string, v long").groupBy(F.to_date("day").alias("day")).agg(
        F.hll_sketch_agg("v", reach.SKETCH_SIZE).alias("sketch"))
    found = reach.viewer_reach(sketches).collect()
    assert len(found) == 10
    for r in found:
        exact = len(set().union(*[held for d, held in days.items() if str(r.first_day) <= d <= str(r.last_day)]))
        assert abs(r.viewers - exact) <= 0.02 * exact


def test_daily_summaries_count_the_viewers_of_the_feeds(spark):
    folder = data_dir("sf0.001")
    exact = {r[0]: r[1] for r in jobs.calendar_counts_all_viewers(spark, folder).groupBy("sorting_day").agg(
        F.countDistinct("viewer_id")).collect()}
    found = {r.first_day: r.viewers for r in jobs.viewer_reach(spark, folder).filter("first_day = last_day").collect()}
    assert found.keys() == exact.keys() and all(abs(found[d] - exact[d]) < 0.05 * exact[d] for d in exact)


def body(*events):
    """A payload body; an event is (id, status, due text)."""
    keys = ("event_full_number", "lot_name", "organizer_name", "organizer_inn", "organizer_kpp", "organizer_ogrn", "user_fullname")
    return json.dumps([dict.fromkeys(keys) | {"id": i, "name": "n", "status": s, "lot_number": 1,
                                              "date": f"{due}:00.000+00:00"} for i, s, due in events])


def fetches(spark, rows):
    """Payloads (payload_id, viewer_id, fetched_at, body)."""
    return spark.createDataFrame([(p, v, ts(t), b) for p, v, t, b in rows], CORE_SCHEMAS["feed_payloads"])


NOON = "2025-02-14T12:00"


def expected_alerts(payloads):
    """All versions of each event in time order, straight from the rule."""
    latest = payloads.agg(F.max("fetched_at")).first()[0]
    versions = {}
    for r in pl.loaded_events(payloads).orderBy("fetched_at", "payload_id", "position").collect():
        versions.setdefault((r.viewer_id, r.id), {})[r.fetched_at, r.payload_id] = r
    found = {}
    for key, held in versions.items():
        held = [held[k] for k in sorted(held)]
        for r, after in zip(held, [*held[1:], None]):
            at = max(r.event_ts, r.fetched_at)
            if r.status != "done" and (after is None or at < after.fetched_at) and at <= latest:
                found[*key, r.event_ts] = min(at, found.get((*key, r.event_ts), at))
    return sorted((*k, v) for k, v in found.items())


def test_alerts_do_not_depend_on_arrival_order_or_restarts(spark, tmp_path):
    """Payloads arrive one file at a time, in reverse, with a stop in between."""
    rows = [(1, 1, "2025-02-14 09:00", body((1, "open", NOON), (2, None, NOON), (3, "open", NOON))),
            (2, 1, "2025-02-14 11:00", body((1, "done", NOON))), (3, 1, "2025-02-14 13:00", body((2, "done", NOON))),
            (4, 1, "2025-02-14 14:00", body((3, "open", "2025-02-14T15:00"), (3, "open", "2025-02-14T13:30"))),
            (5, 2, "2025-02-14 14:30", "broken"), (6, 2, "2025-02-14 10:00", body((1, "open", "2025-02-14T14:30"))),
            (7, 2, "2025-02-14 10:00", body((9, "open", "2025-02-14T14:31")))]
    source = str(tmp_path / "in")
    run = [source, str(tmp_path / "alerts"), str(tmp_path / "checkpoint")]
    whole = fetches(spark, rows)
    for half in (rows[:3:-1], rows[3::-1]):
        for row in half:
            fetches(spark, [row]).coalesce(1).write.mode("append").parquet(source)
        found = alerts.run_alerts(spark, *run, files_per_batch=2)
    again = alerts.run_alerts(spark, *run)
    expected = expected_alerts(whole)
    assert [(v, i, f"{a:%H:%M}") for v, i, _, a in expected] == [(1, 2, "12:00"), (1, 3, "12:00"), (1, 3, "14:00"), (2, 1, "14:30")]
    assert sorted(map(tuple, found.collect())) == expected == sorted(map(tuple, again.collect()))


def test_alerts_of_given_payloads(spark):
    folder = data_dir("sf0.001")
    found = jobs.overdue_alerts(spark, folder)
    assert sorted(map(tuple, found.collect())) == expected_alerts(spark.read.parquet(f"{folder}/feed_payloads.parquet"))
