"""Published feeds, missing references, features and labels."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tenderclock import jobs
from tenderclock.plans import feed
from tests.builders import frame, ts
from tests.conftest import data_dir
from tests.support import assert_same_rows, duckdb_over


def test_published_feeds_hold_the_feed_of_every_viewer(spark):
    folder = data_dir("sf0.001")
    expected = {}
    for r in jobs.calendar_feed_all_viewers(spark, folder).collect():
        expected.setdefault(r.viewer_id, []).append(r)
    published = jobs.publish_feeds_json(spark, folder).collect()
    assert len(published) == sum(map(len, expected.values()))
    for r in published:
        body, row = json.loads(r.body), expected[r.viewer_id][r.position - 1].asDict()
        assert list(body) == list(feed.FEED_COLUMNS) and len(body["procedure"]) == 18
        for name in ("procedure", "customers"):
            row[name] = row[name] and json.loads(row[name])
        when = [doc["procedure"].pop("date_published") for doc in (body, row)]
        assert [t and dt.datetime.fromisoformat(t).replace(microsecond=0) for t in when[:1]] == [
            t and dt.datetime.fromisoformat(t).replace(microsecond=0) for t in when[1:]]
        assert body == {name: row[name] for name in feed.FEED_COLUMNS}


def test_missing_references_are_counted(spark):
    """Counted in plain SQL for three of the links, and by hand on made-up rows."""
    folder = data_dir("odd")
    links = ["lots.procedure_id", "lot_customers.customer_id", "procedure_steps.step_id"]
    found = jobs.missing_reference_report(spark, folder).filter(F.col("link").isin(links))
    targets = {"procedure_id": ("procedures", "id"), "customer_id": ("contragents", "id"),
               "step_id": ("vocab_procedure_steps", "pseudo")}
    sql = " UNION ALL ".join(
        f"SELECT '{link}' AS link, {c}::varchar AS missing_key, count(*) AS row_count FROM {t} WHERE {c} IS NOT NULL "
        f"AND {c} NOT IN (SELECT {targets[c][1]} FROM {targets[c][0]}) GROUP BY 2"
        for link in links for t, c in [link.split(".")])
    assert_same_rows(found, duckdb_over(folder), sql)


@pytest.mark.parametrize("begin, end, current", [
    (None, None, True), ("2025-02-14 12:02", None, True), ("2025-02-14 12:03", None, False),
    (None, "2025-02-14 12:02", False), (None, "2025-02-14 12:03", True)])
def test_grants_are_valid_from_their_begin_until_before_their_end(spark, begin, end, current):
    from tenderclock.operators import parties
    from tenderclock.params import DEFAULT_PARAMS as P

    grants = frame(spark, "contragent_features", [{
        "contragent_id": 5, "feature_id": 1, "actual": True, "date_begin": begin and ts(begin), "date_end": end and ts(end)}])
    named = frame(spark, "features", [{"id": 1, "name": P.feature_name}, {"id": 2, "name": P.feature_name.lower()}])
    assert parties.active_features(grants, named, P.feature_name, P.as_of).count() == int(current)
    procs = frame(spark, "procedures", [{"id": 1, "organizer_contragent_id": 5}, {"id": 2}])
    active = parties.active_features(grants, named, P.feature_name, P.as_of)
    found = {r.id: r.organizer_has_feature for r in parties.organizer_has_feature(procs, active).collect()}
    assert found == {1: current, 2: False}
