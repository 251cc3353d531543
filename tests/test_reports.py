"""Laws of the deadline reports that have no exact reference SQL."""

from __future__ import annotations

import bisect

from pyspark.sql import functions as F

from tenderclock import jobs
from tests.conftest import data_dir


def test_overdue_percentiles_are_within_one_percent_of_rank(spark):
    path = data_dir("sf0.01")
    report = jobs.overdue_task_report(spark, path).filter(
        (F.col("status") == "overdue") & F.col("overdue_days").isNotNull())
    orgs = jobs.tables_at(spark, path).procedures.select(
        F.col("id").alias("procedure_id"), "organizer_contragent_id")
    values = {}
    for r in report.join(orgs, "procedure_id", "left").select(
            "organizer_contragent_id", "overdue_days").collect():
        values.setdefault(r.organizer_contragent_id, []).append(r.overdue_days)
    for r in jobs.approx_overdue_percentiles(spark, path).collect():
        vals = sorted(values[r.organizer_contragent_id])
        n = len(vals)
        assert r.overdue_tasks == n
        assert vals[0] <= r.p50 <= r.p90 <= vals[-1]
        for v, q in ((r.p50, 0.5), (r.p90, 0.9)):
            rank = bisect.bisect_right(vals, v)
            assert abs(rank - q * n) <= max(1, 0.01 * n) or (
                bisect.bisect_left(vals, v) <= q * n <= rank)


def test_overdue_counts_add_up(spark):
    path = data_dir("odd")
    counts = jobs.overdue_counts_by_organizer(spark, path)
    total = counts.select(F.sum(F.col("done") + F.col("upcoming") + F.col("current")
                                + F.col("overdue"))).first()[0]
    assert total == jobs.overdue_task_report(spark, path).count()


def test_merge_audit_and_dedupe_partition_the_live_tasks(spark):
    path = data_dir("odd")
    survivors = jobs.dedupe_tasks(spark, path).count()
    merged_away = jobs.duplicate_task_audit(spark, path).count()
    assert survivors + merged_away == jobs.overdue_task_report(spark, path).count()


def test_participants_agree_with_viewer_participation(spark):
    path = data_dir("odd")
    named = {r.procedure_id for r in jobs.procedure_participants(spark, path)
             .filter(F.col("contragent_id") == 1).collect()}
    flags = {r.id: r.participates for r in jobs.viewer_participates(spark, path).collect()}
    assert {i for i, p in flags.items() if p} == named & set(flags)
