"""JSON export, staging, the payload stream and the event store."""

from __future__ import annotations

import glob
import json
import tempfile

from pyspark.sql import functions as F

from tenderclock import jobs
from tenderclock.params import DEFAULT_PARAMS
from tenderclock.schemas import CORE_SCHEMAS
from tenderclock.session import use_session_zone
from tenderclock.sources import payloads as pl, staging
from tenderclock.sources.tables import read_table
from tenderclock.streaming import ingest, store
from tests.conftest import data_dir
from tests.support import spark_rows

TASK_COLUMNS = [f.name for f in CORE_SCHEMAS["calendar_todos"].fields]


def _tasks(spark, folder="odd"):
    use_session_zone(spark, DEFAULT_PARAMS)
    return read_table(spark, data_dir(folder), "calendar_todos")


def test_staging_rerun_replaces_copies(spark):
    root = tempfile.mkdtemp(prefix="stage-")
    first = {r.table_name: r.row_count for r in
             staging.stage_tables(spark, data_dir("odd"), root, ("lot_customers", "protocol")).collect()}
    second = {r.table_name: r.row_count for r in
              staging.stage_tables(spark, data_dir("odd"), root, ("lot_customers", "protocol")).collect()}
    expected = {n: read_table(spark, data_dir("odd"), n).count() for n in ("lot_customers", "protocol")}
    assert first == second == expected


def _split_payloads(spark, folder, parts):
    src = tempfile.mkdtemp(prefix="payload-src-")
    payloads = read_table(spark, data_dir(folder), "feed_payloads")
    for i in range(parts):
        (payloads.filter(F.col("payload_id") % parts == i).coalesce(1)
         .write.parquet(f"{src}/part={i}"))
    return src


def test_stream_restart_loses_nothing_and_duplicates_nothing(spark):
    use_session_zone(spark, DEFAULT_PARAMS)
    src = _split_payloads(spark, "odd", 3)
    run = tempfile.mkdtemp(prefix="stream-")
    live = tempfile.mkdtemp(prefix="stream-src-")
    import shutil
    shutil.copytree(f"{src}/part=0", f"{live}/part=0")
    first = ingest.run_ingest(spark, live, f"{run}/sink", f"{run}/cp", files_per_batch=1).count()
    for i in (1, 2):
        shutil.copytree(f"{src}/part={i}", f"{live}/part={i}")
    again = ingest.run_ingest(spark, live, f"{run}/sink", f"{run}/cp", files_per_batch=1)
    expected = pl.client_event_load(read_table(spark, data_dir("odd"), "feed_payloads")).select(
        *ingest.STREAM_EVENT_COLUMNS)
    assert 0 < first < again.count()
    assert spark_rows(again) == spark_rows(expected)
    rejected = ingest.rejected_ingest(spark, f"{run}/sink").select("payload_id")
    verdicts = pl.payload_acceptance(read_table(spark, data_dir("odd"), "feed_payloads"))
    assert spark_rows(rejected) == spark_rows(verdicts.filter(~F.col("accepted")).select("payload_id"))


def test_event_store_ignores_order_and_repeats(spark):
    use_session_zone(spark, DEFAULT_PARAMS)
    events = pl.loaded_events(read_table(spark, data_dir("odd"), "feed_payloads"))
    early, late = events.filter(F.col("payload_id") % 2 == 0), events.filter(F.col("payload_id") % 2 == 1)
    a, b = tempfile.mkdtemp(prefix="store-a-"), tempfile.mkdtemp(prefix="store-b-")
    store.upsert_events(spark, a, early)
    one = store.upsert_events(spark, a, late)
    store.upsert_events(spark, b, late)
    store.upsert_events(spark, b, early)
    other = store.upsert_events(spark, b, early)
    assert spark_rows(one) == spark_rows(other)
    keys = one.groupBy("viewer_id", "id").count()
    assert keys.filter(F.col("count") > 1).count() == 0


def test_event_store_appends_only_new_versions(spark):
    use_session_zone(spark, DEFAULT_PARAMS)
    events = pl.loaded_events(read_table(spark, data_dir("odd"), "feed_payloads"))
    root = tempfile.mkdtemp(prefix="store-rerun-") + "/events"
    one = spark_rows(store.upsert_events(spark, root, events.filter("payload_id % 2 = 0")))
    held = store.read_versions(spark, root).count()
    assert spark_rows(store.upsert_events(spark, root, events.filter("payload_id % 2 = 0"))) == one
    assert store.read_versions(spark, root).count() == held > 0


def test_registered_stream_and_store_can_be_run_again(spark):
    """A table stored as a folder, and a second call that finds nothing new."""
    source = tempfile.mkdtemp(prefix="payload-folder-")
    read_table(spark, data_dir("odd"), "feed_payloads").repartition(3).write.parquet(f"{source}/feed_payloads.parquet")
    for job in (jobs.streaming_event_ingest, jobs.event_store_upsert):
        first = spark_rows(job(spark, source))
        assert first and spark_rows(job(spark, source)) == first
