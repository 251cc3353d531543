"""Runnable jobs: each takes a session and the folder holding the tables.

Every job reads the source tables under their declared schemas, applies the
default :class:`~tenderclock.params.CalendarParams` (viewer 1, as of
2025-02-14 12:02 UTC, window 2024-11-26 to 2025-05-03, business offset +180
minutes, session zone UTC) and returns a lazy DataFrame.  Jobs that must
persist something (staging, JSON export, the stream and the event store)
write under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderclock.functions import clock, numbers
from tenderclock.operators import accounts, calendar_views as views, parties, steps
from tenderclock.operators import tasks as ops
from tenderclock.params import DEFAULT_PARAMS as P
from tenderclock.plans import checks, client, duplicates, feed, histories, reach, reports
from tenderclock.session import new_run_dir, use_session_zone, work_root
from tenderclock.sources import export, payloads as pl, staging
from tenderclock.sources.tables import Tables, load_tables, read_table
from tenderclock.streaming import alerts, ingest, store


def tables_at(spark: SparkSession, sf_dir: str) -> Tables:
    use_session_zone(spark, P)
    return load_tables(spark, sf_dir)


def _payloads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fetched payloads; of a key that a JSON object repeats, the last value counts."""
    use_session_zone(spark, P)
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return read_table(spark, sf_dir, "feed_payloads")


def _lot_status(t: Tables) -> DataFrame:
    return ops.lot_view(t.lots).select("lot_id", "lot_status")


def _tasks_with_procedure_and_lot(t: Tables) -> DataFrame:
    return ops.attach_lot(ops.with_registry_numbers(
        ops.attach_procedure(t.calendar_todos, t.procedures)), t.lots)


# ---- sources and sinks -------------------------------------------------------------

def scan_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage every source table under the work root; one row count per table."""
    use_session_zone(spark, P)
    return staging.stage_tables(spark, sf_dir, f"{work_root(spark)}/staged")


def export_feed_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export tasks as JSON Lines and return one JSON array of tasks per procedure."""
    t = tables_at(spark, sf_dir)
    export.export_feed_json(t.calendar_todos, new_run_dir(spark, "tasks-json"))
    return export.json_arrays(t.calendar_todos, "procedure_id", "id")


def payload_acceptance(spark: SparkSession, sf_dir: str) -> DataFrame:
    return pl.payload_acceptance(_payloads(spark, sf_dir))


def ingest_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    return pl.ingest_events(_payloads(spark, sf_dir))


def client_event_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Typed events of accepted payloads; verdicts and rejects are written alongside."""
    run = new_run_dir(spark, "client-load")
    pl.judge(_payloads(spark, sf_dir)).drop("body").write.mode("overwrite").parquet(f"{run}/judged")
    judged = spark.read.parquet(f"{run}/judged")
    judged.select("payload_id", "viewer_id", "accepted", "element_count").write.mode(
        "overwrite").parquet(f"{run}/verdicts")
    pl.rejected_of(judged).write.mode("overwrite").parquet(f"{run}/rejected")
    events = pl.loaded_events_of(judged).select(*pl.LOADED_COLUMNS)
    events.write.mode("overwrite").parquet(f"{run}/events")
    return spark.read.parquet(f"{run}/events")


# ---- client views --------------------------------------------------------------------

def event_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    events = pl.with_event_times(pl.ingest_events(_payloads(spark, sf_dir)))
    return events.select("payload_id", "position", "date", "event_ts", "event_local", "event_day")


def upcoming_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    events = pl.loaded_events(_payloads(spark, sf_dir))
    return views.upcoming_events(events, client.TODAY).select(
        "payload_id", "position", "id", "event_day", "status")


def past_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    events = pl.loaded_events(_payloads(spark, sf_dir))
    return views.past_events(events, client.TODAY).select(
        "payload_id", "position", "id", "event_day", "status")


def first_event_per_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    events = pl.loaded_events(_payloads(spark, sf_dir))
    return views.first_event_per_day(events).select("payload_id", "event_day", "position", "id",
                                                    "name")


def month_spine(spark: SparkSession, sf_dir: str) -> DataFrame:
    return views.month_spine(pl.loaded_events(_payloads(spark, sf_dir)), shift=1)


def month_grid(spark: SparkSession, sf_dir: str) -> DataFrame:
    return client.month_grid(_payloads(spark, sf_dir))


def event_cards(spark: SparkSession, sf_dir: str) -> DataFrame:
    cards = views.event_cards(pl.loaded_events(_payloads(spark, sf_dir)))
    return cards.select("payload_id", "position", "name", "time_text", "day_text",
                        "event_full_number", "lot_number", "lot_name", "organizer_name",
                        "organizer_inn", "organizer_kpp", "organizer_ogrn", "user_fullname")


def payload_quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    return client.payload_quality_report(_payloads(spark, sf_dir))


def month_calendar_grid(spark: SparkSession, sf_dir: str) -> DataFrame:
    return client.month_calendar_grid(_payloads(spark, sf_dir))


def agenda_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    return client.agenda_report(_payloads(spark, sf_dir))


# ---- filters, derivations and joins on tasks -------------------------------------------

def live_tasks(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = tables_at(spark, sf_dir)
    joined = ops.attach_lot(ops.attach_procedure(t.calendar_todos, t.procedures), t.lots)
    return ops.live_tasks(joined).select("id")


def task_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = tables_at(spark, sf_dir)
    return ops.with_status(t.calendar_todos.join(_lot_status(t), "lot_id", "left"), P).select(
        "id", "status")


def overdue_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = tables_at(spark, sf_dir)
    df = ops.with_status(t.calendar_todos.join(_lot_status(t), "lot_id", "left"), P)
    df = df.withColumn("sorting_day", clock.business_day(F.col("date"), P))
    return ops.with_overdue_days(df, P).select("id", "overdue_days")


def iso_timestamps(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = tables_at(spark, sf_dir)
    return t.calendar_todos.select("id", clock.iso_text(F.col("date")).alias("date_text"),
                                   clock.iso_text(F.col("completed_date")).alias("completed_text"))


def business_sort_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = tables_at(spark, sf_dir)
    typed = ops.attach_task_type(t.calendar_todos, t.vocab_calendar_todo_types)
    return ops.with_business_keys(typed, P).select("id", "sorting_day", "sorting_date")


def date_window(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = tables_at(spark, sf_dir)
    return ops.date_window(t.calendar_todos, P).select("id", "date")


def collapse_lot_number(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = tables_at(spark, sf_dir)
    return ops.collapse_lot_number(_tasks_with_procedure_and_lot(t)).select("id", "lot_number")


def event_number(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = tables_at(spark, sf_dir)
    df = ops.collapse_lot_number(_tasks_with_procedure_and_lot(t))
    return df.select("id", numbers.event_full_number(
        F.col("procedure_general_number"), F.col("lot_number")).alias("event_full_number"))


def search_keywords(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = tables_at(spark, sf_dir)
    df = ops.with_search_keywords(_tasks_with_procedure_and_lot(t))
    return df.select("id", F.col("search_keywords").alias("keywords"))


def trade_start_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = tables_at(spark, sf_dir)
    typed = ops.attach_task_type(t.calendar_todos, t.vocab_calendar_todo_types)
    joined = ops.attach_lot(typed, t.lots).join(
        t.lot_stats.select("lot_id", "applics_count"), "lot_id", "left")
    return ops.trade_start_gate(joined).select("id")


def _customer_rollup(t: Tables) -> DataFrame:
    return parties.customer_rollup(t.lot_customers, t.contragents, t.lots, P.viewer_id)


def _tasks_with_customers(t: Tables, tasks: DataFrame) -> DataFrame:
    flags = parties.procedure_flags(t.procedures, P.viewer_id).withColumnRenamed(
        "id", "procedure_id")
    procs = ops.procedure_view(t.procedures).select("procedure_id", ops.UNIFIED).join(
        flags, "procedure_id", "left")
    return parties.attach_customers(tasks.join(procs.hint("shuffle_hash"), "procedure_id", "left"), _customer_rollup(t))


def role_visibility(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = tables_at(spark, sf_dir)
    typed = ops.attach_task_type(t.calendar_todos, t.vocab_calendar_todo_types)
    return ops.role_visibility(_tasks_with_customers(t, typed)).select(
        "id", "type", "is_user_organizer", "is_user_customer")


def attach_task_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = tables_at(spark, sf_dir)
    return ops.attach_task_type(t.calendar_todos, t.vocab_calendar_todo_types).select(
        "id", "name", "button_action", "no_time", "order_number", "pseudo", "type")


def attach_procedure(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = tables_at(spark, sf_dir)
    return ops.attach_procedure(t.calendar_todos, t.procedures).select(
        "id", "procedure_name", "procedure_inner_number", "procedure_type", "small_biz_only",
        ops.UNIFIED, "organizer_contragent_id", "organizer_user_id", "procedure_actual")


def attach_lot(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = tables_at(spark, sf_dir)
    return ops.attach_lot(t.calendar_todos, t.lots).select(
        "id", "lot_number", "lot_status", "rpz_number", "lot_name", "lot_actual")


def attach_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = tables_at(spark, sf_dir)
    return ops.attach_stats(t.calendar_todos, t.lots, t.lot_stats).select(
        "id", "lots_count", "single_lot", "applics_count")


def attach_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = tables_at(spark, sf_dir)
    return _tasks_with_customers(t, t.calendar_todos).select("id", "customers", "is_user_customer")


def attach_step(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = tables_at(spark, sf_dir)
    return steps.attach_step(t.calendar_todos, t.procedure_steps, t.vocab_procedure_steps).select(
        "id", "step_code", "step_status", "step_start", "step_end")


def match_protocols(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = tables_at(spark, sf_dir)
    counted = t.calendar_todos.join(ops.lot_counts(t.lots), "procedure_id", "left")
    stepped = steps.attach_step(counted, t.procedure_steps, t.vocab_procedure_steps)
    return steps.match_protocols(stepped, t.protocol).select(
        "id", "protocol_type", "protocol_status", "protocol_oos_id",
        "protocol_oos_publish_status", F.col("oos_protocol_publish_status").alias("label"))


def protocol_publish_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    return steps.protocol_labels(tables_at(spark, sf_dir).protocol)


# ---- procedures and parties ----------------------------------------------------------------

def registry_numbers(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = tables_at(spark, sf_dir)
    return ops.with_registry_numbers(t.procedures).select(
        "id", F.col("procedure_general_number").alias("general_number"),
        F.col("procedure_secondary_number").alias("secondary_number"),
        F.col("procedure_is_from_eis").alias("is_from_eis"))


def publisher_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = tables_at(spark, sf_dir)
    df = ops.with_registry_numbers(t.procedures).join(
        parties.user_view(t.users), "organizer_user_id", "left")
    names = (F.col("last_name"), F.col("first_name"), F.col("middle_name"))
    return df.select("id", numbers.full_name(*names).alias("user_fullname"),
                     numbers.publisher_line(F.col("procedure_is_from_eis"), *names,
                                            F.col("user_username")).alias("publicator_user_info"))


def procedure_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    return parties.procedure_flags(tables_at(spark, sf_dir).procedures, P.viewer_id)


def lot_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ops.lot_counts(tables_at(spark, sf_dir).lots)


def lot_grains(spark: SparkSession, sf_dir: str) -> DataFrame:
    return parties.lot_grains(tables_at(spark, sf_dir).lots)


def customer_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = tables_at(spark, sf_dir)
    return parties.customer_links(t.lot_customers, t.contragents, t.lots)


def customer_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _customer_rollup(tables_at(spark, sf_dir))


def viewer_participates(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = tables_at(spark, sf_dir)
    return parties.viewer_participates(t.procedures, t.lots, t.lot_customers, P.viewer_id)


def procedure_participants(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = tables_at(spark, sf_dir)
    return parties.procedure_participants(t.lots, t.lot_customers)


def attach_organizer(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = tables_at(spark, sf_dir)
    return parties.attach_organizer(t.procedures, t.contragents, t.users).select(
        "id", "organizer_id", "organizer_name", "organizer_inn", "organizer_kpp",
        "organizer_ogrn", "user_id", "user_username")


def account_directory(spark: SparkSession, sf_dir: str) -> DataFrame:
    return accounts.account_directory(tables_at(spark, sf_dir).users)


def account_sign_in_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile three stand-in attempts per account (exact, upper-cased name, padded phrase)."""
    users = tables_at(spark, sf_dir).users
    kinds = F.array(
        F.struct(F.lit("exact").alias("kind"), F.col("username").alias("u"),
                 F.col("secret_phraze").alias("p")),
        F.struct(F.lit("upper").alias("kind"), F.upper("username").alias("u"),
                 F.col("secret_phraze").alias("p")),
        F.struct(F.lit("padded").alias("kind"), F.col("username").alias("u"),
                 F.concat(F.col("secret_phraze"), F.lit(" ")).alias("p")))
    attempts = users.select(F.col("id").alias("user_id"), F.explode(kinds).alias("a")).select(
        "user_id", "a.kind", F.struct("user_id", "a.kind").alias("attempt_id"),
        F.col("a.u").alias("username"), F.col("a.p").alias("password"))
    matched = accounts.account_match(attempts, accounts.account_directory(users))
    return matched.select("attempt_id.user_id", "attempt_id.kind", "matched")


# ---- dedupe, order and the feed -----------------------------------------------------------------

def dedupe_tasks(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.merge_groups(tables_at(spark, sf_dir), P)


def duplicate_task_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.duplicate_task_audit(tables_at(spark, sf_dir), P)


def order_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.order_feed(tables_at(spark, sf_dir), P)


def overdue_task_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.overdue_task_report(tables_at(spark, sf_dir), P)


def overdue_counts_by_organizer(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.overdue_counts_by_organizer(tables_at(spark, sf_dir), P)


def daily_deadline_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.daily_deadline_counts(tables_at(spark, sf_dir), P)


def viewer_calendar_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.viewer_calendar_counts(tables_at(spark, sf_dir), P)


def keyword_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.keyword_index(tables_at(spark, sf_dir), P)


def protocol_publication_backlog(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.protocol_publication_backlog(tables_at(spark, sf_dir).protocol)


def approx_overdue_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.approx_overdue_percentiles(tables_at(spark, sf_dir), P)


def _json_nested(df: DataFrame) -> DataFrame:
    """Render nested columns as JSON text for exchange and comparison."""
    return (df.withColumn("procedure", F.to_json("procedure", export.JSON_OPTIONS))
            .withColumn("customers", F.to_json("customers", export.JSON_OPTIONS)))


def calendar_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The flagship feed of viewer 1, nested columns as JSON text."""
    return _json_nested(feed.calendar_feed(tables_at(spark, sf_dir), P))


def calendar_feed_all_viewers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every organisation's feed at once, nested columns as JSON text."""
    return _json_nested(feed.calendar_feed_all_viewers(tables_at(spark, sf_dir), P))


def calendar_counts_all_viewers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every organisation's calendar heat-map: merged tasks in the window per day and status."""
    return feed.calendar_counts_all_viewers(tables_at(spark, sf_dir), P)


def procedure_document(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per procedure, the nested feed document of viewer 1 as JSON text."""
    docs = feed.procedure_document(tables_at(spark, sf_dir), P)
    return docs.select("id", F.to_json("procedure", export.JSON_OPTIONS).alias("procedure"))


def active_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current grants of the feature that lets customers see bids."""
    t = tables_at(spark, sf_dir)
    return parties.active_features(t.contragent_features, t.features, P.feature_name, P.as_of)


def organizer_has_feature(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per procedure: its organizer holds a current grant of that feature."""
    return parties.organizer_has_feature(tables_at(spark, sf_dir).procedures, active_features(spark, sf_dir))


def label_override(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each typed task's name after the custom step labels, with the label key looked up."""
    t = tables_at(spark, sf_dir)
    typed = ops.attach_procedure(ops.attach_task_type(t.calendar_todos, t.vocab_calendar_todo_types), t.procedures)
    stepped = steps.attach_step(typed, t.procedure_steps, t.vocab_procedure_steps)
    labelled = steps.label_override(stepped.withColumn("used_key", steps.label_key()), t.vocab_procedure_steps_custom)
    return labelled.select("id", F.col("used_key").alias("label_key"), "name")


def missing_reference_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every key that a table refers to but its target lacks."""
    return reports.missing_reference_report(tables_at(spark, sf_dir))


def publish_feeds_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish every organisation's feed as JSON Lines and return the published rows."""
    rows = feed.published_feeds(tables_at(spark, sf_dir), P)
    return export.publish_rows(rows, new_run_dir(spark, "published-feeds"), "feed_row")


def client_feed_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per organisation, whether a strict client would load its published feed."""
    return checks.client_feed_check(tables_at(spark, sf_dir), P)


def calendar_exclusion_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every task with the rule that keeps it out of viewer 1's calendar, or ``shown``."""
    return checks.calendar_exclusion_audit(tables_at(spark, sf_dir), P)


def deadline_changes_all_viewers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every organisation's tasks whose status changed within the last day."""
    return checks.deadline_changes_all_viewers(tables_at(spark, sf_dir), P.as_of - dt.timedelta(days=1), P)


# ---- histories, duplicates and reach ---------------------------------------------------------

def feature_periods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """When each organisation held each feature without a break, and how many tenders it published meanwhile."""
    t = tables_at(spark, sf_dir)
    return histories.feature_periods(t.contragent_features, t.features, t.procedures)


def payload_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What appeared, vanished or changed between a viewer's successive fetches."""
    return client.payload_changes(_payloads(spark, sf_dir))


def open_task_peaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The most tasks each organizer had open at once, and when."""
    return histories.open_task_peaks(tables_at(spark, sf_dir), P)


def completion_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How long tasks of each type stay open after publication, open tasks included."""
    return histories.completion_curve(tables_at(spark, sf_dir), P)


def deadline_clashes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runs of one organizer's open deadlines that follow each other within the grace period."""
    return histories.deadline_clashes(tables_at(spark, sf_dir), P)


def step_transitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which procedure step follows which on a lot, how often, and after how long."""
    t = tables_at(spark, sf_dir)
    return histories.step_transitions(t.calendar_todos, t.procedure_steps)


def missing_protocols(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Finished procedure steps that still lack their final protocol."""
    return histories.missing_protocols(tables_at(spark, sf_dir), P)


def organisation_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Organisations that share codes or names, directly or through others, with a representative."""
    return duplicates.organisation_duplicates(tables_at(spark, sf_dir).contragents)


def similar_lots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pairs of lot descriptions that share at least three quarters of their words."""
    return duplicates.similar_lots(tables_at(spark, sf_dir).lots)


def viewer_reach(spark: SparkSession, sf_dir: str) -> DataFrame:
    """About how many organisations have tasks in each range of days."""
    return reach.stored_viewer_reach(tables_at(spark, sf_dir), P)


# ---- incremental ingest and the event store -------------------------------------------------

def _kept_at(spark: SparkSession, label: str, sf_dir: str) -> str:
    """A folder that every run over the same tables finds again."""
    return f"{work_root(spark)}/{label}/{hashlib.sha1(sf_dir.rstrip('/').encode()).hexdigest()[:16]}"


def streaming_event_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the payload table into a typed event table; a later call takes up new files only."""
    _payloads(spark, sf_dir)
    kept = _kept_at(spark, "payload-stream", sf_dir)
    return ingest.run_ingest(spark, f"{sf_dir.rstrip('/')}/{{feed_payloads}}.parquet", f"{kept}/sink",
                             f"{kept}/checkpoint", files_per_batch=64)


def overdue_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the payload table and return the alerts that stand; a later call takes up new files only."""
    _payloads(spark, sf_dir)
    kept = _kept_at(spark, "overdue-alerts", sf_dir)
    return alerts.run_alerts(spark, f"{sf_dir.rstrip('/')}/{{feed_payloads}}.parquet", f"{kept}/alerts",
                             f"{kept}/checkpoint", files_per_batch=64)


def event_store_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert every loaded event into the event store kept for these tables and return it."""
    events = pl.loaded_events(_payloads(spark, sf_dir))
    stored = store.upsert_events(spark, _kept_at(spark, "event-store", sf_dir), events)
    return stored.select("viewer_id", "id", "payload_id", "fetched_at", "name", "event_ts",
                         "lot_number", "status")
