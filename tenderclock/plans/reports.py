"""Deadline reports over live tasks: status, overdue delays, merges and search.

All reports start from :func:`deadline_tasks` (live tasks of known type with
status, business day and overdue days) and finish with partially aggregated
group-bys, so a hot procedure or organizer never gathers its rows in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderclock.functions import clock, numbers
from tenderclock.operators import dedupe, steps, tasks as ops
from tenderclock.params import DEFAULT_PARAMS, CalendarParams
from tenderclock.plans.feed import merged_tasks
from tenderclock.session import work_root
from tenderclock.sources.tables import Tables

PERCENTILE_ACCURACY = 10000


def deadline_tasks(tables: Tables, params: CalendarParams = DEFAULT_PARAMS) -> DataFrame:
    return ops.deadline_tasks(tables.calendar_todos, tables.vocab_calendar_todo_types,
                              tables.procedures, tables.lots, params)


def overdue_task_report(tables: Tables, params: CalendarParams = DEFAULT_PARAMS) -> DataFrame:
    """Live tasks with name, status, business day and days overdue."""
    return deadline_tasks(tables, params).select(
        "id", "procedure_id", "lot_id", "name", "status", "sorting_day", "overdue_days")


def overdue_counts_by_organizer(tables: Tables,
                                params: CalendarParams = DEFAULT_PARAMS) -> DataFrame:
    """Per organizer: tasks per status and the longest overdue delay."""
    status = F.col("status")
    counts = [F.count(F.when(status == s, 1)).alias(s)
              for s in (clock.DONE, clock.UPCOMING, clock.CURRENT, clock.OVERDUE)]
    return deadline_tasks(tables, params).groupBy("organizer_contragent_id").agg(
        *counts, F.max("overdue_days").alias("max_overdue_days"))


def daily_deadline_counts(tables: Tables, params: CalendarParams = DEFAULT_PARAMS) -> DataFrame:
    """Live tasks per business day and status; a null day is its own group."""
    return (deadline_tasks(tables, params).groupBy("sorting_day", "status")
            .agg(F.count(F.lit(1)).alias("tasks")))


def approx_overdue_percentiles(tables: Tables,
                               params: CalendarParams = DEFAULT_PARAMS) -> DataFrame:
    """Per organizer: overdue task count and approximate median and 90th percentile delay.

    ``percentile_approx`` keeps a mergeable sketch per group, so the partial
    aggregation bounds the work of a hot organizer.
    """
    overdue = deadline_tasks(tables, params).filter(
        (F.col("status") == clock.OVERDUE) & F.col("overdue_days").isNotNull())
    pct = F.percentile_approx("overdue_days", [0.5, 0.9], PERCENTILE_ACCURACY)
    return (overdue.groupBy("organizer_contragent_id")
            .agg(F.count(F.lit(1)).alias("overdue_tasks"), pct.alias("pct"))
            .select("organizer_contragent_id", "overdue_tasks",
                    F.col("pct")[0].alias("p50"), F.col("pct")[1].alias("p90")))


def collapsed_deadline_tasks(tables: Tables, params: CalendarParams = DEFAULT_PARAMS) -> DataFrame:
    return ops.collapse_lot_number(deadline_tasks(tables, params))


def merge_groups(tables: Tables, params: CalendarParams = DEFAULT_PARAMS) -> DataFrame:
    """Per merge key of the calendar's dedupe: the surviving id and group size."""
    return dedupe.merge_groups(collapsed_deadline_tasks(tables, params)).select("id", "merged")


def duplicate_task_audit(tables: Tables, params: CalendarParams = DEFAULT_PARAMS) -> DataFrame:
    """Every live task merged away by the dedupe, with the task that survived."""
    return dedupe.merged_away(collapsed_deadline_tasks(tables, params)).select(
        "id", "survivor_id", "procedure_id", "type_id")


def viewer_calendar_counts(tables: Tables, params: CalendarParams = DEFAULT_PARAMS) -> DataFrame:
    """The viewer's heat-map: merged, eligible tasks in the window per business day and status."""
    merged = merged_tasks(tables, params)
    windowed = ops.date_window(merged, params)
    return (windowed.withColumn("sorting_day", clock.business_day(F.col("date"), params))
            .groupBy("sorting_day", "status").agg(F.count(F.lit(1)).alias("tasks")))


def keyword_index(tables: Tables, params: CalendarParams = DEFAULT_PARAMS) -> DataFrame:
    """Normalised keyword -> procedure -> number of distinct live tasks carrying it.

    All tasks of a lot carry the same keywords, so they are counted per lot before any
    text is looked up.
    """
    typed = ops.attach_task_type(tables.calendar_todos, tables.vocab_calendar_todo_types)
    counted = typed.groupBy("procedure_id", "lot_id").agg(F.countDistinct("id").alias("tasks"))
    live = ops.live_tasks(ops.attach_lot(ops.attach_procedure(counted, tables.procedures), tables.lots))
    keyed = ops.with_search_keywords(ops.with_registry_numbers(live))
    normalised = F.filter(F.transform("search_keywords", numbers.normalise_keyword),
                          lambda k: k != F.lit(""))
    words = keyed.select("procedure_id", "tasks", F.explode(F.array_distinct(normalised)).alias("keyword"))
    return (words.filter(F.col("keyword").isNotNull()).groupBy("keyword", "procedure_id")
            .agg(F.sum("tasks").alias("tasks")))


def protocol_publication_backlog(protocol: DataFrame) -> DataFrame:
    """Per procedure: protocols, final ones, and those deleted or awaiting publication."""
    labelled = steps.protocol_labels(protocol)
    status, label = F.col("status"), F.col("label")
    return labelled.groupBy("procedure_id").agg(
        F.count(F.lit(1)).alias("protocols"),
        F.count(F.when(status.isin(*numbers.FINAL_PROTOCOL_STATUSES), 1)).alias("final"),
        F.count(F.when(label == numbers.DELETED_LABEL, 1)).alias("deleted"),
        F.count(F.when(label == numbers.AWAITING_LABEL, 1)).alias("awaiting"))


def order_positions(df: DataFrame, order: list) -> DataFrame:
    """Sort ``df`` and number its rows 1, 2, ... without gaps, at any scale.

    The sort range-partitions the data; each row gets its rank inside its
    partition, and a partition's offset is the row count of the partitions
    before it.  The counts table has one row per partition, so it is
    broadcast with a proven size bound.  The sorted frame is checkpointed so
    that both passes see the same partitions.
    """
    work_root(df.sparkSession)
    sorted_df = df.orderBy(*order).withColumn("row_in_part", F.monotonically_increasing_id())
    sorted_df = sorted_df.withColumn("part", F.spark_partition_id()).checkpoint()
    counts = sorted_df.groupBy("part").agg(F.count(F.lit(1)).alias("n"),
                                           F.min("row_in_part").alias("first_row"))
    offsets = counts.select(
        "part", "first_row",
        (F.sum("n").over(_ordered_all("part")) - F.col("n")).alias("offset"))
    return (sorted_df.join(F.broadcast(offsets), "part")
            .withColumn("position", F.col("offset") + F.col("row_in_part") - F.col("first_row") + 1)
            .drop("part", "row_in_part", "first_row", "offset"))


def _ordered_all(col: str):
    return Window.orderBy(col).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def order_feed(tables: Tables, params: CalendarParams = DEFAULT_PARAMS) -> DataFrame:
    """Position of every live task in feed order (nulls last in every key, then id)."""
    keyed = deadline_tasks(tables, params)
    order = [F.col(c).asc_nulls_last() for c in
             ("sorting_day", "no_time", "order_number", "sorting_date", "lot_id", "id")]
    return order_positions(keyed.select("id", "sorting_day", "no_time", "order_number",
                                        "sorting_date", "lot_id"), order).select("id", "position")


#: The columns that name a row of another table, by table.
REFERENCES = {
    "calendar_todos": {"type_id": "vocab_calendar_todo_types", "procedure_id": "procedures", "lot_id": "lots",
                       "procedure_step_id": "procedure_steps"},
    "procedures": {"organizer_contragent_id": "contragents", "organizer_user_id": "users"},
    "lots": {"procedure_id": "procedures"},
    "lot_stats": {"lot_id": "lots"},
    "lot_customers": {"lot_id": "lots", "customer_id": "contragents", "affiliate": "contragents"},
    "procedure_steps": {"step_id": "vocab_procedure_steps"},
    "protocol": {"procedure_id": "procedures", "lot_id": "lots"},
    "procedure_stats": {"procedure_id": "procedures"},
    "contragent_features": {"contragent_id": "contragents", "feature_id": "features"},
}


def missing_reference_report(tables: Tables) -> DataFrame:
    """Keys that a table refers to but their target lacks, with the number of rows holding each.

    The target's keys are counted along with the others, as no rows, and so mark what is known.
    One aggregate then finds what is missing; nothing is sorted or joined.  Optional tables that are absent are skipped, and
    so are links to them.
    """
    found = []
    for table, links in REFERENCES.items():
        for column, target in links.items():
            source, known = getattr(tables, table), getattr(tables, target)
            if source is None or known is None:
                continue
            held = source.select(F.col(column).alias("key"), F.lit(1).cast("bigint").alias("n"), F.lit(False).alias("known"))
            ids = known.select(F.col("pseudo" if target == "vocab_procedure_steps" else "id"), F.lit(0).cast("bigint"), F.lit(True))
            counted = held.union(ids).filter(F.col("key").isNotNull()).groupBy("key").agg(
                F.sum("n").alias("row_count"), F.bool_or("known").alias("known"))
            found.append(counted.filter(~F.col("known")).select(
                F.lit(f"{table}.{column}").alias("link"), F.col("key").cast("string").alias("missing_key"), "row_count"))
    return reduce(DataFrame.unionAll, found)
