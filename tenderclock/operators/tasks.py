"""Task-side joins, filters and derivations.

Source tables share column names (``id``, ``status``, ``type``, ``actual``,
``order_number``), so each side table is first turned into a *view* whose
columns are renamed for the task frame, and joins use single named keys.
Lookups are small and fixed; Spark broadcasts them by its own size check
(``spark.sql.autoBroadcastJoinThreshold``) and falls back to a shuffle join
when a side is larger, so no broadcast is forced here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderclock.functions import clock, numbers
from tenderclock.params import DEFAULT_PARAMS, CalendarParams

TRADE_START = "trade-start"
ORGANIZER_TASK, CUSTOMER_TASK = 1, 2
UNIFIED = "unified_protocol_for_all_lots"


def type_view(types: DataFrame) -> DataFrame:
    return types.select(
        F.col("id").alias("type_id"), F.col("description").alias("name"),
        F.col("action").alias("button_action"), "no_time", "order_number", "pseudo", "type")


def procedure_view(procedures: DataFrame) -> DataFrame:
    """Procedures keyed by ``procedure_id``, with the columns the feed needs."""
    return procedures.select(
        F.col("id").alias("procedure_id"), F.col("title").alias("procedure_name"),
        F.col("procedure_number2").alias("procedure_inner_number"),
        F.col("actual").alias("procedure_actual"),
        *[c for c in procedures.columns if c not in ("id", "title", "procedure_number2", "actual")])


def lot_view(lots: DataFrame) -> DataFrame:
    """Lots keyed by ``lot_id``; the lot's own procedure is ``lot_procedure_id``."""
    return lots.select(
        F.col("id").alias("lot_id"), F.col("procedure_id").alias("lot_procedure_id"),
        F.col("number").alias("lot_number"), F.col("status").alias("lot_status"),
        "rpz_number", F.col("subject").alias("lot_name"), F.col("actual").alias("lot_actual"))


def attach_task_type(tasks: DataFrame, types: DataFrame) -> DataFrame:
    """Inner join to the task types: unknown or null ``type_id`` vanish."""
    return tasks.join(type_view(types), "type_id", "inner")


def attach_procedure(tasks: DataFrame, procedures: DataFrame) -> DataFrame:
    """Left join of each task's procedure by ``procedure_id``."""
    return tasks.join(procedure_view(procedures), "procedure_id", "left")


def attach_lot(tasks: DataFrame, lots: DataFrame) -> DataFrame:
    """Left join of each task's lot by ``lot_id`` alone (its procedure is not checked)."""
    return tasks.join(lot_view(lots), "lot_id", "left")


def lot_counts(lots: DataFrame) -> DataFrame:
    """Lots per procedure, superseded ones included; a null procedure is its own group."""
    return (lots.groupBy("procedure_id").agg(F.count(F.lit(1)).alias("lots_count"))
            .withColumn("single_lot", F.col("lots_count") == 1))


def attach_stats(tasks: DataFrame, lots: DataFrame, lot_stats: DataFrame) -> DataFrame:
    """Lot count of the task's procedure and bid count of its lot."""
    bids = lot_stats.select("lot_id", "applics_count")
    return (tasks.join(lot_counts(lots), "procedure_id", "left")
            .join(bids, "lot_id", "left"))


def is_live() -> Column:
    """The task's procedure and lot are both present and current."""
    return F.col("procedure_actual").eqNullSafe(True) & F.col("lot_actual").eqNullSafe(True)


def live_tasks(tasks: DataFrame) -> DataFrame:
    """Tasks whose procedure and lot are both present and current."""
    return tasks.filter(is_live())


def passes_trade_start() -> Column:
    """A trade-start task needs a trading lot (status 2 or 12) or more than one bid."""
    pseudo = F.col("pseudo")
    trading = F.col("lot_status").isin(*clock.TRADING_LOT_STATUSES) | (F.col("applics_count") > 1)
    return ((pseudo == TRADE_START) & trading) | (pseudo != TRADE_START)


def trade_start_gate(tasks: DataFrame) -> DataFrame:
    """Drop trade-start tasks whose lot is not trading (see :func:`passes_trade_start`)."""
    return tasks.filter(passes_trade_start())


def is_visible() -> Column:
    """Organizer tasks for the organizer, customer tasks for customers.

    A null customer flag (no matching customer entry) lets the organizer see
    customer tasks, while a false flag does not; the two are never coalesced.
    """
    org = F.col("is_user_organizer").eqNullSafe(True)
    cust = F.col("is_user_customer")
    customer_ok = cust.eqNullSafe(True) | (cust.isNull() & org)
    return (org & (F.col("type") == ORGANIZER_TASK)) | (customer_ok & (F.col("type") == CUSTOMER_TASK))


def role_visibility(tasks: DataFrame) -> DataFrame:
    """Keep the tasks that the viewer may see (see :func:`is_visible`)."""
    return tasks.filter(is_visible())


def collapsed_lot_number() -> Column:
    """Null for unified procedures' shared tasks, else the lot's number."""
    shared = (F.col(UNIFIED).eqNullSafe(True) & F.col("subprocedure_id").isNull()
              & (F.col("instance_type") != 2))
    return F.when(shared, F.lit(None).cast("int")).otherwise(F.col("lot_number"))


def collapse_lot_number(tasks: DataFrame) -> DataFrame:
    """Replace ``lot_number`` by its collapsed value (see :func:`collapsed_lot_number`)."""
    return tasks.withColumn("lot_number", collapsed_lot_number())


def with_status(tasks: DataFrame, params: CalendarParams = DEFAULT_PARAMS) -> DataFrame:
    """Add ``status`` as of ``params.as_of`` (needs ``lot_status``)."""
    return tasks.withColumn("status", clock.task_status(
        F.col("date"), F.col("completed_date"), F.col("lot_status"), params))


def with_business_keys(tasks: DataFrame, params: CalendarParams = DEFAULT_PARAMS) -> DataFrame:
    """Add ``sorting_day`` (business date) and ``sorting_date`` (business time text)."""
    return tasks.withColumns({
        "sorting_day": clock.business_day(F.col("date"), params),
        "sorting_date": clock.sorting_date(F.col("date"), F.col("no_time"), params)})


def with_overdue_days(tasks: DataFrame, params: CalendarParams = DEFAULT_PARAMS) -> DataFrame:
    """Add ``overdue_days`` (needs ``status`` and ``sorting_day``)."""
    return tasks.withColumn("overdue_days", clock.overdue_days(
        F.col("status"), F.col("sorting_day"), params))


def date_window(tasks: DataFrame, params: CalendarParams = DEFAULT_PARAMS) -> DataFrame:
    """Keep tasks due in ``(date_from, date_to]`` at millisecond precision."""
    return tasks.filter(clock.in_window(F.col("date"), params))


def with_registry_numbers(df: DataFrame) -> DataFrame:
    """Add general and secondary numbers and the external-register flag."""
    reg, eis = F.col("registry_number"), F.col("eis_registry_number")
    return df.withColumns({
        "procedure_general_number": numbers.general_number(reg, eis),
        "procedure_secondary_number": numbers.secondary_number(reg, eis),
        "procedure_is_from_eis": numbers.is_from_eis(reg, eis)})


def with_search_keywords(df: DataFrame) -> DataFrame:
    """Add ``search_keywords`` from the registry, remote, procedure and planning numbers."""
    return df.withColumn("search_keywords", numbers.search_keywords(
        F.col("procedure_general_number"), F.col("procedure_secondary_number"),
        F.col("remote_id"), F.col("procedure_number"), F.col("procedure_inner_number"),
        F.col("rpz_number")))


def deadline_tasks(tasks: DataFrame, types: DataFrame, procedures: DataFrame, lots: DataFrame,
                   params: CalendarParams = DEFAULT_PARAMS) -> DataFrame:
    """Live tasks of known type with status, business day and overdue days.

    Catalyst turns the two left joins into inner joins because of the
    ``actual`` tests and pushes those tests into the procedure and lot scans.
    """
    typed = attach_task_type(tasks, types)
    joined = attach_lot(attach_procedure(typed, procedures), lots)
    live = live_tasks(joined)
    status = clock.task_status(F.col("date"), F.col("completed_date"), F.col("lot_status"), params)
    day = clock.business_day(F.col("date"), params)
    return live.withColumns({
        "status": status, "sorting_day": day,
        "sorting_date": clock.sorting_date(F.col("date"), F.col("no_time"), params),
        "overdue_days": clock.overdue_days(status, day, params)})
