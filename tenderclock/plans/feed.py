"""The deadline feed of one organisation.

Plan shape, chosen for a large task table:

* The procedures that the viewer organises or buys under are found first and written
  with their lots and customers.  No other procedure can contribute a visible task,
  so the inner join with them drops most tasks before their first shuffle.
* Tasks first meet only what decides who sees them and how they merge: lot numbers and
  states, bid counts, organizers and customer ids.  Repeats on one lot are merged before the
  tasks are dealt by procedure, as one procedure may hold a tenth of all tasks.
* The dedupe runs before the date window (filtering first could change the
  survivor) and before steps and protocols, which may multiply rows again.
* Texts come last: lot names, then what the feed shows of a procedure (numbers, organizer,
  publishing user, the nested document), then customer lists.  So they travel least.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderclock.functions import clock, numbers
from tenderclock.operators import dedupe, parties, steps, tasks as ops
from tenderclock.operators.sequences import with_running
from tenderclock.params import DEFAULT_PARAMS, CalendarParams
from tenderclock.session import written
from tenderclock.sources.tables import Tables

FEED_COLUMNS = (
    "id", "name", "no_time", "button_action", "status", "procedure_id",
    "procedure_general_number", "procedure_secondary_number", "procedure_inner_number",
    "procedure_is_from_eis", "procedure", "event_full_number", "procedure_name", "archived",
    "organizer_contragent_id", "organizer_user_id", "lot_id", "lot_number", "lot_name",
    "order_number", "customers", "is_user_customer", "is_user_organizer", "contract_id",
    "subprocedure_id", "type_id", "date", "sorting_day", "sorting_date", "completed_date",
    "overdue_days", "search_keywords", "oos_protocol_publish_status", "organizer_id",
    "organizer_name", "organizer_inn", "organizer_kpp", "organizer_ogrn", "user_fullname",
    "user_username", "publicator_user_info", "subprocedure_order_number", "lot_statuses",
)

DOCUMENT_FIELDS = (
    "id", "is_223_fz", "unified_protocol_for_all_lots", "with_proc_consideration",
    "with_applic_consideration", "small_biz_only", "date_published", "features", "send_to_oos",
    "oos_publish_status", "oos_cancel_status", "organizer_contragent_id", "version",
    "procedure_type", "with_applic_correction", "application_stages",
    "current_protocol_oos_publish_status", "this_customer_can_see_applics",
)

FEED_ORDER = ("sorting_day", "no_time", "order_number", "sorting_date", "lot_id", "id")


def active_grants(tables: Tables, params: CalendarParams) -> DataFrame | None:
    """Current grants of the bid-visibility feature, or ``None`` without feature tables."""
    if tables.contragent_features is None or tables.features is None:
        return None
    return parties.active_features(tables.contragent_features, tables.features,
                                   params.feature_name, params.as_of)


def procedure_document_base(tables: Tables, params: CalendarParams = DEFAULT_PARAMS) -> DataFrame:
    """Procedures with the viewer-independent inputs of the document.

    Adds ``organizer_has_feature`` (the organizer holds the bid-visibility
    feature now) and the procedure's current protocol publish status.
    """
    procs = tables.procedures
    feature = parties.organizer_has_feature(procs, active_grants(tables, params))
    out = procs.join(feature, "id", "left")
    if tables.procedure_stats is not None:
        stats = tables.procedure_stats.select(
            F.col("procedure_id").alias("id"), "current_protocol_oos_publish_status")
        return out.join(stats, "id", "left")
    return out.withColumn("current_protocol_oos_publish_status", F.lit(None).cast("int"))


def document_struct(participates: F.Column, procedure_id: str = "id") -> F.Column:
    """The 18-field procedure object, given whether the viewer takes part in it."""
    see_bids = (F.col("organizer_has_feature") & participates).alias("this_customer_can_see_applics")
    fields = ([F.col(procedure_id).alias("id")] + [F.col(c) for c in DOCUMENT_FIELDS[1:-1]]
              + [see_bids])
    return F.struct(*fields)


def with_document(tasks: DataFrame) -> DataFrame:
    """Add the nested procedure object; a null ``participates`` means that the viewer takes no part."""
    return tasks.withColumn("procedure", document_struct(F.coalesce("participates", F.lit(False)), "procedure_id"))


def procedure_document(tables: Tables, params: CalendarParams = DEFAULT_PARAMS) -> DataFrame:
    """Per procedure: the nested 18-field ``procedure`` object of the feed.

    ``this_customer_can_see_applics`` is true when the organizer holds the
    bid-visibility feature and the viewer is named on one of the lots.
    """
    particip = parties.viewer_participates(tables.procedures, tables.lots, tables.lot_customers,
                                           params.viewer_id)
    out = procedure_document_base(tables, params).join(particip, "id", "left")
    return out.select("id", document_struct(F.col("participates")).alias("procedure"))


def with_protocol_status(df: DataFrame, tables: Tables) -> DataFrame:
    """Add the procedure's current protocol publish status (null without its table)."""
    if tables.procedure_stats is None:
        return df.withColumn("current_protocol_oos_publish_status", F.lit(None).cast("int"))
    stats = tables.procedure_stats.select("procedure_id", "current_protocol_oos_publish_status")
    return df.join(stats, "procedure_id", "left")


def lot_tasks(tables: Tables) -> DataFrame:
    """Typed tasks of current lots that pass the trade-start gate, one per lot and merge key.

    Tasks that agree in their lot, procedure, kind and the rest of the merge key have the same
    viewers and the same fate, so only the first can survive.  Merging them here, where tasks are
    dealt by lot, keeps a procedure with very many tasks small in all that follows.  Lots are hashed,
    so tasks are sorted once, for the merge, and not for the join as well.
    """
    types = ops.type_view(tables.vocab_calendar_todo_types).select("type_id", "type", "pseudo")
    lots = (ops.lot_view(tables.lots).filter(F.col("lot_actual").eqNullSafe(True))
            .select("lot_id", "lot_number", "lot_status")
            .join(tables.lot_stats.select("lot_id", "applics_count").hint("shuffle_hash"), "lot_id", "left"))
    gated = ops.trade_start_gate(tables.calendar_todos.join(types, "type_id").join(lots.hint("shuffle_hash"), "lot_id"))
    return dedupe.dedupe_tasks(gated.drop("pseudo", "applics_count"), "lot_id", "instance_type")


def shared_tasks(tables: Tables) -> DataFrame:
    """Tasks of current procedures and lots, merged as far as every viewer sees the same.

    The customer entry that a task belongs to is named by ``entry_procedure_id`` (null if there is
    none) and ``entry_lot_id`` (null for the whole procedure's entry).  Tasks that share an entry
    have the same viewers, so their repeats are merged before any viewer is looked up.
    """
    procs = tables.procedures.filter(F.col("actual").eqNullSafe(True)).select(
        F.col("id").alias("procedure_id"), "organizer_contragent_id", ops.UNIFIED)
    tasks = ops.collapse_lot_number(lot_tasks(tables).join(procs, "procedure_id"))
    whole = F.col(ops.UNIFIED).eqNullSafe(True) & F.col("subprocedure_id").isNull()
    entered = tasks.withColumns({
        "entry_procedure_id": F.when(F.col(ops.UNIFIED).isNotNull() | F.col("subprocedure_id").isNotNull(), F.col("procedure_id")),
        "entry_lot_id": F.when(~whole, F.col("lot_id"))})
    return dedupe.dedupe_tasks(entered, "entry_lot_id").drop("instance_type", ops.UNIFIED)


def attach_entry(tasks: DataFrame, rollup: DataFrame, *columns: str) -> DataFrame:
    """Left join of ``columns`` of each task's customer entry (see :func:`shared_tasks`)."""
    entries = rollup.select(F.col("procedure_id").alias("of_procedure"), F.col("lot_id").alias("of_lot"), *columns)
    same = (F.col("entry_procedure_id") == F.col("of_procedure")) & F.col("entry_lot_id").eqNullSafe(F.col("of_lot"))
    return tasks.join(entries, same, "left").drop("of_procedure", "of_lot")


def attach_procedure_details(tasks: DataFrame, tables: Tables, params: CalendarParams) -> DataFrame:
    """Add what the feed shows of each task's procedure, all but the nested document."""
    procs = ops.procedure_view(tables.procedures).withColumn("archived", F.col("date_archived").isNotNull())
    details = parties.with_feature_flag(with_protocol_status(procs, tables), active_grants(tables, params))
    details = ops.with_registry_numbers(parties.attach_organizer(details, tables.contragents, tables.users))
    return tasks.join(details.drop("organizer_contragent_id"), "procedure_id")


def due_in_window(tables: Tables, params: CalendarParams) -> Tables:
    """The tables with only those current procedures that have a task (of any kind) due in the window.

    Merge groups never span procedures, so a procedure without such a task
    cannot put a row in the feed; dropping it before the dedupe is safe.  The
    date test reaches the task scan as a pushed filter.
    """
    due = tables.calendar_todos.filter(clock.in_window(F.col("date"), params)).select(F.col("procedure_id").alias("id"))
    return tables.replace(procedures=tables.procedures.filter(F.col("actual").eqNullSafe(True)).join(
        due.distinct(), "id", "left_semi").select(*tables.procedures.columns))


def tables_of_viewer(tables: Tables, params: CalendarParams) -> tuple[Tables, DataFrame]:
    """The tables of the procedures in the feed's window that the viewer organises or buys under, and their lots.

    No other procedure can contribute a visible task.  These few are found and written once, with their
    lots and customer links, so the many joins on them do not read the whole tables again.
    The lots stay whole among the tables, as a task may name a lot of another procedure.
    """
    due = due_in_window(tables, params)
    linked = tables.lot_customers.filter(
        F.col("actual").eqNullSafe(True) & (F.col("customer_id") == params.viewer_id)).select(F.col("lot_id").alias("id"))
    bought = (tables.lots.join(linked, "id", "left_semi").select(F.col("procedure_id").alias("id")).distinct()
              .withColumn("bought", F.lit(True)))
    mine = (F.col("organizer_contragent_id") == params.viewer_id) | F.col("bought")
    procs = written(due.procedures.join(bought, "id", "left").filter(mine).select(*tables.procedures.columns), "own-procedures")
    lots = written(tables.lots.join(procs.select(F.col("id").alias("procedure_id")), "procedure_id", "left_semi")
                   .select(*tables.lots.columns), "own-lots")
    links = written(tables.lot_customers.join(lots.select(F.col("id").alias("lot_id")), "lot_id", "left_semi")
                    .select(*tables.lot_customers.columns), "own-links")
    return tables.replace(procedures=procs, lot_customers=links), lots


def own_customers(own: Tables, lots: DataFrame, params: CalendarParams) -> DataFrame:
    """The customer entries of the viewer's procedures, written once (see :func:`tables_of_viewer`)."""
    return written(parties.customer_rollup(own.lot_customers, own.contragents, lots, params.viewer_id), "own-customers")


def merged_own_tasks(own: Tables, rollup: DataFrame, params: CalendarParams = DEFAULT_PARAMS) -> DataFrame:
    """The tasks that the viewer may see, merged, with status; ``rollup`` has its customer entries."""
    flagged = attach_entry(shared_tasks(own), rollup, "is_user_customer").withColumn(
        "is_user_organizer", F.col("organizer_contragent_id") == F.lit(params.viewer_id))
    return ops.with_status(dedupe.dedupe_tasks(ops.role_visibility(flagged)), params)


def merged_tasks(tables: Tables, params: CalendarParams = DEFAULT_PARAMS) -> DataFrame:
    """The viewer's eligible tasks after the lot-number collapse and the dedupe, with status."""
    own, lots = tables_of_viewer(tables, params)
    return merged_own_tasks(own, own_customers(own, lots, params), params)


def present(df: DataFrame, params: CalendarParams, leading: tuple[str, ...] = ()) -> DataFrame:
    """Render the 43 feed columns in their published order, after any ``leading`` columns."""
    local_day = clock.business_day(F.col("date"), params)
    status = F.col("status")
    derived = {
        "event_full_number": numbers.event_full_number(
            F.col("procedure_general_number"), F.col("lot_number")),
        "date": clock.iso_text(F.col("date")),
        "sorting_day": F.date_format(local_day, "yyyy-MM-dd"),
        "sorting_date": clock.sorting_date(F.col("date"), F.col("no_time"), params),
        "completed_date": clock.iso_text(F.col("completed_date")),
        "overdue_days": clock.overdue_days(status, local_day, params),
        "search_keywords": numbers.search_keywords(
            F.col("procedure_general_number"), F.col("procedure_secondary_number"),
            F.col("remote_id"), F.col("procedure_number"), F.col("procedure_inner_number"),
            F.col("rpz_number")),
        "user_fullname": numbers.full_name(F.col("last_name"), F.col("first_name"),
                                           F.col("middle_name")),
        "publicator_user_info": numbers.publisher_line(
            F.col("procedure_is_from_eis"), F.col("last_name"), F.col("first_name"),
            F.col("middle_name"), F.col("user_username")),
    }
    return df.select(*leading,
                     *[derived[c].alias(c) if c in derived else F.col(c) for c in FEED_COLUMNS])


def attach_events(tasks: DataFrame, tables: Tables) -> DataFrame:
    """Add steps, matching protocols and type names; each further protocol repeats its task.

    Types are few and need no shuffle, so their texts come last.
    """
    stepped = steps.attach_step(tasks.drop("type"), tables.procedure_steps, tables.vocab_procedure_steps,
                                tables.lot_subprocedures, tables.vocab_lot_statuses)
    counted = tables.protocol.join(ops.lot_counts(tables.lots), "procedure_id", "left")
    return ops.attach_task_type(steps.match_protocols(stepped, counted), tables.vocab_calendar_todo_types)


def attach_details(rows: DataFrame, tables: Tables, rollup: DataFrame, params: CalendarParams) -> DataFrame:
    """Add the texts of the feed, the longest last: lot names, the procedure with its document, customers."""
    texts = ops.lot_view(tables.lots).select("lot_id", "lot_name", "rpz_number")
    detailed = with_document(attach_procedure_details(rows.join(texts, "lot_id"), tables, params))
    return attach_entry(steps.label_override(detailed, tables.vocab_procedure_steps_custom), rollup, "customers")


def feed_rows(tables: Tables, params: CalendarParams = DEFAULT_PARAMS) -> DataFrame:
    """The feed before presentation: merged tasks with their procedure, steps, labels and protocols."""
    own, lots = tables_of_viewer(tables, params)
    rollup = own_customers(own, lots, params)
    due = written(ops.date_window(merged_own_tasks(own, rollup, params), params), "own-tasks")
    particip = parties.participating_procedures(lots, own.lot_customers, params.viewer_id)
    joined = due.join(particip.withColumn("participates", F.lit(True)), "procedure_id", "left")
    return attach_details(attach_events(joined, own.replace(lots=lots)), own, rollup, params)


def calendar_feed(tables: Tables, params: CalendarParams = DEFAULT_PARAMS) -> DataFrame:
    """The ordered 43-column deadline feed of ``params.viewer_id``.

    Rows are sorted by business day, no-time flag, type order, business time
    text and lot (nulls last), then task id so ties are deterministic.  Task
    ids can repeat: each matching protocol gives its own row.
    """
    rendered = present(feed_rows(tables, params), params)
    return rendered.orderBy(*[F.col(c).asc_nulls_last() for c in FEED_ORDER])


def all_viewers_tasks(tables: Tables, params: CalendarParams = DEFAULT_PARAMS) -> DataFrame:
    """Eligible tasks paired with every organisation that may see them.

    An organizer task is seen by its organizer.  A customer task is seen by
    each known customer of its matched entry, or by the organizer when that
    entry names no known customer (the null-flag rule).  Only the customers' ids
    are looked up here.  Each task is exploded only to those organisations, so the work is
    bounded by the output; there is no product of viewers and tasks.
    """
    known = parties.known_customers(tables.lot_customers, tables.contragents, tables.lots)
    merged = attach_entry(shared_tasks(due_in_window(tables, params)), known, "known_customers")
    organizer = F.array(F.col("organizer_contragent_id"))
    viewers = (F.when(F.col("type") == ops.ORGANIZER_TASK, organizer)
               .when(F.col("type") == ops.CUSTOMER_TASK, F.coalesce("known_customers", organizer)))
    paired = merged.select("*", F.explode(viewers).alias("viewer_id")).filter(F.col("viewer_id").isNotNull())
    return paired.withColumns({
        "is_user_organizer": F.col("organizer_contragent_id") == F.col("viewer_id"),
        "is_user_customer": F.array_contains("known_customers", F.col("viewer_id")),
    }).drop("known_customers")


def merged_tasks_all_viewers(tables: Tables, params: CalendarParams = DEFAULT_PARAMS) -> DataFrame:
    """Every organisation's eligible tasks after the collapse and the per-viewer dedupe, with status."""
    return ops.with_status(dedupe.dedupe_tasks(
        ops.role_visibility(all_viewers_tasks(tables, params)), "viewer_id"), params)


def calendar_counts_all_viewers(tables: Tables, params: CalendarParams = DEFAULT_PARAMS) -> DataFrame:
    """Every organisation's calendar heat-map in one pass.

    Per viewer, business day and status: the number of merged, eligible tasks
    due in the window.  For each viewer it equals the single-viewer heat-map.
    """
    windowed = ops.date_window(merged_tasks_all_viewers(tables, params), params)
    day = clock.business_day(F.col("date"), params).alias("sorting_day")
    return (windowed.groupBy("viewer_id", day, "status")
            .agg(F.count(F.lit(1)).alias("tasks")))


def feed_events_all_viewers(tables: Tables, params: CalendarParams = DEFAULT_PARAMS) -> DataFrame:
    """The rows of every organisation's feed, without the details of their lots, procedures and customers."""
    return attach_events(ops.date_window(merged_tasks_all_viewers(tables, params), params), tables)


def present_all_viewers(events: DataFrame, tables: Tables, params: CalendarParams,
                        leading: tuple[str, ...] = ("viewer_id",)) -> DataFrame:
    """The 43 feed columns of ``events`` (see :func:`feed_events_all_viewers`), after any ``leading`` columns.

    Participation in a procedure comes from the procedure-participants table,
    joined on (procedure, viewer).  Only the nested document shows it.
    """
    participants = parties.procedure_participants(tables.lots, tables.lot_customers).select(
        "procedure_id", F.col("contragent_id").alias("viewer_id"), F.lit(True).alias("participates"))
    joined = events.join(participants, ["procedure_id", "viewer_id"], "left")
    rollup = parties.customer_rollup(tables.lot_customers, tables.contragents, tables.lots, params.viewer_id)
    return present(attach_details(joined, due_in_window(tables, params), rollup, params), params, leading)


def calendar_feed_all_viewers(tables: Tables, params: CalendarParams = DEFAULT_PARAMS) -> DataFrame:
    """Every organisation's deadline feed at once: ``viewer_id`` plus the 43 feed columns.

    Equal, for each viewer, to :func:`calendar_feed` with that ``viewer_id``.
    """
    return present_all_viewers(feed_events_all_viewers(tables, params), tables, params).orderBy(
        F.col("viewer_id").asc(), *[F.col(c).asc_nulls_last() for c in FEED_ORDER])


def numbered_feeds(tables: Tables, params: CalendarParams = DEFAULT_PARAMS) -> DataFrame:
    """``viewer_id``, ``position`` and the 43 feed columns: feed rows, numbered from 1 in feed order.

    Rows are written once and numbered day by day, so a viewer with very many rows is spread over
    tasks.  Their long texts are added afterwards and need no order.  As the columns stand side by side,
    whoever reads a few of them does not move the others.
    """
    events = written(feed_events_all_viewers(tables, params), "feed-events")
    day = clock.business_day(F.col("date"), params)
    keys = {"sorting_day": day, "sorting_date": clock.sorting_date(F.col("date"), F.col("no_time"), params)}
    order = [keys.get(c, F.col(c)).asc_nulls_last() for c in FEED_ORDER]
    numbered = with_running(events, "position", F.lit(1), ["viewer_id"], day, order, F.sum).withColumn(
        "position", F.col("position").cast("bigint"))
    return present_all_viewers(numbered, tables, params, ("viewer_id", "position"))


def published_feeds(tables: Tables, params: CalendarParams = DEFAULT_PARAMS) -> DataFrame:
    """``(viewer_id, position, feed_row)``: each row of :func:`numbered_feeds` as one struct."""
    return numbered_feeds(tables, params).select("viewer_id", "position", F.struct(*FEED_COLUMNS).alias("feed_row"))
