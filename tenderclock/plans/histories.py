"""What happened over time: features held, tasks open, steps taken, deadlines that clash.

Every organizer, type or lot may hold a large share of all rows.  Groups are therefore
cut by day before anything is ordered in them (see :mod:`tenderclock.operators.sequences`),
or counted before they are ordered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderclock.functions import clock, numbers
from tenderclock.operators import dedupe, steps, tasks as ops
from tenderclock.operators.sequences import join_intervals, with_running
from tenderclock.params import DEFAULT_PARAMS, CalendarParams
from tenderclock.plans.reports import collapsed_deadline_tasks, deadline_tasks
from tenderclock.session import written
from tenderclock.sources.tables import Tables

DAY = 86_400_000_000  # microseconds
ALWAYS = 2 ** 63 - 1


def feature_periods(grants: DataFrame, features: DataFrame, procedures: DataFrame) -> DataFrame:
    """When each organisation held each feature without a break, and the tenders it published meanwhile.

    Current grants that overlap or touch form one period ``[held_from, held_until)``; a null bound is open.
    Grants that end before they begin hold never.  They are joined month by month first, so only
    separate periods are left where an organisation has very many grants.
    """
    keys = ["contragent_id", "feature_id"]
    valid = grants.filter(F.col("actual").eqNullSafe(True)).select(
        *keys, F.coalesce(F.unix_micros("date_begin"), F.lit(-ALWAYS)).alias("start"),
        F.coalesce(F.unix_micros("date_end"), F.lit(ALWAYS)).alias("stop")).filter("start < stop").distinct()
    by_month = join_intervals(valid.withColumn("part", F.floor(F.col("start") / (30 * DAY))), [*keys, "part"])
    periods = join_intervals(by_month.drop("part"), keys).join(
        features.select(F.col("id").alias("feature_id"), F.col("name").alias("feature_name")), "feature_id")
    published = (procedures.filter(F.col("date_published").isNotNull() & F.col("organizer_contragent_id").isNotNull())
                 .groupBy(F.col("organizer_contragent_id").alias("contragent_id"),
                          F.unix_micros("date_published").alias("at")).agg(F.count("*").alias("tenders")))
    within = published.join(periods.select(*keys, "start", "stop"), "contragent_id").filter("at >= start and at < stop")
    counts = within.groupBy(*keys, "start").agg(F.sum("tenders").alias("tenders"))

    def bound(name: str) -> Column:
        return F.when(F.abs(name) != ALWAYS, F.timestamp_micros(name))

    return periods.join(counts, [*keys, "start"], "left").select(
        *keys, "feature_name", bound("start").alias("held_from"), bound("stop").alias("held_until"),
        F.coalesce("tenders", F.lit(0)).cast("long").alias("tenders_published"))


def open_task_peaks(tables: Tables, params: CalendarParams = DEFAULT_PARAMS) -> DataFrame:
    """The most tasks each organizer had open at once up to ``as_of``, and when.

    A task is open from its tender's publication until its completion.  Starts and ends are
    summed per instant and swept day by day; each day leaves its balance and its own peak, and only
    these are swept over the whole time.
    """
    organizer = "organizer_contragent_id"
    tasks = deadline_tasks(tables, params).filter(
        F.col(organizer).isNotNull() & F.coalesce(F.col("completed_date") > F.col("date_published"), F.lit(True)))
    turns = F.array(F.struct(F.col("date_published").alias("at"), F.lit(1).alias("change")),
                    F.struct(F.col("completed_date").alias("at"), F.lit(-1).alias("change")))
    changes = (tasks.filter("date_published is not null").select(organizer, F.explode(turns).alias("t"))
               .filter(F.col("t.at") <= clock.ts_literal(params.as_of))
               .groupBy(organizer, F.col("t.at").alias("at")).agg(F.sum("t.change").alias("change"))
               .filter("change != 0").withColumn("day", F.to_date("at")))
    inside = Window.partitionBy(organizer, "day").orderBy("at")
    counted = changes.withColumns({"open": F.sum("change").over(inside), "next": F.lead("at").over(inside)})
    highest = F.max_by(F.struct("open", "at", "next"), F.struct("open", -F.unix_micros("at")))
    days = counted.groupBy(organizer, "day").agg(F.sum("change").alias("balance"), F.min("at").alias("first"),
                                                 highest.alias("peak"))
    over = Window.partitionBy(organizer).orderBy("day")
    before = F.sum("balance").over(over.rowsBetween(Window.unboundedPreceding, -1))
    peaks = days.select(organizer, (F.col("peak.open") + F.coalesce(before, F.lit(0))).alias("peak_tasks"),
                        F.col("peak.at").alias("peak_from"),
                        F.coalesce("peak.next", F.lead("first").over(over)).alias("peak_until"))
    found = F.max_by(F.struct("peak_tasks", "peak_from", "peak_until"),
                     F.struct("peak_tasks", -F.unix_micros("peak_from")))
    return peaks.groupBy(organizer).agg(found.alias("p")).select(organizer, "p.*")


def completion_curve(tables: Tables, params: CalendarParams = DEFAULT_PARAMS) -> DataFrame:
    """Per task type, the share of tasks still open so many whole days after publication (Kaplan-Meier).

    Tasks open at ``as_of`` count as observed until then.  Tasks are counted per type and
    duration before anything is ordered, so what is ordered has one row per type and day.
    """
    now = clock.ts_literal(params.as_of)
    done = F.coalesce(F.col("completed_date") <= now, F.lit(False))
    end = F.when(done, F.col("completed_date")).otherwise(now)
    tasks = deadline_tasks(tables, params).filter(
        (F.col("date_published") <= now) & F.coalesce(F.col("date_published") <= F.col("completed_date"), F.lit(True)))
    day = F.floor((F.unix_micros(end) - F.unix_micros("date_published")) / DAY)
    counts = tasks.groupBy("type_id", day.alias("day")).agg(
        F.count("*").alias("tasks"), F.count(F.when(done, 1)).alias("completed"))
    later = Window.partitionBy("type_id").orderBy(F.desc("day"))
    earlier = Window.partitionBy("type_id").orderBy("day")
    at_risk = counts.withColumn("at_risk", F.sum("tasks").over(later)).filter("completed > 0")
    return at_risk.select("type_id", "day", "at_risk", "completed",
                          F.product(1 - F.col("completed") / F.col("at_risk")).over(earlier).alias("share_open"))


def deadline_clashes(tables: Tables, params: CalendarParams = DEFAULT_PARAMS) -> DataFrame:
    """Runs of an organizer's open deadlines in which each follows the last within the grace period.

    Tasks are merged as in the calendar, so the copies on the lots of one procedure do not
    clash; tasks without a time of day and single deadlines are left out.
    """
    organizer = "organizer_contragent_id"
    merged = dedupe.dedupe_tasks(collapsed_deadline_tasks(tables, params).filter("completed_date is null").select(
        "id", *[k for k in dedupe.MERGE_KEY if k != "is_completed"], "completed_date", organizer, "date", "no_time"))
    due = written(merged.filter(F.col("date").isNotNull() & F.col(organizer).isNotNull()
                                & ~F.col("no_time").eqNullSafe(True)).select(organizer, "date", "id", "procedure_id"),
                  "open-deadlines")
    split = {"keys": [organizer], "part": F.to_date("date"), "order": ["date", "id"]}
    followed = with_running(due, "before", F.col("date"), current=False, **split)
    gap = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(params.grace_minutes))
    begins = F.col("before").isNull() | (F.col("date") >= F.col("before") + gap)
    runs = with_running(followed, "first_due", F.when(begins, F.col("date")), **split)
    return runs.groupBy(organizer, "first_due").agg(
        F.max("date").alias("last_due"), F.count("*").alias("tasks"),
        F.countDistinct("procedure_id").alias("procedures")).filter("tasks > 1")


def with_median(values: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """``keys``, the number of rows and the exact median of a whole-number column per group.

    Equal values are counted first, and the middle ones are found by their running count, so
    no group's values are ever held together.
    """
    counted = written(values.groupBy(*keys, value).agg(F.count("*").alias("n")), "value-counts")
    upto = with_running(counted, "upto", F.col("n"), keys, F.floor(F.col(value) / DAY), [value], F.sum)
    sizes = counted.groupBy(F.struct(*keys).alias("of"), ).agg(F.sum("n").alias("size"))
    middle = upto.withColumn("of", F.struct(*keys)).join(sizes, "of")
    low, high = F.floor((F.col("size") + 1) / 2), F.floor(F.col("size") / 2) + 1
    hits = sum(((F.col("upto") - F.col("n") < at) & (at <= F.col("upto"))).cast("int") for at in (low, high))
    return middle.withColumn("hits", hits).groupBy(*keys).agg(
        F.max("size").alias("size"), (F.sum(F.col(value) * F.col("hits")) / 2).alias(name))


def step_transitions(tasks: DataFrame, procedure_steps: DataFrame) -> DataFrame:
    """Which step code follows which on a lot, how often, and after how many days (median).

    A lot's steps are those that its tasks name, ordered by their start (or else end), then id.
    A missing code is a value of its own.
    """
    named = tasks.filter("lot_id is not null").select("lot_id", F.col("procedure_step_id").alias("id")).distinct()
    taken = written(named.join(procedure_steps.withColumn("at", F.coalesce("date_start", "date_end")), "id")
                    .filter("at is not null").select("lot_id", "at", "id", "step_id"), "lot-steps")
    last = F.struct("at", "id", "step_id")
    followed = with_running(taken, "previous", last, ["lot_id"], F.to_date("at"), ["at", "id"], current=False)
    pairs = followed.filter("previous is not null").select(
        F.col("previous.step_id").alias("from_step"), F.col("step_id").alias("to_step"),
        (F.unix_micros("at") - F.unix_micros("previous.at")).alias("passed"))
    return with_median(pairs, ["from_step", "to_step"], "passed", "middle").select(
        "from_step", "to_step", F.col("size").alias("transitions"), (F.col("middle") / DAY).alias("median_days"))


def missing_protocols(tables: Tables, params: CalendarParams = DEFAULT_PARAMS) -> DataFrame:
    """Finished steps of live tasks that no final protocol of a fitting type covers.

    A protocol covers the lot it names, or all lots of its procedure if it names none.
    """
    joined = ops.attach_lot(ops.attach_procedure(tables.calendar_todos, tables.procedures), tables.lots)
    stepped = steps.attach_step(ops.live_tasks(joined), tables.procedure_steps, tables.vocab_procedure_steps)
    needed = stepped.filter(F.col("step_status").isin(*steps.ACCEPTED_PROTOCOL_TYPES)
                            & (F.col("step_end") <= clock.ts_literal(params.as_of))).select(
        "procedure_id", "lot_id", "subprocedure_id", "procedure_step_id", "organizer_contragent_id", "step_code",
        "step_end", "step_status").distinct()
    final = tables.protocol.filter(F.col("status").isin(*numbers.FINAL_PROTOCOL_STATUSES)).select(
        F.col("procedure_id").alias("of"), F.col("lot_id").alias("of_lot"),
        F.col("subprocedure_id").alias("of_subprocedure"), F.col("type").alias("protocol_type")).distinct()
    covers = ((F.col("procedure_id") == F.col("of")) & F.col("subprocedure_id").eqNullSafe(F.col("of_subprocedure"))
              & (F.col("of_lot").isNull() | (F.col("of_lot") == F.col("lot_id")))
              & steps.protocol_type_fits(F.col("step_status"), F.col("protocol_type")))
    return needed.join(final, covers, "left_anti").drop("step_status")
