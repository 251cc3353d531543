"""How many organisations have tasks in a range of days, from stored daily summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderclock.functions import clock
from tenderclock.operators import tasks as ops
from tenderclock.params import DEFAULT_PARAMS, CalendarParams
from tenderclock.plans.feed import merged_tasks_all_viewers
from tenderclock.session import written
from tenderclock.sources.tables import Tables

SKETCH_SIZE = 15  # 2**15 registers: a standard error of about 0.6 %


def daily_viewers(tables: Tables, params: CalendarParams = DEFAULT_PARAMS) -> DataFrame:
    """``(day, sketch)``: per business day of the feeds, a mergeable summary of the organisations with tasks."""
    due = ops.date_window(merged_tasks_all_viewers(tables, params), params)
    return due.groupBy(clock.business_day(F.col("date"), params).alias("day")).agg(
        F.hll_sketch_agg("viewer_id", SKETCH_SIZE).alias("sketch"))


def viewer_reach(summaries: DataFrame) -> DataFrame:
    """``(first_day, last_day, viewers)`` for every range between two of the summarised days.

    ``summaries`` has one row per calendar day.  From each first day on, the days' summaries
    are merged one after the other, so a range costs one merge whatever its length.
    """
    later = summaries.join(summaries.select(F.col("day").alias("first_day")), F.col("first_day") <= F.col("day"))
    merged = F.hll_union_agg("sketch").over(Window.partitionBy("first_day").orderBy("day"))
    return later.select("first_day", F.col("day").alias("last_day"),
                        F.hll_sketch_estimate(merged).cast("double").alias("viewers"))


def stored_viewer_reach(tables: Tables, params: CalendarParams = DEFAULT_PARAMS) -> DataFrame:
    """Store the daily summaries and answer all ranges from the stored table."""
    return viewer_reach(written(daily_viewers(tables, params), "daily-viewers"))
