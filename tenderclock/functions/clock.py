"""Deadline clocks: business time, task status, overdue days and ISO text.

Two clocks are deliberately mixed: due instants
are moved to business time by a fixed offset, while "today" and "tomorrow"
follow the session zone.  A task due at 21:30 UTC is therefore already
``upcoming`` at 23:00 UTC under a UTC session.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenderclock.params import CalendarParams

ISO_MILLIS = "yyyy-MM-dd'T'HH:mm:ss.SSS"
DONE, UPCOMING, CURRENT, OVERDUE = "done", "upcoming", "current", "overdue"
TRADING_LOT_STATUSES = (2, 12)
ALWAYS_CURRENT_LOT_STATUS = 5
# Fixed time printed for tasks without a time of day (23:23:59.999); it is part of
# the published sort text and is kept exactly.
NO_TIME_CLOCK = "23:23:59.999"


def ts_literal(value: dt.datetime) -> Column:
    """A TIMESTAMP literal for an aware datetime."""
    return F.lit(value.astimezone(dt.timezone.utc)).cast("timestamp")


def business_time(ts: Column, params: CalendarParams) -> Column:
    """UTC wall time of ``ts`` plus the business offset, as TIMESTAMP_NTZ."""
    utc_wall = F.convert_timezone(None, F.lit("UTC"), ts.cast("timestamp_ntz"))
    return utc_wall + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(params.business_offset_minutes))


def business_day(ts: Column, params: CalendarParams) -> Column:
    return F.to_date(business_time(ts, params))


def task_status(date: Column, completed_date: Column, lot_status: Column,
                params: CalendarParams) -> Column:
    """First match wins: done, upcoming, current (three ways) or overdue.

    The business-time test ``date + offset >= tomorrow`` is written as
    ``date >= tomorrow - offset`` so it compares the raw column with a
    constant.  A null date fails every date test.
    """
    upcoming_from = params.tomorrow_start - dt.timedelta(minutes=params.business_offset_minutes)
    grace_from = params.as_of - dt.timedelta(minutes=params.grace_minutes)
    return (F.when(completed_date.isNotNull(), F.lit(DONE))
            .when(date >= ts_literal(upcoming_from), F.lit(UPCOMING))
            .when(date > ts_literal(params.as_of), F.lit(CURRENT))
            .when(lot_status.isin(*TRADING_LOT_STATUSES) & (date > ts_literal(grace_from)),
                  F.lit(CURRENT))
            .when(lot_status == ALWAYS_CURRENT_LOT_STATUS, F.lit(CURRENT))
            .otherwise(F.lit(OVERDUE)))


def status_turns(params: CalendarParams) -> tuple[dt.datetime, dt.datetime]:
    """The due instants between which the clock decides an open task's status.

    Tasks due later are upcoming, and those due earlier have the status that
    their lot alone gives them.
    """
    upcoming_from = params.tomorrow_start - dt.timedelta(minutes=params.business_offset_minutes)
    return min(params.as_of - dt.timedelta(minutes=params.grace_minutes), upcoming_from), upcoming_from


def overdue_days(status: Column, sorting_day: Column, params: CalendarParams) -> Column:
    """Whole days from the business day to today, for overdue tasks only."""
    return F.when(status == OVERDUE,
                  F.datediff(F.lit(params.today), sorting_day).cast("double"))


def iso_text(ts: Column) -> Column:
    """ISO-8601 text with milliseconds and the session zone's numeric offset."""
    return F.date_format(ts, ISO_MILLIS + "xxx")


def sorting_date(date: Column, no_time: Column, params: CalendarParams) -> Column:
    """Business time as sortable text; untimed tasks get the fixed clock."""
    local = business_time(date, params)
    offset = F.lit(params.business_offset_text)
    untimed = F.concat(F.date_format(local, "yyyy-MM-dd"), F.lit("T" + NO_TIME_CLOCK), offset)
    timed = F.concat(F.date_format(local, ISO_MILLIS), offset)
    return F.when(no_time.eqNullSafe(True), untimed).otherwise(timed)


def after_millis(ts: Column, bound: dt.datetime) -> Column:
    """``ts`` truncated to the millisecond is later than ``bound``."""
    return ts >= ts_literal(bound + dt.timedelta(milliseconds=1))


def until_millis(ts: Column, bound: dt.datetime) -> Column:
    """``ts`` truncated to the millisecond is not later than ``bound``."""
    return ts < ts_literal(bound + dt.timedelta(milliseconds=1))


def in_window(ts: Column, params: CalendarParams) -> Column:
    """The feed window ``(date_from, date_to]`` at millisecond precision.

    The window is defined on formatted text: dates ending in ``+00:00`` are
    compared with bounds ending in ``Z``, so a task exactly on a bound sorts
    below it.  The lower bound is therefore exclusive and the upper inclusive.
    """
    return after_millis(ts, params.date_from) & until_millis(ts, params.date_to)


EVENT_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}(Z|[+-]\d{2}:\d{2})$"


def event_instant(text: Column) -> Column:
    """The instant named by ``yyyy-MM-ddTHH:mm:ss.SSS`` + ``Z``/``±HH:MM``, else null."""
    parsed = F.try_to_timestamp(text, F.lit(ISO_MILLIS + "XXX"))
    return F.when(text.rlike(EVENT_DATE_PATTERN), parsed)


def wall_time_text(text: Column) -> Column:
    """The wall time written at the start of an event date text, as TIMESTAMP_NTZ.

    Only meaningful where :func:`event_instant` of the same text is not null.
    """
    return F.to_timestamp_ntz(F.substring(text, 1, 23), F.lit(ISO_MILLIS))
