"""Parameters of a calendar computation.

A calendar depends on a viewer, a clock and a reporting window.  They are
explicit parameters so that any organisation and any instant can be computed,
and so that results are reproducible.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from zoneinfo import ZoneInfo

UTC = dt.timezone.utc


def _utc(*args: int) -> dt.datetime:
    return dt.datetime(*args, tzinfo=UTC)


@dataclass(frozen=True)
class CalendarParams:
    """Everything a feed depends on besides the tables.

    ``as_of`` plays the role of ``NOW()``; "today" and "tomorrow" are its
    calendar day and the next one in ``session_zone``.  Business time is the
    UTC wall time shifted by ``business_offset_minutes`` (a fixed offset, not a
    named zone, so historical zone rules never change the result).
    """

    viewer_id: int = 1
    as_of: dt.datetime = field(default_factory=lambda: _utc(2025, 2, 14, 12, 2))
    date_from: dt.datetime = field(default_factory=lambda: _utc(2024, 11, 26))
    date_to: dt.datetime = field(default_factory=lambda: _utc(2025, 5, 3))
    business_offset_minutes: int = 180
    grace_minutes: int = 5
    session_zone: str = "UTC"
    feature_name: str = "CUSTOMER_CAN_SEE_APPLICS"

    @property
    def zone(self) -> dt.tzinfo:
        return ZoneInfo(self.session_zone)

    @property
    def today(self) -> dt.date:
        """Calendar day of ``as_of`` in the session zone."""
        return self.as_of.astimezone(self.zone).date()

    @property
    def tomorrow_start(self) -> dt.datetime:
        """Start of the day after ``as_of`` in the session zone, as a UTC instant."""
        nxt = self.today + dt.timedelta(days=1)
        return dt.datetime(nxt.year, nxt.month, nxt.day, tzinfo=self.zone).astimezone(UTC)

    @property
    def business_offset_text(self) -> str:
        """The business offset as ``+HH:MM``, e.g. ``+03:00`` for 180 minutes."""
        minutes = self.business_offset_minutes
        sign = "+" if minutes >= 0 else "-"
        hours, mins = divmod(abs(minutes), 60)
        return f"{sign}{hours:02d}:{mins:02d}"


DEFAULT_PARAMS = CalendarParams()
