"""Procurement deadline calendars on Spark.

Builds, for any organisation, the list of tender tasks it may see, classifies
each as done, upcoming, current or overdue, merges the per-lot copies of
unified procedures, attaches customer, organizer, step and protocol details,
and lays the resulting feed out as month grids and agenda reports.  Every
operator is a ``DataFrame -> DataFrame`` function over Spark's built-in
functions, so one lazy plan is optimised by Catalyst end to end.
"""

from tenderclock.params import CalendarParams

__all__ = ["CalendarParams"]
