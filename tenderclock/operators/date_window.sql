-- Tasks due after 2024-11-26 00:00 and up to 2025-05-03 00:00 UTC, at millisecond precision.
SELECT id, date FROM calendar_todos
WHERE date_trunc('millisecond', date) > TIMESTAMPTZ '2024-11-26 00:00:00+00'
  AND date_trunc('millisecond', date) <= TIMESTAMPTZ '2025-05-03 00:00:00+00'
