-- Per organizer: the most tasks open at one instant up to 2025-02-14 12:02 UTC, from when and until when.
WITH live AS (
  SELECT p.organizer_contragent_id AS org, p.date_published AS a, t.completed_date AS b
  FROM calendar_todos t
  JOIN vocab_calendar_todo_types ty ON ty.id = t.type_id
  JOIN procedures p ON p.id = t.procedure_id AND p.actual
  JOIN lots l ON l.id = t.lot_id AND l.actual
  WHERE org IS NOT NULL AND a IS NOT NULL AND (b IS NULL OR b > a)),
changes AS (
  SELECT org, a AS moment, 1 AS change FROM live UNION ALL SELECT org, b, -1 FROM live WHERE b IS NOT NULL),
counted AS (
  SELECT DISTINCT org, moment, sum(change) OVER (PARTITION BY org ORDER BY moment) AS n
  FROM changes WHERE moment <= TIMESTAMPTZ '2025-02-14 12:02:00+00'),
peaks AS (SELECT org, max(n) AS peak, arg_min(moment, (-n, moment)) AS since FROM counted GROUP BY org)
SELECT org AS organizer_contragent_id, CAST(peak AS BIGINT) AS peak_tasks, since AS peak_from,
       (SELECT min(c.moment) FROM counted c WHERE c.org = peaks.org AND c.moment > since AND c.n < peak) AS peak_until
FROM peaks WHERE peak > 0
