-- Kaplan-Meier curve of the days from publication to completion, per task type, as of 2025-02-14 12:02 UTC.
WITH live AS (
  SELECT t.type_id, p.date_published AS a, t.completed_date AS b, TIMESTAMPTZ '2025-02-14 12:02:00+00' AS now
  FROM calendar_todos t
  JOIN vocab_calendar_todo_types ty ON ty.id = t.type_id
  JOIN procedures p ON p.id = t.procedure_id AND p.actual
  JOIN lots l ON l.id = t.lot_id AND l.actual
  WHERE a <= now AND (b IS NULL OR a <= b)),
lasted AS (
  SELECT type_id, coalesce(b <= now, false) AS done,
         (epoch_us(CASE WHEN b <= now THEN b ELSE now END) - epoch_us(a)) // 86400000000 AS day
  FROM live),
days AS (SELECT type_id, day, count(*) AS completed FROM lasted WHERE done GROUP BY ALL),
risks AS (
  SELECT type_id, day, (SELECT count(*) FROM lasted l WHERE l.type_id = days.type_id AND l.day >= days.day) AS at_risk,
         completed
  FROM days)
SELECT type_id, day, at_risk, completed,
       product(1 - completed / at_risk) OVER (PARTITION BY type_id ORDER BY day) AS share_open
FROM risks
