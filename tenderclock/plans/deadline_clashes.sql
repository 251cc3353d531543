-- Runs of an organizer's merged open deadlines, each less than five minutes after the one before.
WITH live AS (
  SELECT t.*, p.organizer_contragent_id AS org, ty.no_time,
         CASE WHEN p.unified_protocol_for_all_lots AND t.subprocedure_id IS NULL AND t.instance_type <> 2 THEN NULL
              ELSE l.number END AS lot_number
  FROM calendar_todos t
  JOIN vocab_calendar_todo_types ty ON ty.id = t.type_id
  JOIN procedures p ON p.id = t.procedure_id AND p.actual
  JOIN lots l ON l.id = t.lot_id AND l.actual),
kept AS (
  SELECT * FROM live QUALIFY row_number() OVER (
    PARTITION BY procedure_id, lot_number, type_id, completed_date IS NULL, contract_id, subprocedure_id ORDER BY id) = 1),
due AS (
  SELECT org, date, id, procedure_id,
         coalesce(date - lag(date) OVER (PARTITION BY org ORDER BY date, id) < INTERVAL 5 MINUTE, false) AS joined
  FROM kept WHERE date IS NOT NULL AND completed_date IS NULL AND no_time IS NOT TRUE AND org IS NOT NULL),
runs AS (SELECT *, sum(CASE WHEN joined THEN 0 ELSE 1 END) OVER (PARTITION BY org ORDER BY date, id ROWS UNBOUNDED PRECEDING) AS run
         FROM due)
SELECT org AS organizer_contragent_id, min(date) AS first_due, max(date) AS last_due, count(*) AS tasks,
       count(DISTINCT procedure_id) AS procedures
FROM runs GROUP BY org, run HAVING count(*) > 1
