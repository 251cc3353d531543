-- Live tasks per business day and status.
WITH live AS (
  SELECT t.*, ty.description AS name, ty.type AS role, ty.pseudo, p.organizer_contragent_id,
         p.unified_protocol_for_all_lots AS unified, p.registry_number, p.eis_registry_number,
         p.remote_id, p.procedure_number, p.procedure_number2, l.number AS lot_no,
         l.status AS lot_status, l.rpz_number,
         CAST(timezone('UTC', t.date) + INTERVAL 180 MINUTE AS DATE) AS sorting_day,
         CASE WHEN t.completed_date IS NOT NULL THEN 'done'
              WHEN t.date + INTERVAL 180 MINUTE >= TIMESTAMPTZ '2025-02-15 00:00:00+00' THEN 'upcoming'
              WHEN t.date > TIMESTAMPTZ '2025-02-14 12:02:00+00' THEN 'current'
              WHEN l.status IN (2, 12)
                   AND t.date + INTERVAL 5 MINUTE > TIMESTAMPTZ '2025-02-14 12:02:00+00' THEN 'current'
              WHEN l.status = 5 THEN 'current'
              ELSE 'overdue' END AS status
  FROM calendar_todos t
  JOIN vocab_calendar_todo_types ty ON ty.id = t.type_id
  JOIN procedures p ON p.id = t.procedure_id AND p.actual
  JOIN lots l ON l.id = t.lot_id AND l.actual),
report AS (
  SELECT *, CASE WHEN status = 'overdue' AND date IS NOT NULL
                 THEN CAST(DATE '2025-02-14' - sorting_day AS DOUBLE) END AS overdue_days
  FROM live)
SELECT sorting_day, status, count(*) AS tasks FROM report GROUP BY sorting_day, status
