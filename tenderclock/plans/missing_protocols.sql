-- Finished steps of live tasks without a fitting final protocol, as of 2025-02-14 12:02 UTC.
WITH needed AS (
  SELECT DISTINCT t.procedure_id, t.lot_id, t.subprocedure_id, t.procedure_step_id, p.organizer_contragent_id,
         s.step_id AS step_code, s.date_end AS step_end, v.status AS wanted
  FROM calendar_todos t
  JOIN procedures p ON p.id = t.procedure_id AND p.actual
  JOIN lots l ON l.id = t.lot_id AND l.actual
  JOIN procedure_steps s ON s.id = t.procedure_step_id
  JOIN vocab_procedure_steps v ON v.pseudo = s.step_id
  WHERE v.status IN (3, 5, 6, 45) AND s.date_end <= TIMESTAMPTZ '2025-02-14 12:02:00+00'),
accepted(wanted, type) AS (
  VALUES (5, 5), (5, 44), (5, 45), (5, 46), (5, 47), (5, 48), (5, 501), (3, 3), (3, 83), (6, 6), (6, 62), (45, 45), (45, 502))
SELECT * EXCLUDE (wanted) FROM needed n WHERE NOT EXISTS (
  SELECT 1 FROM protocol q JOIN accepted a ON a.type = q.type
  WHERE a.wanted = n.wanted AND q.procedure_id = n.procedure_id AND q.status IN (4, 9)
    AND (q.lot_id IS NULL OR q.lot_id = n.lot_id) AND q.subprocedure_id IS NOT DISTINCT FROM n.subprocedure_id)
