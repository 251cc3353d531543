-- Step code, step status and step dates of each task.
SELECT t.id, ps.step_id AS step_code, v.status AS step_status, ps.date_start AS step_start,
       ps.date_end AS step_end
FROM calendar_todos t
LEFT JOIN procedure_steps ps ON ps.id = t.procedure_step_id
LEFT JOIN vocab_procedure_steps v ON v.pseudo = ps.step_id
