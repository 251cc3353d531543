-- Procedure attributes of each task, nulls when there is no procedure.
SELECT t.id, p.title AS procedure_name, p.procedure_number2 AS procedure_inner_number,
       p.procedure_type, p.small_biz_only, p.unified_protocol_for_all_lots,
       p.organizer_contragent_id, p.organizer_user_id, p.actual AS procedure_actual
FROM calendar_todos t LEFT JOIN procedures p ON p.id = t.procedure_id
