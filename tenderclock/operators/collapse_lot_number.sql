-- Lot number, blanked for the shared tasks of unified procedures.
SELECT t.id,
       CASE WHEN p.unified_protocol_for_all_lots AND t.subprocedure_id IS NULL
                 AND t.instance_type <> 2 THEN NULL
            ELSE l.number END AS lot_number
FROM calendar_todos t
LEFT JOIN procedures p ON p.id = t.procedure_id
LEFT JOIN lots l ON l.id = t.lot_id
