-- Full event number: general registry number, then '/' and the collapsed lot number.
WITH n AS (
  SELECT t.id, coalesce(p.eis_registry_number, p.registry_number) AS general,
         CASE WHEN p.unified_protocol_for_all_lots AND t.subprocedure_id IS NULL
                   AND t.instance_type <> 2 THEN NULL
              ELSE l.number END AS lot_number
  FROM calendar_todos t
  LEFT JOIN procedures p ON p.id = t.procedure_id
  LEFT JOIN lots l ON l.id = t.lot_id)
SELECT id, CASE WHEN general IS NULL THEN NULL
                WHEN lot_number IS NULL THEN general
                ELSE general || '/' || CAST(lot_number AS VARCHAR) END AS event_full_number
FROM n
