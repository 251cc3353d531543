-- Status of every task as of 2025-02-14 12:02 UTC (business offset +180 min, grace 5 min).
SELECT t.id,
       CASE WHEN t.completed_date IS NOT NULL THEN 'done'
            WHEN t.date + INTERVAL 180 MINUTE >= TIMESTAMPTZ '2025-02-15 00:00:00+00' THEN 'upcoming'
            WHEN t.date > TIMESTAMPTZ '2025-02-14 12:02:00+00' THEN 'current'
            WHEN l.status IN (2, 12)
                 AND t.date + INTERVAL 5 MINUTE > TIMESTAMPTZ '2025-02-14 12:02:00+00' THEN 'current'
            WHEN l.status = 5 THEN 'current'
            ELSE 'overdue' END AS status
FROM calendar_todos t
LEFT JOIN lots l ON l.id = t.lot_id
