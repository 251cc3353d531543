-- Per procedure: protocols, final ones, deleted and awaiting publication.
SELECT procedure_id, count(*) AS protocols,
       count(*) FILTER (WHERE status IN (4, 9)) AS final,
       count(*) FILTER (WHERE oos_id IS NULL AND oos_publish_status < 0 AND status = 9) AS deleted,
       count(*) FILTER (WHERE NOT coalesce(oos_id IS NULL AND oos_publish_status < 0 AND status = 9, false)
                          AND oos_publish_status IN (-1, 1, 3)) AS awaiting
FROM protocol GROUP BY procedure_id
