-- Business day and business time text of typed tasks; untimed tasks print 23:23:59.999.
WITH b AS (
  SELECT t.id, ty.no_time, timezone('UTC', t.date) + INTERVAL 180 MINUTE AS local_time
  FROM calendar_todos t JOIN vocab_calendar_todo_types ty ON ty.id = t.type_id)
SELECT id, CAST(local_time AS DATE) AS sorting_day,
       CASE WHEN no_time THEN strftime(local_time, '%Y-%m-%d') || 'T23:23:59.999+03:00'
            ELSE strftime(local_time, '%Y-%m-%dT%H:%M:%S.%g') || '+03:00' END AS sorting_date
FROM b
