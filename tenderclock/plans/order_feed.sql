-- Position of every live task of known type in feed order, nulls last in every key, then id.
WITH live AS (
  SELECT t.id, t.lot_id, ty.no_time, ty.order_number,
         timezone('UTC', t.date) + INTERVAL 180 MINUTE AS local_time
  FROM calendar_todos t
  JOIN vocab_calendar_todo_types ty ON ty.id = t.type_id
  JOIN procedures p ON p.id = t.procedure_id AND p.actual
  JOIN lots l ON l.id = t.lot_id AND l.actual),
keyed AS (
  SELECT id, lot_id, no_time, order_number, CAST(local_time AS DATE) AS sorting_day,
         CASE WHEN no_time THEN strftime(local_time, '%Y-%m-%d') || 'T23:23:59.999+03:00'
              ELSE strftime(local_time, '%Y-%m-%dT%H:%M:%S.%g') || '+03:00' END AS sorting_date
  FROM live)
SELECT id, row_number() OVER (ORDER BY sorting_day ASC NULLS LAST, no_time ASC NULLS LAST,
                                       order_number ASC NULLS LAST, sorting_date ASC NULLS LAST,
                                       lot_id ASC NULLS LAST, id ASC NULLS LAST) AS position
FROM keyed
