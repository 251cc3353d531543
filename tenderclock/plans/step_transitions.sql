-- Step codes that follow each other on a lot, how often, and the median days between them.
WITH taken AS (
  SELECT DISTINCT t.lot_id, s.id, s.step_id, coalesce(s.date_start, s.date_end) AS moment
  FROM calendar_todos t JOIN procedure_steps s ON s.id = t.procedure_step_id WHERE t.lot_id IS NOT NULL),
pairs AS (
  SELECT lag(step_id) OVER w AS from_step, step_id AS to_step, epoch_us(moment) - epoch_us(lag(moment) OVER w) AS passed
  FROM taken WHERE moment IS NOT NULL WINDOW w AS (PARTITION BY lot_id ORDER BY moment, id))
SELECT from_step, to_step, count(*) AS transitions, median(passed) / 86400000000 AS median_days
FROM pairs WHERE passed IS NOT NULL GROUP BY from_step, to_step
