-- Lots per procedure, superseded ones included.
SELECT procedure_id, count(*) AS lots_count, count(*) = 1 AS single_lot FROM lots GROUP BY procedure_id
