-- Distinct customers and the organisation-1 flag per lot and per procedure.
WITH links AS (
  SELECT l.procedure_id, lc.lot_id, c.id AS customer_id,
         coalesce(c.short_name, c.full_name) AS customer_name,
         c.inn AS customer_inn, c.kpp AS customer_kpp, c.ogrn AS customer_ogrn
  FROM lot_customers lc
  JOIN lots l ON l.id = lc.lot_id
  LEFT JOIN contragents c ON c.id = lc.customer_id
  WHERE lc.actual),
grains AS (
  SELECT 'lot' AS grain, procedure_id, lot_id, customer_id, customer_name, customer_inn,
         customer_kpp, customer_ogrn FROM links
  UNION ALL
  SELECT 'procedure', procedure_id, CAST(NULL AS BIGINT), customer_id, customer_name,
         customer_inn, customer_kpp, customer_ogrn FROM links),
flags AS (
  SELECT grain, procedure_id, lot_id, bool_or(customer_id = 1) AS is_user_customer
  FROM grains GROUP BY ALL),
dist AS (SELECT DISTINCT * FROM grains),
lists AS (
  SELECT grain, procedure_id, lot_id,
         list({'customer_id': customer_id, 'customer_name': customer_name,
               'customer_inn': customer_inn, 'customer_kpp': customer_kpp,
               'customer_ogrn': customer_ogrn}
              ORDER BY customer_id NULLS FIRST, customer_name NULLS FIRST,
                       customer_inn NULLS FIRST, customer_kpp NULLS FIRST,
                       customer_ogrn NULLS FIRST) AS customers
  FROM dist GROUP BY ALL)
SELECT lists.grain, lists.procedure_id, lists.lot_id, lists.customers, flags.is_user_customer
FROM lists JOIN flags ON flags.grain = lists.grain
 AND flags.procedure_id IS NOT DISTINCT FROM lists.procedure_id
 AND flags.lot_id IS NOT DISTINCT FROM lists.lot_id
