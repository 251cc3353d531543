-- Every organisation named as customer or affiliate on a procedure's lots.
WITH named AS (
  SELECT l.procedure_id, lc.customer_id AS contragent_id, true AS c, false AS a
  FROM lot_customers lc JOIN lots l ON l.id = lc.lot_id WHERE lc.customer_id IS NOT NULL
  UNION ALL
  SELECT l.procedure_id, lc.affiliate, false, true
  FROM lot_customers lc JOIN lots l ON l.id = lc.lot_id WHERE lc.affiliate IS NOT NULL)
SELECT procedure_id, contragent_id, bool_or(c) AS as_customer, bool_or(a) AS as_affiliate
FROM named GROUP BY procedure_id, contragent_id
