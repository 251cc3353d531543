-- Current lot-customer links with the lot's procedure and the customer's identity.
SELECT lc.lot_id, l.procedure_id, c.id AS customer_id,
       coalesce(c.short_name, c.full_name) AS customer_name,
       c.inn AS customer_inn, c.kpp AS customer_kpp, c.ogrn AS customer_ogrn
FROM lot_customers lc
LEFT JOIN lots l ON l.id = lc.lot_id
LEFT JOIN contragents c ON c.id = lc.customer_id
WHERE lc.actual
