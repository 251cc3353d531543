-- Whether some lot of each procedure names organisation 1 as customer or affiliate.
SELECT p.id,
       EXISTS (SELECT 1 FROM lots l JOIN lot_customers lc ON lc.lot_id = l.id
               WHERE l.procedure_id = p.id AND (lc.customer_id = 1 OR lc.affiliate = 1)) AS participates
FROM procedures p
