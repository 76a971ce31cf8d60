SELECT loan_id, partner_id, COUNT(*) AS payments, CAST(SUM(amount_paid) AS DECIMAL(38,2)) AS amount_paid
FROM customer_collections c
WHERE EXISTS (SELECT 1 FROM customer_instalments i WHERE i.loan_id = c.loan_id)
  AND NOT EXISTS (SELECT 1 FROM customer_instalments i WHERE i.loan_id = c.loan_id AND i.partner_id = c.partner_id)
GROUP BY loan_id, partner_id
