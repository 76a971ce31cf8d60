SELECT loan_id, COUNT(*) AS payments, CAST(SUM(amount_paid) AS DECIMAL(38,2)) AS amount_paid
FROM customer_collections c
WHERE NOT EXISTS (SELECT 1 FROM customer_instalments i WHERE i.loan_id = c.loan_id)
GROUP BY loan_id
