-- Every instalment row paired with every matching payment, then grouped.
SELECT i.partner_id, i.loan_id, i.amount_to_pay, i.discount,
       CAST(COALESCE(SUM(c.amount_paid), 0) AS DECIMAL(38,2)) AS total_paid,
       CAST(i.amount_to_pay - i.discount - COALESCE(SUM(c.amount_paid), 0) AS DECIMAL(38,2)) AS balance
FROM customer_instalments i
LEFT JOIN customer_collections c ON c.partner_id = i.partner_id AND c.loan_id = i.loan_id
GROUP BY i.partner_id, i.loan_id, i.amount_to_pay, i.discount
