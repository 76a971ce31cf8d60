WITH paid AS (
    SELECT partner_id, loan_id, SUM(amount_paid) AS p FROM customer_collections GROUP BY 1, 2
)
SELECT i.partner_id, i.loan_id, i.amount_to_pay, i.discount,
       CAST(i.amount_to_pay - i.discount - COALESCE(p.p, 0) AS DECIMAL(38,2)) AS balance
FROM customer_instalments i
LEFT JOIN paid p ON p.partner_id = i.partner_id AND p.loan_id = i.loan_id
