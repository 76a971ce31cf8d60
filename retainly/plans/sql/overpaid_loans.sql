WITH net AS (
    SELECT loan_id, SUM(amount_to_pay - discount) AS net
    FROM customer_instalments WHERE loan_id IS NOT NULL GROUP BY loan_id
),
paid AS (SELECT loan_id, SUM(amount_paid) AS paid FROM customer_collections GROUP BY loan_id)
SELECT n.loan_id, CAST(n.net AS DECIMAL(38,2)) AS net_due, CAST(COALESCE(p.paid, 0) AS DECIMAL(38,2)) AS paid,
       CAST(n.net - COALESCE(p.paid, 0) AS DECIMAL(38,2)) AS balance
FROM net n LEFT JOIN paid p ON p.loan_id = n.loan_id
WHERE n.net IS NOT NULL AND n.net - COALESCE(p.paid, 0) < 0
