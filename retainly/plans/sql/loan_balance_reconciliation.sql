WITH net AS (
    SELECT loan_id, SUM(amount_to_pay - discount) AS net
    FROM customer_instalments WHERE loan_id IS NOT NULL GROUP BY loan_id
),
paid AS (SELECT loan_id, SUM(amount_paid) AS paid FROM customer_collections GROUP BY loan_id),
ranked AS (
    SELECT loan_id, balance_after,
           ROW_NUMBER() OVER (PARTITION BY loan_id ORDER BY created_at DESC, balance_after ASC) AS rn
    FROM customer_collections
    WHERE created_at IS NOT NULL AND balance_after IS NOT NULL
)
SELECT n.loan_id,
       CAST(n.net - p.paid AS DECIMAL(38,2)) AS computed_balance,
       r.balance_after AS recorded_balance,
       n.net - p.paid = r.balance_after AS matches
FROM net n
JOIN ranked r ON r.loan_id = n.loan_id AND r.rn = 1
JOIN paid p ON p.loan_id = n.loan_id
