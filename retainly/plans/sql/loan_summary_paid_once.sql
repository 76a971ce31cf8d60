WITH paid AS (
    SELECT loan_id, SUM(amount_paid) AS p, MAX(paid_at) AS last_paid FROM customer_collections GROUP BY loan_id
),
loans AS (
    SELECT loan_id, SUM(amount_to_pay) AS amount_to_pay, SUM(discount) AS discount,
           SUM(amount_to_pay - discount) AS net, MIN(entered_at) AS entered_at, MIN(created_at) AS created_at,
           MAX(deleted_at) AS deleted_at
    FROM customer_instalments GROUP BY loan_id
)
SELECT l.loan_id,
       CAST(l.amount_to_pay AS DECIMAL(38,2)) AS amount_to_pay,
       CAST(l.discount AS DECIMAL(38,2)) AS discount,
       CAST(l.net - COALESCE(p.p, 0) AS DECIMAL(38,2)) AS balance,
       l.entered_at, l.created_at, p.last_paid AS paid_at, l.deleted_at,
       l.net - COALESCE(p.p, 0) >= 1 AS has_bal,
       l.deleted_at IS NULL AS is_active,
       LEAST(l.created_at, l.entered_at) AS start_date,
       CASE WHEN l.deleted_at IS NULL THEN CAST(current_date AS TIMESTAMP)
            ELSE GREATEST(l.deleted_at, CAST(p.last_paid AS TIMESTAMP)) END AS end_date
FROM loans l LEFT JOIN paid p ON l.loan_id = p.loan_id
