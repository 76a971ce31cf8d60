WITH ins AS (
    SELECT loan_id, CAST(MIN(entered_at) AS DATE) AS entered, CAST(MIN(created_at) AS DATE) AS created,
           CAST(MAX(deleted_at) AS DATE) AS deleted
    FROM customer_instalments GROUP BY loan_id
),
pays AS (
    SELECT c.*, MAX(paid_at) OVER (PARTITION BY loan_id) AS last_paid,
           SUM(amount_paid) OVER (PARTITION BY loan_id ORDER BY paid_at ASC NULLS LAST
                                  RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total_paid
    FROM customer_collections c
)
SELECT p.loan_id, p.amount_paid,
       CASE WHEN COALESCE(p.paid_at, CAST(p.created_at AS DATE)) = i.entered THEN 'entered'
            WHEN COALESCE(p.paid_at, CAST(p.created_at AS DATE)) = i.created THEN 'creation'
            WHEN COALESCE(p.paid_at, CAST(p.created_at AS DATE)) = p.last_paid AND p.balance_after = 0 THEN 'paid off'
            WHEN COALESCE(p.paid_at, CAST(p.created_at AS DATE)) = i.deleted THEN 'deleted'
            ELSE 'payment' END AS event_type,
       CAST(p.total_paid AS DECIMAL(38,2)) AS total_paid
FROM pays p LEFT JOIN ins i ON i.loan_id = p.loan_id
