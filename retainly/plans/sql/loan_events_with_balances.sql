WITH events AS (
    SELECT loan_id, created_at AS event_time, 'creation' AS event_type,
           CAST(amount_to_pay - discount AS DECIMAL(15,2)) AS amount_change
    FROM customer_instalments
    UNION ALL
    SELECT loan_id, COALESCE(CAST(paid_at AS TIMESTAMP), created_at),
           CASE WHEN balance_after > 0 THEN 'payment' ELSE 'completed' END,
           CAST(-amount_paid AS DECIMAL(15,2))
    FROM customer_collections
    WHERE balance_after >= 0
),
recorded AS (
    SELECT loan_id, COALESCE(CAST(paid_at AS TIMESTAMP), created_at) AS t, balance_before, balance_after
    FROM customer_collections
)
SELECT e.loan_id, e.event_time, e.event_type, r.balance_before, e.amount_change, r.balance_after
FROM events e
LEFT JOIN recorded r ON r.loan_id = e.loan_id AND r.t = e.event_time
ORDER BY e.loan_id, r.balance_after DESC NULLS FIRST
