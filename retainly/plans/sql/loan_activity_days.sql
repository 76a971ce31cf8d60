WITH cus_c AS (
    SELECT loan_id, SUM(amount_paid) AS p, MAX(paid_at) AS last_paid FROM customer_collections GROUP BY loan_id
),
loans AS (
    SELECT i.loan_id,
           SUM(amount_to_pay - discount) - COALESCE(SUM(c.p), 0) AS balance,
           MAX(deleted_at) AS deleted_at,
           LEAST(MIN(created_at), MIN(entered_at)) AS start_ts,
           MAX(c.last_paid) AS last_paid
    FROM customer_instalments i LEFT JOIN cus_c c ON i.loan_id = c.loan_id
    WHERE i.loan_id IS NOT NULL
    GROUP BY i.loan_id
),
spans AS (
    SELECT loan_id, start_ts,
           CASE WHEN deleted_at IS NULL AND COALESCE(balance >= 1, FALSE) THEN CAST(current_date AS TIMESTAMP)
                ELSE GREATEST(deleted_at, CAST(last_paid AS TIMESTAMP)) END AS end_ts
    FROM loans
)
SELECT loan_id, CAST(UNNEST(generate_series(start_ts, end_ts, INTERVAL 1 DAY)) AS DATE) AS event_at
FROM spans
WHERE start_ts <= end_ts
