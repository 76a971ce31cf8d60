WITH loans AS (
    SELECT loan_id, CAST(LEAST(MIN(created_at), MIN(entered_at)) AS DATE) AS start_date
    FROM customer_instalments
    WHERE loan_id IS NOT NULL
    GROUP BY loan_id
    HAVING MAX(deleted_at) IS NULL
),
days AS (
    SELECT CAST(UNNEST(generate_series(CAST(MIN(start_date) AS TIMESTAMP), CAST(current_date AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS event_date
    FROM loans
)
SELECT d.event_date, COUNT(*) AS active_loans
FROM days d JOIN loans l ON l.start_date <= d.event_date
GROUP BY d.event_date
