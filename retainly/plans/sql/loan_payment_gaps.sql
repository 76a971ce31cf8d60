WITH report AS (
    SELECT MAX(CAST(created_at AS DATE)) AS report_date FROM customer_collections
),
days AS (
    SELECT loan_id, COALESCE(paid_at, CAST(created_at AS DATE)) AS day,
           COUNT(*) AS n, SUM(amount_paid) AS amount
    FROM customer_collections
    WHERE loan_id IS NOT NULL AND COALESCE(paid_at, CAST(created_at AS DATE)) IS NOT NULL
      AND loan_id IN (SELECT loan_id FROM customer_instalments WHERE loan_id IS NOT NULL)
    GROUP BY 1, 2
),
gaps AS (
    SELECT *, day - LAG(day) OVER (PARTITION BY loan_id ORDER BY day) AS gap FROM days
)
SELECT loan_id,
       COUNT(*) AS payment_days,
       SUM(n) AS payments,
       CAST(SUM(amount) AS DECIMAL(38,2)) AS amount_paid,
       MIN(day) AS first_payment_day,
       MAX(day) AS last_payment_day,
       MAX(gap) AS longest_gap_days,
       CASE WHEN COUNT(*) > 1 THEN CAST(MAX(day) - MIN(day) AS DOUBLE) / (COUNT(*) - 1) END AS mean_gap_days,
       ANY_VALUE(r.report_date) - MAX(day) AS days_since_last_payment
FROM gaps, report r
GROUP BY loan_id
