WITH report AS (
    SELECT MAX(CAST(created_at AS DATE)) AS report_date FROM customer_collections
),
aged AS (
    SELECT c.loan_id, c.amount_paid, c.balance_before, c.balance_after,
           COALESCE(c.paid_at, CAST(c.created_at AS DATE)) AS value_day,
           r.report_date - COALESCE(c.paid_at, CAST(c.created_at AS DATE)) AS age_days
    FROM customer_collections c, report r
    WHERE c.loan_id IS NOT NULL
),
accounts AS (
    SELECT loan_id, SUM(amount_paid) AS total
    FROM aged
    GROUP BY loan_id
    HAVING COUNT(balance_before) + COUNT(balance_after) = 0
       AND loan_id NOT IN (SELECT loan_id FROM customer_instalments WHERE loan_id IS NOT NULL)
),
bucketed AS (
    SELECT a.*, t.total,
           CASE WHEN age_days < 0 THEN 0
                WHEN age_days BETWEEN 0 AND 30 THEN 1
                WHEN age_days BETWEEN 31 AND 60 THEN 2
                WHEN age_days BETWEEN 61 AND 90 THEN 3
                WHEN age_days BETWEEN 91 AND 180 THEN 4
                WHEN age_days >= 181 THEN 5
                ELSE 6 END AS bucket_order
    FROM aged a JOIN accounts t USING (loan_id)
)
SELECT loan_id,
       CASE bucket_order WHEN 0 THEN 'future-dated' WHEN 1 THEN '0-30 days' WHEN 2 THEN '31-60 days'
            WHEN 3 THEN '61-90 days' WHEN 4 THEN '91-180 days' WHEN 5 THEN '181+ days'
            ELSE 'undated' END AS age_bucket,
       bucket_order,
       COUNT(*) AS payments,
       CAST(SUM(amount_paid) AS DECIMAL(38,2)) AS amount_paid,
       MIN(value_day) AS oldest_value_day,
       MAX(value_day) AS newest_value_day,
       CAST(SUM(amount_paid) AS DOUBLE) / CAST(ANY_VALUE(total) AS DOUBLE) AS amount_share
FROM bucketed
GROUP BY loan_id, bucket_order
