SELECT CAST(CAST(created_at AS DATE) - paid_at AS INTEGER) AS lag_days, COUNT(*) AS payments,
       CAST(SUM(amount_paid) AS DECIMAL(38,2)) AS amount_paid
FROM customer_collections
WHERE paid_at IS NOT NULL AND created_at IS NOT NULL
GROUP BY 1
