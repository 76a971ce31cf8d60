SELECT loan_id, paid_at, amount_paid,
       CAST(SUM(amount_paid) OVER (PARTITION BY loan_id ORDER BY paid_at ASC NULLS LAST
                                   RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS total_paid
FROM customer_collections
