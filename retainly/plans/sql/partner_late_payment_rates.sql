WITH dated AS (
    SELECT partner_id, CAST(date_trunc('month', CAST(created_at AS DATE)) AS DATE) AS month, amount_paid,
           CAST(created_at AS DATE) - paid_at > 14 AS late
    FROM customer_collections
    WHERE paid_at IS NOT NULL AND created_at IS NOT NULL
)
SELECT partner_id, month,
       COUNT(*) AS payments,
       COUNT(*) FILTER (WHERE late) AS late_payments,
       CAST(COUNT(*) FILTER (WHERE late) AS DOUBLE) / COUNT(*) AS late_share,
       CAST(COALESCE(SUM(amount_paid) FILTER (WHERE late), 0) AS DECIMAL(38,2)) AS late_amount
FROM dated GROUP BY partner_id, month
