WITH inst AS (SELECT DISTINCT * FROM customer_instalments),
coll AS (SELECT DISTINCT * FROM customer_collections),
booked AS (
    SELECT partner_id, date_trunc('month', created_at)::DATE AS month, amount_to_pay - coalesce(discount, 0) AS due, 0 AS paid FROM inst
    UNION ALL
    SELECT partner_id, date_trunc('month', coalesce(paid_at, created_at))::DATE, 0, amount_paid FROM coll
    WHERE coalesce(paid_at, created_at) IS NOT NULL
        AND EXISTS (SELECT 1 FROM inst i WHERE i.partner_id = coll.partner_id AND i.loan_id = coll.loan_id)
), months AS (
    SELECT partner_id, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM booked GROUP BY partner_id
), monthly AS (
    SELECT m.partner_id, m.month, coalesce(sum(due), 0)::DECIMAL(38,2) AS net_due, coalesce(sum(paid), 0)::DECIMAL(38,2) AS collected
    FROM months m LEFT JOIN booked b ON b.partner_id = m.partner_id AND b.month = m.month GROUP BY ALL
), closed AS (
    SELECT *, sum(net_due - collected) OVER (PARTITION BY partner_id ORDER BY month) AS closing FROM monthly
)
SELECT partner_id, month, coalesce(lag(closing) OVER (PARTITION BY partner_id ORDER BY month), 0)::DECIMAL(38,2) AS opening_balance,
    net_due, collected, closing::DECIMAL(38,2) AS closing_balance
FROM closed
