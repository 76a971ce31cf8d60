WITH dues AS (
    SELECT *, greatest(amount_to_pay - coalesce(discount, 0), 0)::DECIMAL(38,2) AS net_due
    FROM customer_instalments
), ordered AS (
    SELECT *, sum(net_due) OVER (PARTITION BY loan_id ORDER BY created_at, partner_id NULLS LAST, discount NULLS LAST,
        amount_to_pay NULLS LAST, entered_at NULLS LAST, deleted_at NULLS LAST ROWS UNBOUNDED PRECEDING) AS due
    FROM dues
), reached AS (
    SELECT DISTINCT loan_id, coalesce(paid_at, created_at::DATE) AS day,
        sum(amount_paid) OVER (PARTITION BY loan_id ORDER BY coalesce(paid_at, created_at::DATE)) AS total
    FROM customer_collections WHERE coalesce(paid_at, created_at::DATE) IS NOT NULL
), settled AS (
    SELECT o.*, (SELECT sum(amount_paid) FROM customer_collections c WHERE c.loan_id = o.loan_id) AS all_paid,
        (SELECT min(day) FROM reached r WHERE r.loan_id = o.loan_id AND r.total >= o.due) AS day
    FROM ordered o
), allocated AS (
    SELECT *, greatest(least(net_due, coalesce(all_paid, 0) - (due - net_due)), 0)::DECIMAL(38,2) AS paid FROM settled
)
SELECT loan_id, partner_id, created_at, net_due, paid, (net_due - paid)::DECIMAL(38,2) AS open_amount,
    CASE WHEN net_due > 0 AND day IS NOT NULL THEN greatest(day, created_at::DATE) END AS settled_on
FROM allocated
