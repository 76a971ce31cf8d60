WITH inst AS (SELECT * FROM customer_instalments WHERE loan_id IS NOT NULL),
accounts AS (SELECT partner_id, loan_id, min(created_at::DATE) AS created FROM inst GROUP BY ALL),
grid AS (
    SELECT partner_id, loan_id, created, last_day(unnest(generate_series(date_trunc('month', created)::DATE, current_date, INTERVAL 1 MONTH))::DATE) AS month_end FROM accounts
), owed AS (
    SELECT g.partner_id, g.loan_id, g.created, g.month_end, sum(amount_to_pay - coalesce(discount, 0)) AS due, bool_or(coalesce(deleted_at::DATE <= month_end, false)) AS deleted
    FROM grid g JOIN inst i ON i.partner_id = g.partner_id AND i.loan_id = g.loan_id AND i.created_at::DATE <= g.month_end WHERE month_end <= current_date GROUP BY ALL
), told AS (
    SELECT o.*, due - coalesce(sum(amount_paid), 0) AS balance, max(coalesce(c.paid_at, c.created_at::DATE)) AS paid
    FROM owed o LEFT JOIN customer_collections c ON c.partner_id = o.partner_id AND c.loan_id = o.loan_id AND coalesce(c.paid_at, c.created_at::DATE) <= o.month_end
    GROUP BY o.partner_id, o.loan_id, created, month_end, due, deleted
), statuses AS (
    SELECT *, month_end - coalesce(paid, created) AS idle, CASE WHEN deleted THEN 'deleted' WHEN balance < 1 THEN 'repaid' WHEN idle <= 30 THEN '0-30'
        WHEN idle <= 60 THEN '31-60' WHEN idle <= 90 THEN '61-90' ELSE '91+' END AS status FROM told
), moves AS (
    SELECT *, coalesce(lag(status) OVER (PARTITION BY partner_id, loan_id ORDER BY month_end), 'new') AS previous_status FROM statuses
)
SELECT partner_id, month_end, previous_status, status, count(*) AS accounts, sum(balance)::DECIMAL(38,2) AS balance,
    count(*) / sum(count(*)) OVER (PARTITION BY partner_id, month_end, previous_status) AS roll_rate
FROM moves GROUP BY partner_id, month_end, previous_status, status
