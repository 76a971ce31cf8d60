WITH period AS (SELECT date_trunc('month', current_date - INTERVAL 1 MONTH)::DATE AS first_day, last_day(current_date - INTERVAL 1 MONTH) AS last_day),
entries AS (
    SELECT loan_id, created_at::DATE AS day, 'instalment' AS entry, amount_to_pay - coalesce(discount, 0) AS amount FROM customer_instalments WHERE loan_id IS NOT NULL
    UNION ALL
    SELECT loan_id, coalesce(paid_at, created_at::DATE), 'payment', -amount_paid FROM customer_collections WHERE loan_id IN (SELECT loan_id FROM customer_instalments)
), openings AS (
    SELECT loan_id, coalesce(sum(amount) FILTER (day < first_day), 0) AS opening FROM entries, period WHERE day <= last_day GROUP BY loan_id
)
SELECT loan_id, 0 AS line, first_day AS entry_date, 'opening' AS entry, 0::DECIMAL(38,2) AS amount, opening::DECIMAL(38,2) AS balance FROM openings, period
UNION ALL
SELECT loan_id, (row_number() OVER w)::INTEGER, day, entry, amount::DECIMAL(38,2), (opening + sum(amount) OVER (w ROWS UNBOUNDED PRECEDING))::DECIMAL(38,2)
FROM entries JOIN openings USING (loan_id), period WHERE day BETWEEN first_day AND last_day
WINDOW w AS (PARTITION BY loan_id ORDER BY day, entry, amount)
