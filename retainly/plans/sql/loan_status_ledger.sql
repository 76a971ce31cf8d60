WITH entries AS (
    SELECT loan_id, created_at::DATE AS entry_date, amount_to_pay, discount, NULL::DECIMAL(14,2) AS amount_paid, created_at, entered_at, deleted_at, NULL::DATE AS paid_on
    FROM customer_instalments
    UNION ALL
    SELECT loan_id, coalesce(paid_at, created_at::DATE), NULL, NULL, amount_paid, NULL, NULL, NULL, coalesce(paid_at, created_at::DATE)
    FROM customer_collections WHERE loan_id IN (SELECT loan_id FROM customer_instalments)
), numbered AS (
    -- an instalment without a loan id stands for itself
    SELECT *, CASE WHEN loan_id IS NULL THEN row_number() OVER () ELSE 0 END AS n FROM entries
), told AS (
    SELECT *, coalesce(sum(amount_paid) OVER w, 0)::DECIMAL(38,2) AS total_paid,
        (sum(coalesce(amount_to_pay - discount, 0) - coalesce(amount_paid, 0)) OVER w)::DECIMAL(38,2) AS balance,
        min(created_at) OVER l AS first_created, min(entered_at) OVER l AS first_entered, max(deleted_at) OVER l AS last_deleted, max(paid_on) OVER l AS last_paid
    FROM numbered
    WINDOW w AS (PARTITION BY loan_id, n ORDER BY entry_date ASC NULLS LAST RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), l AS (PARTITION BY loan_id, n)
), rows AS (
    SELECT * REPLACE (CASE WHEN loan_id IS NULL THEN amount_to_pay - discount ELSE balance END AS balance) FROM told
)
SELECT loan_id, entry_date, amount_to_pay, discount, amount_paid, total_paid, balance AS running_balance,
    last_deleted IS NULL AS active, coalesce(balance > 0, false) AS has_balance, least(first_created, first_entered) AS start_date,
    CASE WHEN last_deleted IS NULL AND balance > 0 THEN current_date::TIMESTAMP ELSE greatest(last_deleted, last_paid::TIMESTAMP) END AS end_date,
    CASE WHEN last_deleted IS NOT NULL THEN 'deleted' WHEN created_at = first_created THEN 'creation' WHEN created_at IS NOT NULL THEN 'instalment'
        WHEN balance = 0 AND paid_on = last_paid THEN 'paid off' ELSE 'payment' END AS event_type
FROM rows
