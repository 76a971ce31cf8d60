WITH loans AS (
    SELECT loan_id, CAST(LEAST(MIN(created_at), MIN(entered_at)) AS DATE) AS start_date
    FROM customer_instalments WHERE loan_id IS NOT NULL GROUP BY loan_id
),
payoff AS (
    SELECT loan_id, MIN(COALESCE(paid_at, CAST(created_at AS DATE))) AS payoff_date
    FROM customer_collections
    WHERE balance_after = 0 AND COALESCE(paid_at, CAST(created_at AS DATE)) IS NOT NULL
    GROUP BY loan_id
)
SELECT l.loan_id, l.start_date, p.payoff_date, CAST(p.payoff_date - l.start_date AS INTEGER) AS days
FROM loans l JOIN payoff p ON l.loan_id = p.loan_id
