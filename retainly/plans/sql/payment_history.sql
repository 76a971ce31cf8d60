-- Without a given loan, the account with the most payment rows.
WITH busiest AS (
    SELECT loan_id FROM customer_collections GROUP BY loan_id ORDER BY COUNT(*) DESC, loan_id ASC LIMIT 1
)
SELECT partner_id, loan_id, amount_paid, self_payment, auto_debit, balance_before, balance_after, paid_at, created_at FROM customer_collections
WHERE loan_id = (SELECT loan_id FROM busiest)
ORDER BY paid_at ASC NULLS LAST
