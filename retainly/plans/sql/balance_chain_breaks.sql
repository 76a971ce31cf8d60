SELECT partner_id, loan_id, amount_paid, self_payment, auto_debit, balance_before, balance_after, paid_at, created_at,
       CAST(balance_before - amount_paid - balance_after AS DECIMAL(16,2)) AS gap
FROM customer_collections
WHERE balance_before IS NOT NULL AND balance_after IS NOT NULL AND balance_before - amount_paid <> balance_after
