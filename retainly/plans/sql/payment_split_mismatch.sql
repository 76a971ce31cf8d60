SELECT partner_id, loan_id, amount_paid, self_payment, auto_debit, balance_before, balance_after, paid_at, created_at,
       CAST(amount_paid - (COALESCE(self_payment, 0) + COALESCE(auto_debit, 0)) AS DECIMAL(16,2)) AS gap
FROM customer_collections
WHERE COALESCE(self_payment, 0) + COALESCE(auto_debit, 0) <> amount_paid
