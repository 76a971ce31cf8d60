SELECT partner_id, loan_id, amount_paid, self_payment, auto_debit, balance_before, balance_after, paid_at, created_at, COUNT(*) AS copies FROM customer_collections GROUP BY ALL HAVING COUNT(*) >= 2
