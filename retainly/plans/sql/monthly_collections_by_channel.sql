SELECT partner_id, CAST(date_trunc('month', paid_at) AS DATE) AS month, COUNT(*) AS payments,
       CAST(SUM(amount_paid) AS DECIMAL(38,2)) AS amount_paid,
       CAST(SUM(self_payment) AS DECIMAL(38,2)) AS self_payment,
       CAST(SUM(auto_debit) AS DECIMAL(38,2)) AS auto_debit
FROM customer_collections
GROUP BY 1, 2
