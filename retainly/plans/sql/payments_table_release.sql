SELECT partner_id, count(*) AS payments, count(DISTINCT loan_id) AS loans, sum(amount_paid)::DECIMAL(38,2) AS amount_paid
FROM customer_collections GROUP BY partner_id
