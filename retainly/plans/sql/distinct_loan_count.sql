SELECT COUNT(DISTINCT loan_id) AS total_loans FROM customer_instalments
