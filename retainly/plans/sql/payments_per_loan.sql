SELECT loan_id, COUNT(*) AS payment_count FROM customer_collections GROUP BY loan_id ORDER BY payment_count DESC
