SELECT loan_id, MAX(deleted_at) AS deleted_at, MAX(deleted_at) IS NULL AS loan_active
FROM customer_instalments GROUP BY loan_id
