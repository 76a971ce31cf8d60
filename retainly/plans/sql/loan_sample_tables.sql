SELECT 'sample_instalments' AS table_name, LEAST(COUNT(*), 1000) AS row_count FROM customer_instalments
UNION ALL
SELECT 'sample_collections', LEAST(COUNT(*), 1000) FROM customer_collections
