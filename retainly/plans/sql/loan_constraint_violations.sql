SELECT 'customer_instalments' AS table_name, 'partner_id_null' AS rule, COUNT(*) FILTER (WHERE partner_id IS NULL) AS violations FROM customer_instalments
UNION ALL
SELECT 'customer_instalments' AS table_name, 'partner_id_not_uuid' AS rule, COUNT(*) FILTER (WHERE partner_id IS NOT NULL AND NOT regexp_matches(partner_id, '^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$')) AS violations FROM customer_instalments
UNION ALL
SELECT 'customer_instalments' AS table_name, 'amount_to_pay_null' AS rule, COUNT(*) FILTER (WHERE amount_to_pay IS NULL) AS violations FROM customer_instalments
UNION ALL
SELECT 'customer_instalments' AS table_name, 'created_at_null' AS rule, COUNT(*) FILTER (WHERE created_at IS NULL) AS violations FROM customer_instalments
UNION ALL
SELECT 'customer_instalments' AS table_name, 'loan_id_too_long' AS rule, COUNT(*) FILTER (WHERE length(loan_id) > 100) AS violations FROM customer_instalments
UNION ALL
SELECT 'customer_collections' AS table_name, 'partner_id_null' AS rule, COUNT(*) FILTER (WHERE partner_id IS NULL) AS violations FROM customer_collections
UNION ALL
SELECT 'customer_collections' AS table_name, 'partner_id_not_uuid' AS rule, COUNT(*) FILTER (WHERE partner_id IS NOT NULL AND NOT regexp_matches(partner_id, '^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$')) AS violations FROM customer_collections
UNION ALL
SELECT 'customer_collections' AS table_name, 'loan_id_null' AS rule, COUNT(*) FILTER (WHERE loan_id IS NULL) AS violations FROM customer_collections
UNION ALL
SELECT 'customer_collections' AS table_name, 'loan_id_too_long' AS rule, COUNT(*) FILTER (WHERE length(loan_id) > 100) AS violations FROM customer_collections
UNION ALL
SELECT 'customer_collections' AS table_name, 'amount_paid_null' AS rule, COUNT(*) FILTER (WHERE amount_paid IS NULL) AS violations FROM customer_collections
