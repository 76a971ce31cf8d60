SELECT 'customer_instalments' AS table_name, COUNT(*) FILTER (WHERE partner_id IS NOT NULL AND regexp_matches(partner_id, '^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$') AND amount_to_pay IS NOT NULL AND created_at IS NOT NULL AND (loan_id IS NULL OR length(loan_id) <= 100)) AS loaded,
       COUNT(*) FILTER (WHERE NOT (partner_id IS NOT NULL AND regexp_matches(partner_id, '^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$') AND amount_to_pay IS NOT NULL AND created_at IS NOT NULL AND (loan_id IS NULL OR length(loan_id) <= 100))) AS quarantined
FROM customer_instalments
UNION ALL
SELECT 'customer_collections', COUNT(*) FILTER (WHERE partner_id IS NOT NULL AND regexp_matches(partner_id, '^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$') AND loan_id IS NOT NULL AND length(loan_id) <= 100 AND amount_paid IS NOT NULL), COUNT(*) FILTER (WHERE NOT (partner_id IS NOT NULL AND regexp_matches(partner_id, '^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$') AND loan_id IS NOT NULL AND length(loan_id) <= 100 AND amount_paid IS NOT NULL))
FROM customer_collections
