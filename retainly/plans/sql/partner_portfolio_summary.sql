WITH book AS (
    SELECT partner_id,
           COUNT(DISTINCT loan_id) AS loans,
           COUNT(*) AS instalment_rows,
           CAST(SUM(amount_to_pay - discount) AS DECIMAL(38,2)) AS net_due,
           COUNT(DISTINCT CASE WHEN deleted_at IS NOT NULL THEN loan_id END) AS deleted_loans
    FROM customer_instalments GROUP BY partner_id
),
collected AS (
    SELECT c.partner_id, SUM(c.amount_paid) AS collected
    FROM customer_collections c
    WHERE EXISTS (SELECT 1 FROM customer_instalments i WHERE i.partner_id = c.partner_id AND i.loan_id = c.loan_id)
    GROUP BY c.partner_id
)
SELECT b.partner_id, b.loans, b.instalment_rows, b.net_due,
       CAST(COALESCE(c.collected, 0) AS DECIMAL(38,2)) AS collected, b.deleted_loans
FROM book b LEFT JOIN collected c ON c.partner_id = b.partner_id
