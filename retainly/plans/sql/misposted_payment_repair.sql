WITH pairs AS (SELECT DISTINCT partner_id, loan_id FROM customer_instalments WHERE loan_id IS NOT NULL),
numbered AS (SELECT *, row_number() OVER () AS n FROM customer_collections),
exact AS (SELECT n, p.partner_id AS lender, p.loan_id AS loan FROM numbered c JOIN pairs p ON p.loan_id = c.loan_id),
loose AS (
    SELECT n, p.partner_id AS lender, p.loan_id AS loan FROM numbered c
    JOIN pairs p ON lower(regexp_replace(p.loan_id, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(c.loan_id, '^\s+|\s+$', '', 'g'))
    WHERE n NOT IN (SELECT n FROM exact)
), found AS (
    SELECT n, count(*) AS candidates, min(lender) AS lender, min(loan) AS loan FROM (FROM exact UNION ALL FROM loose) GROUP BY n
), matched AS (
    SELECT c.*, f.lender, f.loan, CASE
        WHEN EXISTS (SELECT 1 FROM pairs p WHERE p.partner_id = c.partner_id AND p.loan_id = c.loan_id) THEN 'as_posted'
        WHEN candidates = 1 THEN 'repaired' WHEN candidates > 1 THEN 'ambiguous' ELSE 'unmatched' END AS match
    FROM numbered c LEFT JOIN found f ON f.n = c.n
)
SELECT CASE match WHEN 'repaired' THEN lender ELSE partner_id END AS partner_id,
    CASE match WHEN 'repaired' THEN loan ELSE loan_id END AS loan_id,
    amount_paid, self_payment, auto_debit, balance_before, balance_after, paid_at, created_at,
    partner_id AS posted_partner_id, loan_id AS posted_loan_id, match
FROM matched
