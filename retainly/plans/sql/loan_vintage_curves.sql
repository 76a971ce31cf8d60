WITH loans AS (
    SELECT loan_id,
           CAST(date_trunc('month', CAST(LEAST(MIN(created_at), MIN(entered_at)) AS DATE)) AS DATE) AS vintage,
           SUM(amount_to_pay - discount) AS net
    FROM customer_instalments
    WHERE loan_id IS NOT NULL
    GROUP BY loan_id
    HAVING SUM(amount_to_pay - discount) IS NOT NULL
),
pays AS (
    SELECT l.vintage,
           GREATEST(date_diff('month', l.vintage, CAST(date_trunc('month', COALESCE(c.paid_at, CAST(c.created_at AS DATE))) AS DATE)), 0) AS k,
           c.amount_paid
    FROM customer_collections c JOIN loans l ON l.loan_id = c.loan_id
    WHERE COALESCE(c.paid_at, CAST(c.created_at AS DATE)) IS NOT NULL
),
vintages AS (
    SELECT vintage, COUNT(*) AS loans, SUM(net) AS net_due FROM loans GROUP BY vintage
),
grid AS (
    SELECT v.vintage, v.loans, v.net_due, CAST(UNNEST(range(0, COALESCE((SELECT MAX(k) FROM pays p WHERE p.vintage = v.vintage), 0) + 1)) AS INTEGER) AS k
    FROM vintages v
)
SELECT g.vintage, g.k AS months_since_start, g.loans,
       CAST(g.net_due AS DECIMAL(38,2)) AS net_due,
       CAST(COALESCE((SELECT SUM(amount_paid) FROM pays p WHERE p.vintage = g.vintage AND p.k <= g.k), 0) AS DECIMAL(38,2)) AS collected,
       CASE WHEN g.net_due <> 0 THEN
           CAST(COALESCE((SELECT SUM(amount_paid) FROM pays p WHERE p.vintage = g.vintage AND p.k <= g.k), 0) AS DOUBLE) / CAST(g.net_due AS DOUBLE)
       END AS collected_share
FROM grid g
