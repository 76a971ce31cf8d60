WITH RECURSIVE starts AS (
    SELECT loan_id, date_trunc('month', least(min(created_at), min(entered_at)))::DATE AS vintage
    FROM customer_instalments WHERE loan_id IS NOT NULL GROUP BY loan_id
), vintages AS (
    SELECT DISTINCT vintage, datediff('month', vintage, current_date) - 1 AS last FROM starts WHERE vintage < date_trunc('month', current_date)
), paid AS (
    SELECT vintage, greatest(datediff('month', vintage, coalesce(paid_at, created_at::DATE)), 0) AS age, amount_paid
    FROM customer_collections JOIN starts USING (loan_id) WHERE coalesce(paid_at, created_at::DATE) < date_trunc('month', current_date)
), totals AS (
    SELECT v.vintage, last, a.age, coalesce((SELECT sum(amount_paid) FROM paid p WHERE p.vintage = v.vintage AND p.age <= a.age), 0) AS total
    FROM vintages v, (SELECT unnest(range(0, (SELECT max(last) + 1 FROM vintages))) AS age) a WHERE a.age <= last
), growth AS (
    SELECT a.age, CASE WHEN sum(a.total) = 0 THEN 1 ELSE sum(b.total)::DOUBLE / sum(a.total)::DOUBLE END AS growth
    FROM totals a JOIN totals b ON b.vintage = a.vintage AND b.age = a.age + 1 GROUP BY a.age
), forecast AS (
    SELECT vintage, last AS age, total AS collected, total::DOUBLE AS expected FROM totals WHERE age = last
    UNION ALL
    SELECT vintage, f.age + 1, collected, expected * growth FROM forecast f JOIN growth g ON g.age = f.age
)
SELECT vintage, (vintage + to_months(age::INTEGER))::DATE AS month, age::INTEGER AS age, collected::DECIMAL(38,2) AS collected, expected AS expected_collected
FROM forecast f WHERE age > (SELECT last FROM vintages v WHERE v.vintage = f.vintage)
