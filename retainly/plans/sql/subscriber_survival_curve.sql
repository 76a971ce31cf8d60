WITH clean AS (
    SELECT Contract, tenure, Churn FROM subscribers
    WHERE regexp_full_match(TotalCharges, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') AND tenure IS NOT NULL AND Churn IN ('Yes', 'No')
), risks AS (
    SELECT t.Contract, t.tenure, count(*) AS at_risk, count(*) FILTER (c.tenure = t.tenure AND c.Churn = 'Yes') AS churned
    FROM (SELECT DISTINCT Contract, tenure FROM clean) t JOIN clean c ON c.Contract IS NOT DISTINCT FROM t.Contract AND c.tenure >= t.tenure GROUP BY ALL
)
SELECT Contract, tenure, at_risk, churned, product(1 - churned / at_risk) OVER (PARTITION BY Contract ORDER BY tenure) AS survival
FROM risks
