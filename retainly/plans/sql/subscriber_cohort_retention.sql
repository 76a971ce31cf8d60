WITH states AS (
    SELECT customerID, snapshot_date, NOT bool_or(coalesce(Churn = 'Yes', false)) AS subscribed FROM subscriber_snapshots GROUP BY ALL
), accounts AS (
    SELECT customerID, min(snapshot_date) AS cohort FROM states GROUP BY customerID
), grid AS (
    SELECT customerID, cohort, day FROM accounts JOIN (SELECT DISTINCT snapshot_date AS day FROM states) ON day >= cohort
), held AS (
    SELECT g.cohort, g.day, s.subscribed FROM grid g ASOF JOIN states s ON g.customerID = s.customerID AND g.day >= s.snapshot_date
)
SELECT cohort, day AS snapshot_date, datediff('month', cohort, day)::INTEGER AS months_since, count(*) AS subscribers,
    count(*) FILTER (subscribed) AS retained, count(*) FILTER (subscribed) / count(*) AS retention_rate
FROM held GROUP BY cohort, day
