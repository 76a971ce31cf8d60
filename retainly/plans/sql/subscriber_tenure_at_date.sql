WITH latest AS (
    SELECT * FROM subscriber_snapshots WHERE snapshot_date <= current_date
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY customerID)
), accounts AS (
    SELECT customerID, snapshot_date AS last_snapshot,
        (max(tenure) + datediff('month', snapshot_date, current_date) - CASE WHEN day(current_date) < day(snapshot_date) THEN 1 ELSE 0 END)::INTEGER AS tenure_at_date
    FROM latest GROUP BY customerID, snapshot_date HAVING NOT bool_or(coalesce(Churn = 'Yes', false))
)
SELECT *, CASE WHEN tenure_at_date BETWEEN 1 AND 12 THEN '0-12' WHEN tenure_at_date BETWEEN 13 AND 24 THEN '13-24'
    WHEN tenure_at_date BETWEEN 25 AND 48 THEN '25-48' WHEN tenure_at_date BETWEEN 49 AND 72 THEN '49-72' END AS TenureGroup
FROM accounts
