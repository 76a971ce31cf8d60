WITH counted AS (
    SELECT * REPLACE (CASE WHEN isnan(MonthlyCharges) THEN NULL ELSE MonthlyCharges END AS MonthlyCharges,
            CASE lower(trim(Contract)) WHEN 'month-to-month' THEN 'Month-to-month' WHEN 'one year' THEN 'One year' WHEN 'two year' THEN 'Two year' END AS Contract),
        CASE WHEN tenure BETWEEN 1 AND 12 THEN '0-12' WHEN tenure BETWEEN 13 AND 24 THEN '13-24' WHEN tenure BETWEEN 25 AND 48 THEN '25-48' WHEN tenure BETWEEN 49 AND 72 THEN '49-72' END AS TenureGroup
    FROM (FROM subscriber_snapshots QUALIFY row_number() OVER (PARTITION BY customerID, snapshot_date ORDER BY tenure DESC NULLS LAST, InternetService DESC NULLS LAST,
        Contract DESC NULLS LAST, PaymentMethod DESC NULLS LAST, CASE WHEN NOT isnan(MonthlyCharges) THEN MonthlyCharges END DESC NULLS LAST, Churn DESC NULLS LAST) = 1)
), rates AS (
    SELECT Contract, TenureGroup, avg(CASE WHEN Churn = 'Yes' THEN 1 WHEN Churn IS NOT NULL THEN 0 END) AS loss_rate FROM counted GROUP BY ALL
), latest AS (
    FROM counted QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY customerID)
)
SELECT customerID, l.Contract, l.TenureGroup, MonthlyCharges, loss_rate, MonthlyCharges * list_sum([(1 - loss_rate) ** k for k in range(12)]) AS expected_revenue
FROM latest l LEFT JOIN rates r ON r.Contract IS NOT DISTINCT FROM l.Contract AND r.TenureGroup IS NOT DISTINCT FROM l.TenureGroup
WHERE Churn IS DISTINCT FROM 'Yes'
