WITH counted AS (
    SELECT * REPLACE (CASE WHEN isnan(MonthlyCharges) THEN NULL ELSE MonthlyCharges END AS MonthlyCharges,
            CASE lower(trim(Contract)) WHEN 'month-to-month' THEN 'Month-to-month' WHEN 'one year' THEN 'One year' WHEN 'two year' THEN 'Two year' END AS Contract),
        CASE WHEN tenure BETWEEN 1 AND 12 THEN '0-12' WHEN tenure BETWEEN 13 AND 24 THEN '13-24' WHEN tenure BETWEEN 25 AND 48 THEN '25-48' WHEN tenure BETWEEN 49 AND 72 THEN '49-72' END AS TenureGroup
    FROM (FROM subscriber_snapshots QUALIFY row_number() OVER (PARTITION BY customerID, snapshot_date ORDER BY tenure DESC NULLS LAST, InternetService DESC NULLS LAST,
        Contract DESC NULLS LAST, PaymentMethod DESC NULLS LAST, CASE WHEN NOT isnan(MonthlyCharges) THEN MonthlyCharges END DESC NULLS LAST, Churn DESC NULLS LAST) = 1)
), dates AS (
    SELECT snapshot_date AS day, lag(snapshot_date) OVER w AS previous, lead(snapshot_date) OVER w AS next, lead(snapshot_date, 2) OVER w AS second
    FROM (SELECT DISTINCT snapshot_date FROM subscriber_snapshots) WINDOW w AS (ORDER BY snapshot_date)
), observed AS (
    SELECT now.Contract, now.TenureGroup, now.MonthlyCharges > old.MonthlyCharges AS rose, EXISTS (
        SELECT 1 FROM counted l WHERE l.customerID = now.customerID AND l.Churn = 'Yes' AND l.snapshot_date IN (d.day, d.next, d.second)) AS lost
    FROM counted now JOIN dates d ON d.day = now.snapshot_date JOIN counted old ON old.customerID = now.customerID AND old.snapshot_date = d.previous
    WHERE d.second IS NOT NULL AND now.MonthlyCharges >= old.MonthlyCharges AND old.Churn IS DISTINCT FROM 'Yes'
)
SELECT Contract, TenureGroup, count(*) FILTER (rose) AS raised, count(*) FILTER (rose AND lost) AS raised_lost, count(*) FILTER (NOT rose) AS steady,
    count(*) FILTER (NOT rose AND lost) AS steady_lost, raised * steady_lost / nullif(steady, 0) AS expected_lost
FROM observed GROUP BY Contract, TenureGroup
