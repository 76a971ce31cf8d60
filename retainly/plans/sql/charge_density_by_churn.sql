WITH clean AS (
    SELECT
        customerID, gender,
        CAST(CASE SeniorCitizen WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS INTEGER) AS SeniorCitizen,
        Partner, Dependents, tenure, InternetService, Contract, PaperlessBilling, PaymentMethod,
        CASE WHEN isnan(MonthlyCharges) THEN NULL ELSE MonthlyCharges END AS MonthlyCharges,
        CAST(regexp_replace(TotalCharges, '^\s+|\s+$', '', 'g') AS DOUBLE) AS TotalCharges,
        Churn,
        CAST(CASE Churn WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS INTEGER) AS ChurnNumeric,
        CASE
            WHEN tenure > 0 AND tenure <= 12 THEN '0-12'
            WHEN tenure > 12 AND tenure <= 24 THEN '13-24'
            WHEN tenure > 24 AND tenure <= 48 THEN '25-48'
            WHEN tenure > 48 AND tenure <= 72 THEN '49-72'
        END AS TenureGroup
    FROM subscribers
    WHERE regexp_matches(TotalCharges, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$')
),
sample AS (SELECT Churn, MonthlyCharges AS v FROM clean WHERE MonthlyCharges IS NOT NULL AND Churn IS NOT NULL),
pooled AS (SELECT MIN(v) AS lo0, MAX(v) AS hi0 FROM sample),
classes AS (
    SELECT Churn, COUNT(*) AS n, STDDEV_SAMP(v) * POW(COUNT(*), -0.2) AS h
    FROM sample GROUP BY Churn HAVING COUNT(*) >= 2 AND STDDEV_SAMP(v) > 0
),
grid AS (SELECT CAST(range AS INTEGER) AS grid_index FROM range(0, 200))
SELECT c.Churn, g.grid_index,
       p.lo0 + g.grid_index * (p.hi0 - p.lo0) / 199 AS x,
       SUM(EXP(-0.5 * POW((p.lo0 + g.grid_index * (p.hi0 - p.lo0) / 199 - s.v) / c.h, 2))) / (c.n * c.h * SQRT(2 * PI())) AS density,
       SUM(EXP(-0.5 * POW((p.lo0 + g.grid_index * (p.hi0 - p.lo0) / 199 - s.v) / c.h, 2))) / (c.n * c.h * SQRT(2 * PI()))
           * c.n * (p.hi0 - p.lo0) / 30 AS scaled
FROM classes c JOIN sample s ON s.Churn = c.Churn, grid g, pooled p
GROUP BY c.Churn, g.grid_index, c.n, c.h, p.lo0, p.hi0
