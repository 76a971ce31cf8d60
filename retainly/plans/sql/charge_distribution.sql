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
sample AS (SELECT Churn, MonthlyCharges AS x FROM clean WHERE MonthlyCharges IS NOT NULL AND Churn IS NOT NULL),
pooled AS (SELECT MIN(x) AS lo, MAX(x) AS hi FROM sample),
edges AS (
    SELECT CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo0,
           CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS hi0
    FROM pooled
),
binned AS (
    SELECT Churn, LEAST(CAST(FLOOR((x - lo0) / ((hi0 - lo0) / 30)) AS INTEGER) + 1, 30) AS bin
    FROM sample, edges
),
grid AS (SELECT DISTINCT s.Churn, b.bin FROM sample s, (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 31)) b)
SELECT g.Churn, g.bin,
       lo0 + (g.bin - 1) * ((hi0 - lo0) / 30) AS lo,
       lo0 + g.bin * ((hi0 - lo0) / 30) AS hi,
       (SELECT COUNT(*) FROM binned c WHERE c.Churn = g.Churn AND c.bin = g.bin) AS n
FROM grid g, edges
