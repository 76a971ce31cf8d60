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
)
SELECT Contract, Churn, COUNT(*) AS n
FROM clean
WHERE Contract IS NOT NULL AND Churn IS NOT NULL
GROUP BY Contract, Churn
