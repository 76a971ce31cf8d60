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
SELECT CASE
            WHEN MonthlyCharges < 20 THEN '<20'
            WHEN MonthlyCharges < 40 THEN '20–39'
            WHEN MonthlyCharges < 60 THEN '40–59'
            WHEN MonthlyCharges < 80 THEN '60–79'
            WHEN MonthlyCharges < 100 THEN '80–99'
            ELSE '100+'
        END AS MonthlyChargeGroup, CAST(CASE
            WHEN MonthlyCharges < 20 THEN 1
            WHEN MonthlyCharges < 40 THEN 2
            WHEN MonthlyCharges < 60 THEN 3
            WHEN MonthlyCharges < 80 THEN 4
            WHEN MonthlyCharges < 100 THEN 5
            ELSE 6
        END AS INTEGER) AS band_order, COUNT(*) AS customers,
    COUNT(*) FILTER (WHERE ChurnNumeric = 1) AS churned,
    CASE WHEN COUNT(ChurnNumeric) > 0
         THEN CAST(COUNT(*) FILTER (WHERE ChurnNumeric = 1) AS DOUBLE) / COUNT(ChurnNumeric) END AS churn_rate
FROM clean GROUP BY 1, 2
ORDER BY band_order
