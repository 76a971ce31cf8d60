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
SELECT 'MonthlyCharges' AS feature,
       CASE WHEN COUNT(CASE WHEN MonthlyCharges IS NOT NULL AND NOT isnan(CAST(MonthlyCharges AS DOUBLE)) AND ChurnNumeric IS NOT NULL THEN CAST(MonthlyCharges AS DOUBLE) END) >= 2 AND STDDEV_SAMP(CASE WHEN MonthlyCharges IS NOT NULL AND NOT isnan(CAST(MonthlyCharges AS DOUBLE)) AND ChurnNumeric IS NOT NULL THEN CAST(MonthlyCharges AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN MonthlyCharges IS NOT NULL AND NOT isnan(CAST(MonthlyCharges AS DOUBLE)) AND ChurnNumeric IS NOT NULL THEN CAST(ChurnNumeric AS DOUBLE) END) > 0
            THEN COVAR_SAMP(CASE WHEN MonthlyCharges IS NOT NULL AND NOT isnan(CAST(MonthlyCharges AS DOUBLE)) AND ChurnNumeric IS NOT NULL THEN CAST(MonthlyCharges AS DOUBLE) END, CASE WHEN MonthlyCharges IS NOT NULL AND NOT isnan(CAST(MonthlyCharges AS DOUBLE)) AND ChurnNumeric IS NOT NULL THEN CAST(ChurnNumeric AS DOUBLE) END) / (STDDEV_SAMP(CASE WHEN MonthlyCharges IS NOT NULL AND NOT isnan(CAST(MonthlyCharges AS DOUBLE)) AND ChurnNumeric IS NOT NULL THEN CAST(MonthlyCharges AS DOUBLE) END) * STDDEV_SAMP(CASE WHEN MonthlyCharges IS NOT NULL AND NOT isnan(CAST(MonthlyCharges AS DOUBLE)) AND ChurnNumeric IS NOT NULL THEN CAST(ChurnNumeric AS DOUBLE) END)) END AS corr,
       COUNT(CASE WHEN MonthlyCharges IS NOT NULL AND NOT isnan(CAST(MonthlyCharges AS DOUBLE)) AND ChurnNumeric IS NOT NULL THEN CAST(MonthlyCharges AS DOUBLE) END) AS n
FROM clean
UNION ALL
SELECT 'tenure' AS feature,
       CASE WHEN COUNT(CASE WHEN tenure IS NOT NULL AND NOT isnan(CAST(tenure AS DOUBLE)) AND ChurnNumeric IS NOT NULL THEN CAST(tenure AS DOUBLE) END) >= 2 AND STDDEV_SAMP(CASE WHEN tenure IS NOT NULL AND NOT isnan(CAST(tenure AS DOUBLE)) AND ChurnNumeric IS NOT NULL THEN CAST(tenure AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN tenure IS NOT NULL AND NOT isnan(CAST(tenure AS DOUBLE)) AND ChurnNumeric IS NOT NULL THEN CAST(ChurnNumeric AS DOUBLE) END) > 0
            THEN COVAR_SAMP(CASE WHEN tenure IS NOT NULL AND NOT isnan(CAST(tenure AS DOUBLE)) AND ChurnNumeric IS NOT NULL THEN CAST(tenure AS DOUBLE) END, CASE WHEN tenure IS NOT NULL AND NOT isnan(CAST(tenure AS DOUBLE)) AND ChurnNumeric IS NOT NULL THEN CAST(ChurnNumeric AS DOUBLE) END) / (STDDEV_SAMP(CASE WHEN tenure IS NOT NULL AND NOT isnan(CAST(tenure AS DOUBLE)) AND ChurnNumeric IS NOT NULL THEN CAST(tenure AS DOUBLE) END) * STDDEV_SAMP(CASE WHEN tenure IS NOT NULL AND NOT isnan(CAST(tenure AS DOUBLE)) AND ChurnNumeric IS NOT NULL THEN CAST(ChurnNumeric AS DOUBLE) END)) END AS corr,
       COUNT(CASE WHEN tenure IS NOT NULL AND NOT isnan(CAST(tenure AS DOUBLE)) AND ChurnNumeric IS NOT NULL THEN CAST(tenure AS DOUBLE) END) AS n
FROM clean
UNION ALL
SELECT 'TotalCharges' AS feature,
       CASE WHEN COUNT(CASE WHEN TotalCharges IS NOT NULL AND NOT isnan(CAST(TotalCharges AS DOUBLE)) AND ChurnNumeric IS NOT NULL THEN CAST(TotalCharges AS DOUBLE) END) >= 2 AND STDDEV_SAMP(CASE WHEN TotalCharges IS NOT NULL AND NOT isnan(CAST(TotalCharges AS DOUBLE)) AND ChurnNumeric IS NOT NULL THEN CAST(TotalCharges AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN TotalCharges IS NOT NULL AND NOT isnan(CAST(TotalCharges AS DOUBLE)) AND ChurnNumeric IS NOT NULL THEN CAST(ChurnNumeric AS DOUBLE) END) > 0
            THEN COVAR_SAMP(CASE WHEN TotalCharges IS NOT NULL AND NOT isnan(CAST(TotalCharges AS DOUBLE)) AND ChurnNumeric IS NOT NULL THEN CAST(TotalCharges AS DOUBLE) END, CASE WHEN TotalCharges IS NOT NULL AND NOT isnan(CAST(TotalCharges AS DOUBLE)) AND ChurnNumeric IS NOT NULL THEN CAST(ChurnNumeric AS DOUBLE) END) / (STDDEV_SAMP(CASE WHEN TotalCharges IS NOT NULL AND NOT isnan(CAST(TotalCharges AS DOUBLE)) AND ChurnNumeric IS NOT NULL THEN CAST(TotalCharges AS DOUBLE) END) * STDDEV_SAMP(CASE WHEN TotalCharges IS NOT NULL AND NOT isnan(CAST(TotalCharges AS DOUBLE)) AND ChurnNumeric IS NOT NULL THEN CAST(ChurnNumeric AS DOUBLE) END)) END AS corr,
       COUNT(CASE WHEN TotalCharges IS NOT NULL AND NOT isnan(CAST(TotalCharges AS DOUBLE)) AND ChurnNumeric IS NOT NULL THEN CAST(TotalCharges AS DOUBLE) END) AS n
FROM clean
