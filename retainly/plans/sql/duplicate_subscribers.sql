WITH versions AS (
    SELECT customerID, gender, SeniorCitizen, Partner, Dependents, tenure, InternetService, Contract, PaperlessBilling, PaymentMethod, MonthlyCharges, TotalCharges, Churn, COUNT(*) AS copies FROM subscribers GROUP BY ALL
)
SELECT customerID, CAST(SUM(copies) AS BIGINT) AS records, COUNT(*) AS versions
FROM versions GROUP BY customerID
HAVING SUM(copies) >= 2
