SELECT 'customerID' AS column_name, 'string' AS data_type, COUNT(*) FILTER (WHERE customerID IS NOT NULL) AS non_null, COUNT(*) AS rows FROM subscribers
UNION ALL
SELECT 'gender' AS column_name, 'string' AS data_type, COUNT(*) FILTER (WHERE gender IS NOT NULL) AS non_null, COUNT(*) AS rows FROM subscribers
UNION ALL
SELECT 'SeniorCitizen' AS column_name, 'string' AS data_type, COUNT(*) FILTER (WHERE SeniorCitizen IS NOT NULL) AS non_null, COUNT(*) AS rows FROM subscribers
UNION ALL
SELECT 'Partner' AS column_name, 'string' AS data_type, COUNT(*) FILTER (WHERE Partner IS NOT NULL) AS non_null, COUNT(*) AS rows FROM subscribers
UNION ALL
SELECT 'Dependents' AS column_name, 'string' AS data_type, COUNT(*) FILTER (WHERE Dependents IS NOT NULL) AS non_null, COUNT(*) AS rows FROM subscribers
UNION ALL
SELECT 'tenure' AS column_name, 'int' AS data_type, COUNT(*) FILTER (WHERE tenure IS NOT NULL) AS non_null, COUNT(*) AS rows FROM subscribers
UNION ALL
SELECT 'InternetService' AS column_name, 'string' AS data_type, COUNT(*) FILTER (WHERE InternetService IS NOT NULL) AS non_null, COUNT(*) AS rows FROM subscribers
UNION ALL
SELECT 'Contract' AS column_name, 'string' AS data_type, COUNT(*) FILTER (WHERE Contract IS NOT NULL) AS non_null, COUNT(*) AS rows FROM subscribers
UNION ALL
SELECT 'PaperlessBilling' AS column_name, 'string' AS data_type, COUNT(*) FILTER (WHERE PaperlessBilling IS NOT NULL) AS non_null, COUNT(*) AS rows FROM subscribers
UNION ALL
SELECT 'PaymentMethod' AS column_name, 'string' AS data_type, COUNT(*) FILTER (WHERE PaymentMethod IS NOT NULL) AS non_null, COUNT(*) AS rows FROM subscribers
UNION ALL
SELECT 'MonthlyCharges' AS column_name, 'double' AS data_type, COUNT(*) FILTER (WHERE MonthlyCharges IS NOT NULL AND NOT isnan(MonthlyCharges)) AS non_null, COUNT(*) AS rows FROM subscribers
UNION ALL
SELECT 'TotalCharges' AS column_name, 'string' AS data_type, COUNT(*) FILTER (WHERE TotalCharges IS NOT NULL) AS non_null, COUNT(*) AS rows FROM subscribers
UNION ALL
SELECT 'Churn' AS column_name, 'string' AS data_type, COUNT(*) FILTER (WHERE Churn IS NOT NULL) AS non_null, COUNT(*) AS rows FROM subscribers
