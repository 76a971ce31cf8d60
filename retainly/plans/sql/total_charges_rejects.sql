SELECT customerID, gender, SeniorCitizen, Partner, Dependents, tenure, InternetService, Contract, PaperlessBilling, PaymentMethod, MonthlyCharges, TotalCharges, Churn,
       CASE WHEN TotalCharges IS NULL THEN 'missing'
            WHEN regexp_matches(TotalCharges, '^\s*$') THEN 'blank'
            ELSE 'not_numeric' END AS reason
FROM subscribers
WHERE TotalCharges IS NULL
   OR NOT regexp_matches(TotalCharges, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$')
