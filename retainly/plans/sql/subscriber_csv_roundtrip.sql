SELECT customerID, gender, SeniorCitizen, Partner, Dependents, tenure, InternetService, Contract, PaperlessBilling, PaymentMethod, MonthlyCharges, TotalCharges, Churn FROM subscribers
