WITH labels(spelling) AS (
    VALUES ('Yes'), ('No'), ('Female'), ('Male'), ('DSL'), ('Fiber optic'), ('Month-to-month'), ('One year'), ('Two year'),
        ('Bank transfer (automatic)'), ('Credit card (automatic)'), ('Mailed check'), ('Electronic check')
), known AS (SELECT map(list(lower(spelling)), list(spelling)) AS label FROM labels),
clean AS (
    SELECT customerID, label[lower(trim(gender))] AS gender,
        label[CASE trim(SeniorCitizen) WHEN '1' THEN 'yes' WHEN '0' THEN 'no' ELSE lower(trim(SeniorCitizen)) END] AS SeniorCitizen,
        label[lower(trim(Partner))] AS Partner, label[lower(trim(Dependents))] AS Dependents, tenure,
        label[lower(trim(InternetService))] AS InternetService, label[lower(trim(Contract))] AS Contract,
        label[lower(trim(PaperlessBilling))] AS PaperlessBilling, label[lower(trim(PaymentMethod))] AS PaymentMethod,
        CASE WHEN NOT isnan(MonthlyCharges) THEN MonthlyCharges END AS MonthlyCharges, trim(TotalCharges)::DOUBLE AS TotalCharges,
        label[lower(trim(Churn))] AS Churn
    FROM subscribers, known WHERE regexp_full_match(TotalCharges, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*')
)
SELECT * FROM clean
QUALIFY row_number() OVER (PARTITION BY customerID ORDER BY tenure DESC NULLS LAST, gender DESC NULLS LAST, SeniorCitizen DESC NULLS LAST,
    Partner DESC NULLS LAST, Dependents DESC NULLS LAST, InternetService DESC NULLS LAST, Contract DESC NULLS LAST, PaperlessBilling DESC NULLS LAST,
    PaymentMethod DESC NULLS LAST, MonthlyCharges DESC NULLS LAST, TotalCharges DESC NULLS LAST, Churn DESC NULLS LAST) = 1
