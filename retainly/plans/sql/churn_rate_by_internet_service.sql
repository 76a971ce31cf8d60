WITH clean AS (
    SELECT InternetService,
           CAST(CASE Churn WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS INTEGER) AS ChurnNumeric
    FROM subscribers
    WHERE regexp_matches(TotalCharges, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$')
)
SELECT InternetService,
       COUNT(*) AS customers,
       COUNT(*) FILTER (WHERE ChurnNumeric = 1) AS churned,
       CASE WHEN COUNT(ChurnNumeric) > 0
            THEN CAST(COUNT(*) FILTER (WHERE ChurnNumeric = 1) AS DOUBLE) / COUNT(ChurnNumeric) END AS churn_rate
FROM clean GROUP BY InternetService
