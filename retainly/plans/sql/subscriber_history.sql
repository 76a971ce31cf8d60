WITH rows AS (
    SELECT * REPLACE (CASE WHEN isnan(MonthlyCharges) THEN NULL ELSE MonthlyCharges END AS MonthlyCharges) FROM subscriber_snapshots
), counted AS (
    SELECT * FROM rows QUALIFY row_number() OVER (PARTITION BY customerID, snapshot_date ORDER BY tenure DESC NULLS LAST,
        InternetService DESC NULLS LAST, Contract DESC NULLS LAST, PaymentMethod DESC NULLS LAST, MonthlyCharges DESC NULLS LAST, Churn DESC NULLS LAST) = 1
), compared AS (
    SELECT *, [lower(trim(InternetService)), lower(trim(Contract)), lower(trim(PaymentMethod)), MonthlyCharges::VARCHAR, lower(trim(Churn))] AS state FROM counted
), marked AS (
    SELECT *, CASE WHEN state IS DISTINCT FROM lag(state) OVER (PARTITION BY customerID ORDER BY snapshot_date) THEN 1 ELSE 0 END AS starts FROM compared
), numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY customerID ORDER BY snapshot_date) AS version FROM marked
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY customerID, version) AS snapshots FROM numbered
)
SELECT customerID, snapshot_date AS valid_from, lead(snapshot_date) OVER (PARTITION BY customerID ORDER BY snapshot_date) AS valid_to,
    InternetService, Contract, PaymentMethod, MonthlyCharges, Churn, snapshots
FROM sized WHERE starts = 1
