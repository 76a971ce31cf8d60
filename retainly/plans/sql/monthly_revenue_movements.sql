WITH states AS (
    SELECT customerID, snapshot_date, NOT bool_or(coalesce(Churn = 'Yes', false)) AS subscribed,
        coalesce(max(CASE WHEN NOT isnan(MonthlyCharges) THEN MonthlyCharges END), 0) AS charge
    FROM subscriber_snapshots GROUP BY ALL
), grid AS (
    SELECT day, customerID FROM (SELECT DISTINCT snapshot_date AS day FROM states) CROSS JOIN (SELECT DISTINCT customerID FROM states)
), held AS (
    SELECT g.day, g.customerID, coalesce(s.subscribed, false) AS now, CASE WHEN s.subscribed THEN s.charge ELSE 0 END AS charge
    FROM grid g ASOF LEFT JOIN states s ON g.customerID = s.customerID AND g.day >= s.snapshot_date
), moves AS (
    SELECT *, coalesce(lag(now) OVER w, false) AS before, coalesce(lag(charge) OVER w, 0) AS old,
        coalesce(bool_or(now) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS ever
    FROM held WINDOW w AS (PARTITION BY customerID ORDER BY day)
), monthly AS (
    SELECT day, coalesce(sum(charge) FILTER (now AND NOT ever), 0) AS added, coalesce(sum(charge) FILTER (now AND NOT before AND ever), 0) AS returned,
        coalesce(sum(charge - old) FILTER (now AND before AND charge > old), 0) AS raised, coalesce(sum(old - charge) FILTER (now AND before AND charge < old), 0) AS lowered,
        coalesce(sum(old) FILTER (before AND NOT now), 0) AS lost, sum(charge) AS closing,
        count(*) FILTER (now) AS subscribers, count(*) FILTER (before AND NOT now) AS lost_subscribers
    FROM moves GROUP BY day
)
SELECT day AS snapshot_date, coalesce(lag(closing) OVER (ORDER BY day), 0) AS opening, added, returned, raised, lowered, lost, closing, subscribers, lost_subscribers,
    lost_subscribers / nullif(lag(subscribers) OVER (ORDER BY day), 0) AS churn_rate
FROM monthly
