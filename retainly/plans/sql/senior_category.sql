SELECT customerID, SeniorCitizen, CASE SeniorCitizen WHEN '1' THEN 'Yes' WHEN 'Yes' THEN 'Yes' WHEN '0' THEN 'No' WHEN 'No' THEN 'No' END AS senior_category
FROM subscribers
