SELECT customerID,
       CASE Contract WHEN 'Month-to-month' THEN 'Monthly' WHEN 'One year' THEN 'Term' WHEN 'Two year' THEN 'Term'
                     ELSE Contract END AS Contract,
       CASE PaymentMethod
           WHEN 'Bank transfer (automatic)' THEN 'Automatic' WHEN 'Credit card (automatic)' THEN 'Automatic'
           WHEN 'Mailed check' THEN 'Manual' WHEN 'Electronic check' THEN 'Manual'
           ELSE PaymentMethod END AS PaymentMethod
FROM subscribers
