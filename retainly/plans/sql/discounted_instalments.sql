SELECT * FROM customer_instalments WHERE discount > 0
