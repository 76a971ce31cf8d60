SELECT * FROM customer_collections WHERE balance_after > 0
