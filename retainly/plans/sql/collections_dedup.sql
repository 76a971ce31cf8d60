SELECT DISTINCT * FROM customer_collections
