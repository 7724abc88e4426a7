SELECT 'factory' AS dim, factory_code AS code, factory_name AS name FROM factory_master
UNION ALL SELECT 'product', product_code, product_name FROM product_master
UNION ALL SELECT 'customer', customer_code, customer_name FROM customer_master
