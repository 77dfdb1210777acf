SELECT customer_id, customer_unique_id,
       CASE WHEN customer_zip_code_prefix IN (SELECT geolocation_zip_code_prefix FROM geolocation)
            THEN customer_zip_code_prefix END AS customer_zip_code_prefix,
       customer_city, customer_state
FROM customers
