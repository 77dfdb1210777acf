SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
       coalesce((customer_zip_code_prefix, customer_state) IN
                (SELECT (geolocation_zip_code_prefix, geolocation_state) FROM clean_geolocation), false)
         AS accepted
FROM customers
