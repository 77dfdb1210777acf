SELECT raw_city, lower(trim(strip_accents(raw_city), ' ' || chr(9) || chr(10) || chr(13))) AS folded_city
FROM (SELECT customer_city AS raw_city FROM customers UNION SELECT seller_city FROM sellers)
WHERE raw_city IS NOT NULL
