WITH lost AS (
  SELECT DISTINCT 'customer' AS party, customer_id AS party_id, r.customer_zip_code_prefix AS old_prefix,
         r.customer_city AS city, r.customer_state AS state
  FROM s_customers s JOIN customers r USING (customer_id) WHERE s.customer_zip_code_prefix IS NULL
  UNION ALL
  SELECT DISTINCT 'seller', seller_id, r.seller_zip_code_prefix, r.seller_city, r.seller_state
  FROM s_sellers s JOIN sellers r USING (seller_id) WHERE s.seller_zip_code_prefix IS NULL)
SELECT party, party_id, old_prefix,
       (SELECT min_by(g.geolocation_zip_code_prefix,
                      abs(g.geolocation_zip_code_prefix - l.old_prefix) + g.geolocation_zip_code_prefix / 1e6)
        FROM s_geolocation g
        WHERE g.geolocation_city = lower(trim(strip_accents(split_part(l.city, '/', 1)), ' ' || chr(9)))
          AND lower(trim(g.geolocation_state)) = lower(trim(l.state))) AS new_prefix
FROM lost l
