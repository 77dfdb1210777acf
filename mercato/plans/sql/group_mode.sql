SELECT geolocation_zip_code_prefix, state AS geolocation_state FROM (
  SELECT geolocation_zip_code_prefix, geolocation_state AS state,
         row_number() OVER (PARTITION BY geolocation_zip_code_prefix
                            ORDER BY count(*) DESC, min(seq)) AS rn
  FROM geolocation WHERE geolocation_state IS NOT NULL GROUP BY 1, 2)
WHERE rn = 1
