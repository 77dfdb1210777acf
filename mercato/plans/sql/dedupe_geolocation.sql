SELECT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city,
       geolocation_state, seq
FROM geolocation
QUALIFY row_number() OVER (PARTITION BY geolocation_zip_code_prefix, geolocation_city,
                                        geolocation_state ORDER BY seq) = 1
