SELECT seller_id AS id, seller_zip_code_prefix AS zip, seller_city AS city, seller_state AS state
FROM s_sellers
