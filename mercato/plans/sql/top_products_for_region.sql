SELECT product_id, region, volume, commandes, chiffre_aff
FROM {{top_products_by_region}} t WHERE region = 'Southeast'
ORDER BY chiffre_aff DESC, product_id
