SELECT product_category_name, replace(product_category_name_english, '_', ' ') AS words,
       product_category_name_english AS slug
FROM s_product_category_name_translation
