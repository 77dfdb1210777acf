SELECT * FROM s_product_category_name_translation
ORDER BY product_category_name_english COLLATE C NULLS LAST, product_category_name COLLATE C
