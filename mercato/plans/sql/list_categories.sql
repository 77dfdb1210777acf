SELECT product_category_name, product_category_name_english, product_category_name_french
FROM product_category_name_translation
WHERE product_category_name_english IS NOT NULL
ORDER BY product_category_name_english COLLATE C, product_category_name COLLATE C
