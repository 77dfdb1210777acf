SELECT product_category_name, product_category_name_english, product_category_name_french
FROM product_category_name_translation
WHERE product_category_name IN (SELECT cat FROM category_updates)
