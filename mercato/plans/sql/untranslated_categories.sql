SELECT product_category_name, count(*) AS n_products
FROM products
WHERE product_category_name IS NOT NULL
  AND product_category_name NOT IN (SELECT product_category_name FROM product_category_name_translation
                                    WHERE product_category_name_english IS NOT NULL)
GROUP BY product_category_name
