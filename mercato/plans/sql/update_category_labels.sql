SELECT t.product_category_name, t.product_category_name_english,
       CASE WHEN u.cat IS NOT NULL THEN u.fr ELSE t.product_category_name_french END
         AS product_category_name_french
FROM product_category_name_translation t
LEFT JOIN (SELECT cat, arg_max(fr, seq) AS fr FROM category_updates GROUP BY cat) u
  ON u.cat = t.product_category_name
