SELECT t.product_category_name, t.product_category_name_english,
       coalesce(t.product_category_name_french, replace(g.text_fr, ' ', '_'))
         AS product_category_name_french
FROM product_category_name_translation t
LEFT JOIN translation_glossary g
  ON t.product_category_name_french IS NULL
 AND replace(t.product_category_name_english, '_', ' ') = g.text_en
