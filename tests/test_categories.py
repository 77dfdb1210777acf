from mercato.plans.categories import (apply_label_updates, categories_as_json,
                                      fill_missing_translations, list_categories, lookup)

import json


def _cats(spark):
    return spark.createDataFrame(
        [("ferramentas_jardim", "garden_tools", None), ("a", "zeta", ""), ("b", "alpha", "deja"),
         ("c", None, None), ("d", "unknown_words", None)],
        "product_category_name string, product_category_name_english string, "
        "product_category_name_french string")


def test_latest_update_wins_and_unknown_keys_rejected(spark):
    ups = spark.createDataFrame([("a", "first", 1), ("a", "second", 2), ("zz", "x", 3), (" a", "y", 4),
                                 ("b", "", 5)], "cat string, fr string, seq bigint")
    new, rejected = apply_label_updates(_cats(spark), ups)
    got = {r.product_category_name: r.product_category_name_french for r in new.collect()}
    assert got["a"] == "second" and got["b"] == "" and got["ferramentas_jardim"] is None
    assert new.count() == 5
    assert sorted(r.cat for r in rejected.collect()) == [" a", "zz"]
    again, _ = apply_label_updates(new, ups)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, new.collect()), key=str)


def test_fill_translations_is_idempotent(spark):
    gl = spark.createDataFrame([("garden tools", "outils de jardin"), ("zeta", "zêta")],
                               "text_en string, text_fr string")
    once = fill_missing_translations(_cats(spark), gl)
    got = {r.product_category_name: r.product_category_name_french for r in once.collect()}
    assert got == {"ferramentas_jardim": "outils_de_jardin", "a": "", "b": "deja", "c": None, "d": None}
    twice = fill_missing_translations(once, gl)
    assert sorted(map(tuple, twice.collect()), key=str) == sorted(map(tuple, once.collect()), key=str)


def test_list_lookup_and_json(spark):
    rows = [r.product_category_name_english for r in list_categories(_cats(spark)).collect()]
    assert rows == ["alpha", "garden_tools", "unknown_words", "zeta"]
    keys = spark.createDataFrame([("a",), ("a",), ("A",)], "cat string")
    assert [r.product_category_name for r in lookup(_cats(spark), keys).collect()] == ["a"]
    recs = {r.product_category_name: json.loads(r.json) for r in categories_as_json(_cats(spark)).collect()}
    assert recs["c"] == {"product_category_name": "c", "product_category_name_english": None,
                         "product_category_name_french": None}
    assert recs["a"]["product_category_name_french"] == ""
