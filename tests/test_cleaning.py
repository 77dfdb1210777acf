from mercato.operators.cleaning import explode_list, fold_city_names, group_mode


def test_explode_keeps_spaces_and_empty_elements(spark):
    df = spark.createDataFrame([("x", "a, b,"), ("y", None), ("z", "p1")], "id string, l string")
    rows = sorted(tuple(r) for r in explode_list(df, "l", "item").collect())
    assert rows == [("x", ""), ("x", " b"), ("x", "a"), ("z", "p1")]
    in_place = explode_list(df, "l")
    assert in_place.columns == ["id", "l"] and in_place.count() == 4


def test_mode_ties_go_to_first_seen_not_lowest(spark):
    df = spark.createDataFrame([(1, "b", 1), (1, "a", 2), (1, None, 0), (2, "x", 5), (2, "y", 6),
                                (2, "y", 7)], "k int, v string, seq int")
    got = {r.k: r.v for r in group_mode(df, ["k"], "v", "seq").collect()}
    assert got == {1: "b", 2: "y"}


def test_city_folding_table(spark):
    c = spark.createDataFrame([("São Paulo",), ("SAO PAULO",), (None,)], "customer_city string")
    s = spark.createDataFrame([("sao paulo ",)], "seller_city string")
    rows = sorted(tuple(r) for r in fold_city_names(c, s).collect())
    assert rows == [("SAO PAULO", "sao paulo"), ("São Paulo", "sao paulo"),
                    ("sao paulo ", "sao paulo")]
