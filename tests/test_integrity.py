from pyspark.sql import functions as F

from mercato.operators.integrity import (KeyCheck, check_keys, fk_violations, nullify_orphans,
                                         pk_violations, quarantine)


def test_each_row_rejected_once_with_first_failing_key(spark):
    a = spark.createDataFrame([("a1",)], "a string")
    b = spark.createDataFrame([("b1",)], "b string")
    child = spark.createDataFrame([(1, "a1", "b1"), (2, None, "b1"), (3, "zz", "zz"), (4, "a1", "zz")],
                                  "id int, a string, b string")
    out = check_keys(child, [KeyCheck(("a",), a, ("a",)), KeyCheck(("b",), b, ("b",))])
    got = {r.id: (r.accepted, r.failed_key) for r in out.collect()}
    assert got == {1: (True, None), 2: (False, "a"), 3: (False, "a"), 4: (False, "b")}
    acc, rej = quarantine(child, [KeyCheck(("a",), a, ("a",)), KeyCheck(("b",), b, ("b",))])
    assert acc.count() + rej.count() == child.count()


def test_composite_key_needs_every_part(spark):
    parent = spark.createDataFrame([(1, "a"), (2, "b")], "x int, y string")
    child = spark.createDataFrame([(1, "a"), (1, "b"), (1, None)], "x int, y string")
    out = check_keys(child, [KeyCheck(("x", "y"), parent, ("x", "y"))])
    assert sorted((r.x, r.y) for r in out.where("accepted").collect()) == [(1, "a")]


def test_pk_violations(spark):
    df = spark.createDataFrame([(1, "p"), (1, "p"), (2, "q"), (None, "r"), (3, "s"), (3, "t")],
                               "k int, v string")
    got = {tuple(r.key_values): (r.n_rows, r.n_versions) for r in pk_violations(df, "t", ["k"]).collect()}
    assert got == {("1",): (2, 1), (None,): (1, 1), ("3",): (2, 2)}


def test_fk_violations_skip_nulls(spark):
    parent = spark.createDataFrame([(1,)], "k int")
    child = spark.createDataFrame([(1,), (2,), (2,), (None,)], "k int")
    got = [tuple(r) for r in fk_violations(child, "c", "k", parent, "k").collect()]
    assert got == [("c", "k", "2", 2)]


def test_nullify_keeps_every_row(spark):
    parent = spark.createDataFrame([(1,), (1,)], "z int")
    child = spark.createDataFrame([("a", 1), ("b", 2), ("c", None), ("a", 1)], "id string, z int")
    out = nullify_orphans(child, "z", parent, "z", flag="lost")
    rows = sorted((r.id, r.z, r.lost) for r in out.collect())
    assert rows == [("a", 1, False), ("a", 1, False), ("b", None, True), ("c", None, False)]


def test_no_cartesian_product_in_key_checks(spark):
    parent = spark.range(10).select(F.col("id").alias("k"))
    child = spark.range(100).select(F.col("id").alias("k"))
    plan = check_keys(child, [KeyCheck(("k",), parent, ("k",))])._jdf.queryExecution().executedPlan().toString()
    assert "Cartesian" not in plan and "NestedLoop" not in plan
