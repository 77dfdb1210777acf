import pytest

from mercato.operators.joins import flag_matches
from mercato.plans.loader import SEVERAL, classify
from mercato.tables import SPECS


def test_key_columns_are_moved_once(spark):
    # The rows of a key are compared without the key, which the aggregation holds already.
    spec = SPECS["brazil_states"]
    rows = spark.createDataFrame([], spec.schema)
    plan = classify(spec, rows, {}, all_versions=False)._jdf.queryExecution().analyzed().toString()
    assert "min(struct(" in plan and f"min(struct({spec.primary_key[0]}," not in plan


def test_only_rows_of_repeated_keys_are_brought_together(spark):
    spec = SPECS["product_category_name_translation"]
    rows = spark.createDataFrame([("a", "x"), ("b", "y"), ("b", "y"), ("c", "z"), ("c", None), ("d", None),
                                  (None, "n")], spec.schema)
    out = classify(spec, rows, {}, all_versions=False)
    assert {r[0]: (r["_copies"], r["_reason"]) for r in out.collect()} == {
        "a": (1, None), "b": (2, None), "c": (2, SEVERAL), "d": (1, None), None: (1, "primary_key")}
    assert "LeftAnti" in out._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("most", [1, 2])  # two keys have no parent: too many to broadcast, or not
def test_children_of_many_parents(spark, most):
    parent = spark.createDataFrame([("a",), ("b",), ("c",)], "k string")
    child = spark.createDataFrame([(1, "a"), (2, "x"), (3, None), (4, "b"), (5, "y"), (6, "a")],
                                  "id int, p string")
    out = flag_matches(child, parent, ["p"], ["k"], "known", most, parent_rows=3, values=child)
    assert {r.id: r.known for r in out.collect()} == {
        1: True, 2: False, 3: False, 4: True, 5: False, 6: True}
