"""Invariants checked on generated inputs against plain-Python versions."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from mercato.operators.cleaning import clean_locations, dedupe_keep_first
from mercato.operators.integrity import KeyCheck, check_keys, nullify_orphans
from mercato.plans.categories import categories_as_json, with_french
from mercato.sources.json import write_json_lines

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
keys = st.one_of(st.none(), st.integers(0, 6))


@SETTINGS
@given(children=st.lists(st.tuples(keys, keys), max_size=25),
       parents_a=st.lists(st.integers(0, 6), max_size=6),
       parents_b=st.lists(st.integers(0, 6), max_size=6))
def test_quarantine_matches_brute_force(spark, children, parents_a, parents_b):
    child = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(children)],
                                  "id int, a int, b int")
    pa = spark.createDataFrame([(x,) for x in parents_a], "a int")
    pb = spark.createDataFrame([(x,) for x in parents_b], "b int")
    out = check_keys(child, [KeyCheck(("a",), pa, ("a",)), KeyCheck(("b",), pb, ("b",))]).collect()
    assert len(out) == len(children)
    got = {r.id: r.failed_key for r in out}
    for i, (a, b) in enumerate(children):
        want = "a" if a is None or a not in parents_a else ("b" if b is None or b not in parents_b else None)
        assert got[i] == want


@SETTINGS
@given(children=st.lists(keys, max_size=25), parents=st.lists(st.integers(0, 6), max_size=6))
def test_nullify_keeps_rows(spark, children, parents):
    child = spark.createDataFrame([(i, z) for i, z in enumerate(children)], "id int, z int")
    parent = spark.createDataFrame([(x,) for x in parents], "z int")
    out = {r.id: r.z for r in nullify_orphans(child, "z", parent, "z").collect()}
    assert out == {i: (z if z in parents else None) for i, z in enumerate(children)}


points = st.lists(st.tuples(st.integers(1000, 1003), st.sampled_from(["Rio", "rio ", "RIO", "Niterói", "niteroi"]),
                            st.sampled_from(["RJ", "rj", "SP"]), st.integers(-8, 8)), min_size=1, max_size=30)


@SETTINGS
@given(rows=points)
def test_cleaning_ignores_partitioning_and_matches_python(spark, rows):
    data = [(z, lat / 8.0, 1.0, c, s, i) for i, (z, c, s, lat) in enumerate(rows)]
    df = spark.createDataFrame(data, "geolocation_zip_code_prefix int, geolocation_lat double, "
                               "geolocation_lng double, geolocation_city string, "
                               "geolocation_state string, seq bigint")
    a = sorted(tuple(r) for r in clean_locations(df).collect())
    b = sorted(tuple(r) for r in clean_locations(df.repartition(5)).collect())
    assert a == b
    fold = {"Rio": "rio", "rio ": "rio", "RIO": "rio", "Niterói": "niteroi", "niteroi": "niteroi"}

    def mode(vals):
        counts, first = {}, {}
        for i, v in vals:
            counts[v] = counts.get(v, 0) + 1
            first.setdefault(v, i)
        return min(counts, key=lambda v: (-counts[v], first[v]))

    want = []
    for z in sorted({r[0] for r in data}):
        mine = [r for r in data if r[0] == z]
        want.append((z, sum(r[1] for r in mine) / len(mine), 1.0,
                     mode([(r[5], fold[r[3]]) for r in mine]), mode([(r[5], r[4]) for r in mine])))
    assert a == want
    firsts = dedupe_keep_first(df, ["geolocation_zip_code_prefix", "geolocation_city",
                                    "geolocation_state"], "seq")
    seen = {}
    for r in data:
        seen.setdefault((r[0], r[3], r[4]), r[5])
    assert sorted(r.seq for r in firsts.collect()) == sorted(seen.values())


def test_json_lines_round_trip(spark, tmp_path):
    # Invented category labels with an empty string, a NULL and accents.
    cats = spark.createDataFrame([("a", "x y", None), ("b", None, ""), ("c", "é", "ç")],
                                 "product_category_name string, product_category_name_english string, "
                                 "product_category_name_french string")
    write_json_lines(with_french(cats), str(tmp_path / "json"))
    lines = [json.loads(line) for p in sorted((tmp_path / "json").glob("part-*"))
             for line in p.read_text(encoding="utf-8").splitlines()]
    assert sorted(lines, key=lambda d: d["product_category_name"]) == [
        {"product_category_name": "a", "product_category_name_english": "x y",
         "product_category_name_french": None},
        {"product_category_name": "b", "product_category_name_english": None,
         "product_category_name_french": ""},
        {"product_category_name": "c", "product_category_name_english": "é",
         "product_category_name_french": "ç"}]
    parsed = {r.product_category_name: json.loads(r.json) for r in categories_as_json(cats).collect()}
    assert parsed["b"] == {"product_category_name": "b", "product_category_name_english": None,
                           "product_category_name_french": ""}
