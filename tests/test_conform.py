import pytest

from mercato.operators.conform import conform
from mercato.tables import load_specs, parse_type

SPEC = load_specs("""
tables:
  - name: t
    columns:
      id: INTEGER
      code: CHAR 2
      small: SMALLINT
      amount: FLOAT
      at: TIMESTAMP
    primary_key: [id]
""")[0]


def _df(spark, rows):
    return spark.createDataFrame(rows, "_c0 string, at string, amount string, small string, code string, id string")


def test_reads_by_name_and_integral_text(spark):
    df = _df(spark, [("0", "2018-01-02 03:04:05.000000", "1.25", "3.0", "SP", "40.0"),
                     ("1", None, None, None, None, "01037")])
    out = conform(df, SPEC)
    assert out.columns == ["id", "code", "small", "amount", "at"]
    rows = [tuple(r) for r in out.collect()]
    assert rows[0][:4] == (40, "SP", 3, 1.25) and str(rows[0][4]) == "2018-01-02 03:04:05"
    assert rows[1] == (1037, None, None, None, None)


@pytest.mark.parametrize("bad,column", [
    (("0", None, None, None, None, "abc"), "id"),
    (("0", None, None, "2.5", None, "1"), "small"),
    (("0", None, None, None, "SPX", "1"), "code"),
    (("0", None, "x1", None, None, "1"), "amount"),
])
def test_bad_values_fail_naming_the_column(spark, bad, column):
    with pytest.raises(Exception, match=f"column {column}"):
        conform(_df(spark, [bad]), SPEC).collect()


def test_missing_column_fails(spark):
    df = spark.createDataFrame([("1",)], "id string")
    with pytest.raises(ValueError, match="code"):
        conform(df, SPEC)


def test_declared_types():
    assert parse_type("x", "VARCHAR 50").width == 50
    with pytest.raises(ValueError):
        parse_type("x", "MONEY")


def test_loader_explodes_lists_into_rows(spark, tmp_path):
    from mercato.plans.loader import load_tables
    from mercato.store import TableStore
    specs = load_specs("""
tables:
  - name: bundles
    columns:
      bundle: VARCHAR 5
      product: VARCHAR 5
    primary_key: [bundle, product]
    explode_on: products
    explode_as: product
""")
    # Invented bundles: one with a padded element, one NULL list, one NULL extra column.
    raw = spark.createDataFrame([("b1", "p1,p2, p3", "x"), ("b2", None, "y"), ("b3", "p1", None)],
                                "bundle string, products string, note string")
    store = TableStore(spark, str(tmp_path / "s"))
    report = load_tables(spark, {"bundles": raw}, store, "x", specs).first()
    rows = sorted(tuple(r) for r in store.read("bundles").collect())
    assert rows == [("b1", " p3"), ("b1", "p1"), ("b1", "p2")]
    assert report.rows_loaded == 3
