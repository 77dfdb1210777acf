from mercato.store import TableStore


def test_replace_append_and_unpublished_writes(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    a = spark.createDataFrame([(1,), (2,)], "k int")
    store.write("t", a)
    store.write("t", spark.createDataFrame([(3,)], "k int"), "append")
    assert sorted(r.k for r in store.read("t").collect()) == [1, 2, 3]
    # Data written but never committed is not part of the table.
    spark.createDataFrame([(9,)], "k int").write.parquet(store.new_data_path("t"))
    assert sorted(r.k for r in store.read("t").collect()) == [1, 2, 3]
    store.write("t", spark.createDataFrame([(5,)], "k int"), "replace")
    assert [r.k for r in store.read("t").collect()] == [5]
    store.commit("t", "replace", [], a.schema)
    assert store.read("t").count() == 0 and store.read("t").columns == ["k"]


def test_replace_while_reading_the_old_version(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    store.write("t", spark.createDataFrame([(1,), (2,)], "k int"))
    old = store.read("t")
    store.write("t", old.selectExpr("k * 10 AS k"))
    assert sorted(r.k for r in store.read("t").collect()) == [10, 20]
