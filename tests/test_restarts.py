"""Jobs that stop half-way, run again, and must neither lose nor repeat a row."""

import pytest
from pyspark.sql import functions as F

from mercato.operators.conform import conform
from mercato.sources.csv import read_csv, write_csv
from mercato.store import TableStore
from mercato.streaming.jobs import read_review_scores_daily, review_scores_daily_stream
from mercato.streaming.sinks import file_stream
from mercato.tables import SPECS


def test_stream_stopped_between_its_two_commits(spark, tmp_path, monkeypatch):
    """The sink has stored a batch, then the job stops before Spark records it as done."""
    live, store = str(tmp_path / "live"), TableStore(spark, str(tmp_path / "store"))
    reviews = spark.sql("SELECT 'r' || id AS review_id, 'o' AS order_id, cast(id % 5 + 1 AS smallint) "
                        "AS review_score, timestamp_ntz '2020-01-01 00:00:00' AS review_creation_date "
                        "FROM range(10)")
    reviews.write.parquet(live)
    run = lambda: review_scores_daily_stream(file_stream(spark, live, reviews.schema), store,
                                             str(tmp_path / "checkpoint"))
    write = TableStore.write

    def stop_after(self, *args, **kwargs):
        write(self, *args, **kwargs)
        raise RuntimeError("stopped")

    monkeypatch.setattr(TableStore, "write", stop_after)
    with pytest.raises(Exception, match="stopped"):
        run()
    monkeypatch.undo()
    run()
    reviews.withColumn("review_id", F.concat("review_id", F.lit("x"))).write.mode("append").parquet(live)
    run()
    assert [r.n_reviews for r in read_review_scores_daily(store).collect()] == [20]


def test_commit_reports_a_failing_file_system(spark, tmp_path):
    (tmp_path / "t").write_text("a file where the table's folder should be")
    with pytest.raises(Exception, match="t"):
        TableStore(spark, str(tmp_path)).write("t", spark.range(1))


def test_commit_takes_the_next_free_number(spark, tmp_path):
    fs = TableStore(spark, str(tmp_path)).fs
    assert fs.create_new(f"{tmp_path}/log/0.json", "one")
    assert not fs.create_new(f"{tmp_path}/log/0.json", "two")
    assert fs.read_text(f"{tmp_path}/log/0.json") == "one"


def test_fractions_of_a_second_survive_csv(spark, tmp_path):
    row = spark.sql("SELECT timestamp_ntz '2020-01-01 10:00:00.123456' AS at, 'x' AS name")
    write_csv(row, str(tmp_path / "csv"))
    assert read_csv(spark, str(tmp_path / "csv")).first().at == "2020-01-01 10:00:00.123456"


@pytest.mark.parametrize("column, value", [("order_item_id", "3.0000001"), ("price", "12.5d")])
def test_text_that_is_no_number_fails(spark, column, value):
    good = {"order_id": "o", "order_item_id": "1", "product_id": "p", "seller_id": "s",
            "shipping_limit_date": "2020-01-01 00:00:00", "price": "1.5", "freight_value": "2"}
    frame = lambda row: spark.createDataFrame([row])
    assert conform(frame(good), SPECS["order_items"]).first().price == 1.5
    with pytest.raises(Exception, match=column):
        conform(frame(good | {column: value}), SPECS["order_items"]).collect()
