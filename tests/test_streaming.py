from datetime import datetime as dt

import pytest
from golden import raw_tables

from mercato.plans.loader import store_for, stored_tables
from mercato.store import TableStore
from mercato.streaming import jobs as S
from mercato.streaming.sinks import file_stream
from mercato.tables import MARKETPLACE

SCHEMA = ("review_id string, order_id string, review_score smallint, review_comment_title string, "
          "review_comment_message string, review_creation_date timestamp_ntz, "
          "review_answer_timestamp timestamp_ntz")


def test_daily_scores_count_late_rows_and_repeats_once(spark, tmp_path):
    src = str(tmp_path / "in")
    store = TableStore(spark, str(tmp_path / "out"))
    ck = str(tmp_path / "ck")
    day1, day2 = dt(2018, 1, 1), dt(2018, 1, 2)
    first = [("r1", "o1", 5, None, None, day1, None), ("r2", "o2", 1, None, None, day2, None)]
    spark.createDataFrame(first, SCHEMA).write.parquet(src + "/a")

    def run():
        schema = spark.createDataFrame([], SCHEMA).schema
        S.review_scores_daily_stream(file_stream(spark, src + "/*", schema), store, ck)
    run()
    # A repeat of r1 and a late review for day 1 arrive after day 2 was seen.
    late = [("r1", "o1", 5, None, None, day1, None), ("r3", "o3", 2, None, None, day1, None)]
    spark.createDataFrame(late, SCHEMA).write.parquet(src + "/b")
    run()
    run()
    got = {r.review_date.day: (r.n_reviews, r.mean_score, r.n_low)
           for r in S.read_review_scores_daily(store).collect()}
    assert got == {1: (2, 3.5, 1), 2: (1, 1.0, 1)}


def test_keyed_result_compaction_keeps_latest_values(spark, tmp_path):
    from mercato.streaming.sinks import KeyedResult
    store = TableStore(spark, str(tmp_path / "kr"))
    kr = KeyedResult(store, "r", ["k"], compact_every=2)
    kr.apply(spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"), 0)
    kr.apply(spark.createDataFrame([(1, "c")], "k int, v string"), 1)   # compacts
    kr.apply(spark.createDataFrame([(2, "d")], "k int, v string"), 2)
    kr.apply(spark.createDataFrame([(2, "zzz")], "k int, v string"), 2)  # a replayed batch
    assert sorted(tuple(r) for r in kr.read().collect()) == [(1, "c"), (2, "d")]
    assert store.commits("r")[2].op == "replace"


@pytest.mark.parametrize("name, loaded", [
    ("customers", {"brazil_states", "geolocation", "customers"}),
    ("market_orders", {"brazil_states", "geolocation", "customers", "market_orders"})])
def test_only_the_tables_a_stream_looks_up_are_loaded(spark, tmp_path, name, loaded):
    for table, rows in raw_tables(spark).items():
        rows.write.parquet(str(tmp_path / f"{table}.parquet"))
    some = stored_tables(spark, str(tmp_path), names=[name])
    store, _ = store_for(spark, str(tmp_path))
    assert set(some) == loaded == {s.name for s in MARKETPLACE if store.exists(s.name)}
    every = stored_tables(spark, str(tmp_path))  # completes the same load
    assert set(every) == {s.name for s in MARKETPLACE}
    assert sorted(some[name].collect()) == sorted(every[name].collect())
