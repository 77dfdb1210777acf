import gzip

import pytest

from mercato.sources.csv import (NULL_TOKENS, read_csv, read_csv_file, read_csv_table,
                                 scan_csv_folder, write_csv)
from mercato.tables import SPECS


def test_quoted_text_bom_and_null_tokens(spark, tmp_path):
    # Invented review text with a comma, doubled quotes and line breaks.
    body = ('﻿review_id,order_id,review_score,review_comment_title,review_comment_message,'
            'review_creation_date,review_answer_timestamp\r\n'
            '"r1","o1","5","NA","one, ""two""\r\nthree\nfour","2018-01-01 00:00:00","NULL"\r\n'
            '"r2","o2","1","  padded  ","","2018-01-02 00:00:00","2018-01-03 10:00:00"\r\n')
    p = tmp_path / "reviews.csv"
    p.write_text(body, encoding="utf-8")
    rows = read_csv_table(spark, str(p), SPECS["order_reviews"]).collect()
    assert len(rows) == 2
    r1, r2 = sorted(rows, key=lambda r: r.review_id)
    assert r1.review_comment_message == 'one, "two"\r\nthree\nfour'
    assert r1.review_comment_title is None and r1.review_answer_timestamp is None
    assert r2.review_comment_title == "  padded  " and r2.review_comment_message is None


def test_every_null_token(spark, tmp_path):
    lines = ["v"] + [f'"{t}"' for t in NULL_TOKENS] + ['"keep"', '" NA"']
    p = tmp_path / "t.csv"
    p.write_text("\n".join(lines) + "\n", encoding="utf-8")
    vals = [r.v for r in read_csv(spark, str(p)).collect()]
    assert vals.count(None) == len(NULL_TOKENS) and "keep" in vals and " NA" in vals


def test_gzip_by_file_name(spark, tmp_path):
    p = tmp_path / "orders.csv.gz"
    with gzip.open(p, "wt", encoding="utf-8") as f:
        f.write("order_id,customer_id\no1,c1\no2,\n")
    rows = sorted(tuple(r) for r in read_csv(spark, str(p), multiline=False).collect())
    assert rows == [("o1", "c1"), ("o2", None)]


def test_write_keeps_white_space(spark, tmp_path):
    df = spark.createDataFrame([(1, "  a b  "), (2, None)], "k int, v string")
    write_csv(df, str(tmp_path / "out"))
    back = sorted(tuple(r) for r in read_csv(spark, str(tmp_path / "out")).collect())
    assert back == [("1", "  a b  "), ("2", None)]


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_one_file_is_described_in_parts(spark, tmp_path, end):
    # Invented texts with line breaks, quotes and delimiters, some longer than a part of the file.
    texts = ["plain", '"one, ""two""\nthree\n\n"', '5" pipe', '"a\r\nb"', "", '"' + "x,\n" * 1100 + '"']
    body = end.join(["k,text,n"] + [f"{i},{texts[i % 6]},{i if i % 2 else ''}" for i in range(60)])
    (tmp_path / "t.csv").write_bytes((body + end).encode())
    (tmp_path / "plain.csv").write_bytes(end.join(["a,b"] + [f"{i},x" for i in range(2000)]).encode())
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "3000")
    try:
        assert read_csv_file(spark, str(tmp_path / "t.csv")).rdd.getNumPartitions() > 3
        assert read_csv_file(spark, str(tmp_path / "plain.csv")).rdd.getNumPartitions() > 3
        found = scan_csv_folder(spark, str(tmp_path))
        rows = [tuple(r) for r in found.collect()]
    finally:
        spark.conf.set(size, before)
    assert sorted(rows) == [
        ("plain.csv", "a", 1, 2000, 2000, "int"), ("plain.csv", "b", 2, 2000, 2000, "string"),
        ("t.csv", "k", 1, 60, 60, "int"), ("t.csv", "n", 3, 60, 30, "int"),
        ("t.csv", "text", 2, 60, 50, "string")]
