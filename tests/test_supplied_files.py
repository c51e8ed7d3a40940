"""Supplied files: CSV tables with declared types, and folders of reply files."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T

from renewscope.sources import csv_tables, documents, replies

SCHEMA = T.StructType([T.StructField(name, kind) for name, kind in {
    "number": T.StringType(), "n": T.IntegerType(), "big": T.LongType(), "price": T.DecimalType(22, 2),
    "day": T.DateType(), "local": T.TimestampNTZType(), "at": T.TimestampType(), "note": T.StringType()}.items()])


def test_written_table_reads_back(spark, tmp_path):
    at = dt.datetime(2024, 3, 31, 1, 30, 5, 123456)
    texts = ['a,b "c" \\ d\\', " lead and trail ", "two\nlines", "", None, "Ünïcode '", '"', "\\", "\\N", "null", "#x"]
    rows = [(f"00{i}", i - 2, 1 << 40, Decimal("-1234.50"), dt.date(2024, 2, 29), at, at, t) for i, t in enumerate(texts)]
    rows += [(None,) * 8, ("", None, None, None, None, None, None, "")]
    df = spark.createDataFrame(rows, SCHEMA)
    csv_tables.write_csv_table(df.select(*reversed(df.columns)).coalesce(1), str(tmp_path / "t"))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        good, bad = csv_tables.read_csv_table(spark, str(tmp_path / "t"), SCHEMA)
        assert sorted(good.collect(), key=str) == sorted(df.collect(), key=str) and bad.count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_unfit_records_are_set_apart(spark, tmp_path):
    # The records are made up for the test.
    head = "note,at,day,price,big,n,number,local\n"
    good = ["x,2024-01-02T03:04:05Z,2024-01-02,1.5,7,1,0001,2024-01-02 03:04:05.5", ",,,,,,,"]
    bad = ["x,,,,,1.5,1,", "x,,2024-02-30,,,1,2,", "x,,,1.234,,1,3,", "x,noon,,,many,99999999999,4,", "x,,,,,1", "x,,,,,1,5,,,"]
    (tmp_path / "t.csv").write_text(head + "\n".join(good + bad) + "\n")
    rows, rejects = csv_tables.read_csv_table(spark, str(tmp_path / "t.csv"), SCHEMA)
    assert [(r.number, r.n, r.price) for r in rows.orderBy("number").collect()] == [(None, None, None), ("0001", 1, Decimal("1.50"))]
    found = sorted((tuple(r.problems) for r in rejects.collect()), key=str)
    assert found == sorted([("n",), ("day",), ("price",), ("n", "big", "at"), (csv_tables.RECORD,), (csv_tables.RECORD,)], key=str)


def test_reply_files(spark, tmp_path):
    # The replies are made up for the test.
    bodies = {
        "final.12.A.xml": "<?xml version='1.0' encoding='UTF-8'?><r><quote><x><brandID> HD </brandID></x><premium>12.5</premium><pncdIndicator/></quote>"
                          "<q><quote><brandID>HD</brandID><d><quoteReference>07</quoteReference></d><premium>n/a</premium></quote></q></r>",
        "final.12345678901.B.xml": "<quote><brandID>HP</brandID></quote>",
        "final.3.C.xml": "<r><quote></r>", "final.4.D.xml": " ", "final.5.E.xml": "<fault/>",
    }
    for name, body in bodies.items():
        (tmp_path / name).write_text(body)
    quotes, rejects = replies.reply_quotes(documents.read_documents(spark, str(tmp_path)))
    assert [tuple(r) for r in quotes.orderBy("file_name", "position").collect()] == [
        ("final.12.A.xml", 1, "0000000012", "HD", None, Decimal("12.50"), ""),
        ("final.12.A.xml", 2, "0000000012", "HD", "07", None, None),
        ("final.12345678901.B.xml", 1, "12345678901", "HP", None, None, None)]
    assert {r.file_name[6]: r.problem for r in rejects.collect()} == {"3": "malformed", "4": "malformed", "5": "no quote"}
