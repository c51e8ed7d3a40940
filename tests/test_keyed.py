"""Stored message logs: whole, reloadable by day, and joined without a shuffle."""

import uuid

from pyspark.sql import functions as F

from renewscope import jobs
from renewscope.sources import keyed
from renewscope.sources.tables import read_table


def test_summary_of_stored_logs(spark, sf_mid):
    logs = {name: read_table(spark, sf_mid, name) for name in ("rating_message", "pricing_message")}
    assert sorted(jobs.store_message_logs(spark, sf_mid).collect()) == sorted(keyed.log_summary(logs).collect())


def day_files(folder) -> int:
    return len(list(folder.glob("*/date_created=*/*.parquet")))


def test_small_logs_have_one_file_per_day_and_keep_it(spark, sf_small, tmp_path):
    days = jobs.store_message_logs(spark, sf_small, str(tmp_path / "logs"))
    first = sorted(days.collect())
    assert day_files(tmp_path / "logs") == len(first)
    noted = keyed.log_buckets(spark, str(tmp_path / "logs"), [])
    assert noted == 1
    assert sorted(jobs.store_message_logs(spark, sf_small, str(tmp_path / "logs")).collect()) == first
    assert day_files(tmp_path / "logs") == len(first)


def test_logs_keep_the_buckets_they_were_stored_with(spark, sf_small, tmp_path):
    rows = read_table(spark, sf_small, "pricing_message")
    folder = str(tmp_path / "logs")
    keyed.LogTable(spark, f"old_{uuid.uuid4().hex}", f"{folder}/pricing_message", rows).load(rows)
    assert keyed.log_buckets(spark, folder, []) == keyed.MOST_BUCKETS
    again = sorted(jobs.store_message_logs(spark, sf_small, folder).collect())
    assert again == sorted(jobs.store_message_logs(spark, sf_small).collect())


def test_one_submission_is_found_without_reading_other_days(spark, sf_small, tmp_path):
    rows = read_table(spark, sf_small, "pricing_message")
    log = keyed.LogTable(spark, f"log_{uuid.uuid4().hex}", str(tmp_path / "log"), rows, buckets=1)
    log.load(rows)
    reference = rows.agg(F.min("quote_reference")).first()[0]
    found = log.read().where(F.col("quote_reference") == reference)
    assert len(found.collect()) == rows.where(F.col("quote_reference") == reference).count()
    scan = found._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
    assert scan.metrics().apply("numOutputRows").value() < rows.count() / 10


def test_reload_of_one_day_and_plans(spark, sf_small, tmp_path):
    rows = read_table(spark, sf_small, "pricing_message")
    folder, run = str(tmp_path / "log"), uuid.uuid4().hex
    log = keyed.LogTable(spark, f"log_{run}", folder, rows, buckets=4)
    log.load(rows)
    key = lambda df: sorted(df.select("message_id", F.xxhash64("quote_reference", F.to_json("policy"), F.to_json("offers"))).collect())
    assert key(log.read()) == key(rows)
    day = rows.groupBy("date_created").count().orderBy(F.desc("count"), "date_created").first().date_created
    part = rows.where(F.col("date_created") == F.lit(day)).limit(1)
    log.load(part)
    others = rows.where(F.col("date_created") != F.lit(day))
    # A table of another name over the same folder finds the same days.
    again = keyed.LogTable(spark, f"again_{run}", folder, rows, buckets=4).read()
    assert key(again) == key(others.unionByName(part))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        sides = [t.where(F.col("date_created") == F.lit(day)).groupBy("quote_reference").agg(F.min("message_id").alias(n)) for t, n in ((log.read(), "a"), (again, "b"))]
        plan = sides[0].join(sides[1], "quote_reference")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Exchange" not in plan and "PartitionFilters: [isnotnull(date_created" in plan
