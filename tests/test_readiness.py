"""Readiness, late messages and the restartable arrivals stream."""

from __future__ import annotations

import shutil

import pytest

from renewscope import jobs
from renewscope.plans import sql
from renewscope.streaming import arrivals
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("name", ["readiness_check", "late_messages", "pricing_log_arrivals"])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, which, name, request):
    base = request.getfixturevalue(which)
    df = getattr(jobs, name)(spark, base)
    n = assert_same_rows(df, sql.load(name), base)
    assert n > 0


def test_arrivals_restart_counts_each_message_once(spark, sf_small, sf_mid, tmp_path):
    src = tmp_path / "log"
    src.mkdir()
    shutil.copy(f"{sf_small}/pricing_message.parquet", src / "part-0.parquet")
    schema = spark.read.parquet(str(src)).schema
    out, ckpt = str(tmp_path / "partials"), str(tmp_path / "ckpt")
    arrivals.start_arrivals_watch(spark, str(src), schema, out, ckpt).awaitTermination()
    first = arrivals_total(spark, out)
    # A restart with nothing new changes nothing.
    arrivals.start_arrivals_watch(spark, str(src), schema, out, ckpt).awaitTermination()
    assert arrivals_total(spark, out) == first
    # A new file is counted once, on top of what was there.
    shutil.copy(f"{sf_mid}/pricing_message.parquet", src / "part-1.parquet")
    arrivals.start_arrivals_watch(spark, str(src), schema, out, ckpt).awaitTermination()
    extra = spark.read.parquet(f"{sf_mid}/pricing_message.parquet").count()
    assert arrivals_total(spark, out) == first + extra


def arrivals_total(spark, out):
    return arrivals.arrivals_report(spark, out).agg({"n_messages": "sum"}).first()[0]


def test_a_later_call_reads_new_files_only(spark, sf_small, tmp_path):
    log = tmp_path / "log"
    log.mkdir()
    work = str(tmp_path / "work")
    total = lambda: arrivals.pricing_log_arrivals(spark, str(log), work).agg({"n_messages": "sum"}).first()[0]
    shutil.copy(f"{sf_small}/pricing_message.parquet", log / "part-0.parquet")
    first = total()
    shutil.copy(f"{sf_small}/pricing_message.parquet", log / "part-1.parquet")
    assert total() == 2 * first
    assert len(list((tmp_path / "work").glob("*/partials/batch_id=*"))) == 2


@pytest.mark.parametrize("days", [[], ["date_created"]])
def test_arrivals_of_a_log_kept_as_a_folder(spark, sf_small, tmp_path, days):
    log = spark.read.parquet(f"{sf_small}/pricing_message.parquet").select(
        "message_id", "date_created", "message_kind", "correlation_id", "insert_timestamp")
    log.repartition(2).write.partitionBy(*days).parquet(str(tmp_path / "pricing_message.parquet"))
    report = jobs.pricing_log_arrivals(spark, str(tmp_path), str(tmp_path / "work"))
    expected = jobs.pricing_log_arrivals(spark, sf_small, str(tmp_path / "work"))
    assert report.count() > 0 and sorted(report.collect()) == sorted(expected.collect())
