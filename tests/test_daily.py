"""The daily run: a rerun goes on where the last one stopped, and a day without renewals stops early."""

import dataclasses
import datetime as dt

import pytest
from pyspark.sql import functions as F

from renewscope import jobs
from renewscope.plans import daily
from renewscope.sources import keyed
from renewscope.sources.tables import Tables


def test_rerun_starts_at_the_failed_stage(spark, sf_small, tmp_path):
    ran = []

    def watched(stage, fails=False):
        def work(run):
            ran.append(stage.name)
            if fails:
                raise RuntimeError("lost the cluster")
            return stage.work(run)
        return dataclasses.replace(stage, work=work)

    replies = str(tmp_path / "replies")
    spark.read.parquet(f"{sf_small}/quote_response.parquet").write.parquet(replies)
    t = Tables(spark, sf_small, {"quote_response": replies})
    day, out, names = daily.default_run_date(t), str(tmp_path / "out"), [s.name for s in daily.STAGES]
    with pytest.raises(RuntimeError):
        daily.daily_audit_run(t, day, out, tuple(watched(s, fails=s.name == "price_audit") for s in daily.STAGES))
    assert ran == names[:4]
    stages = tuple(map(watched, daily.STAGES))
    ran.clear()
    first = daily.daily_audit_run(t, day, out, stages)
    assert ran == names[3:] and [r[0] for r in first] == ["cohort", "requests", "pairing", "rejects", "price audit", "reconciliation"]
    ran.clear()
    assert daily.daily_audit_run(t, day, out, stages) == first and ran == []
    spark.read.parquet(f"{sf_small}/quote_response.parquet").limit(40).write.mode("overwrite").parquet(replies)
    again = daily.daily_audit_run(Tables(spark, sf_small, {"quote_response": replies}), day, out, stages)
    assert ran == names[2:] and again[:2] == first[:2] and again[2] != first[2]


def test_empty_day(spark, sf_small, tmp_path):
    empty = jobs.daily_audit_run(spark, sf_small, run_date=dt.date(1999, 1, 1), out_dir=str(tmp_path))
    assert [r.n_rows for r in empty.collect()] == [0, 0]


def test_stored_documents(spark, sf_small, tmp_path):
    folder = str(tmp_path / "docs")
    kept = jobs.store_request_documents(spark, sf_small, folder=folder)
    kinds = {r.kind: r.n for r in kept.groupBy("kind").agg(F.count("*").alias("n")).collect()}
    assert kinds["response"] == spark.read.parquet(f"{sf_small}/quote_response.parquet").count()
    assert kinds["request"] > 0
    one = kept.where("kind = 'request'").first()
    found = keyed.find_key(spark, folder, one.run_date, "submission", one.submission, daily.DOCUMENT_GROUPS)
    assert one.file_name in {r.file_name for r in found.collect()} and {r.submission for r in found.collect()} == {one.submission}
    assert len(found.inputFiles()) >= 1 and "PartitionFilters: [isnotnull(key_group" in found._jdf.queryExecution().toString()
