"""On message logs partitioned by filing day, nested columns are read for the chosen days only."""

from __future__ import annotations

import re

import pytest

from renewscope import jobs
from renewscope.operators.days import on_days_of
from renewscope.plans import features, pairing, reconcile


@pytest.fixture(scope="module")
def logs(spark, sf_small, tmp_path_factory):
    t = jobs._t(spark, sf_small)
    folder = tmp_path_factory.mktemp("logs")
    for name in ("pricing_message", "rating_message"):
        (getattr(t, name).repartition("date_created").write.partitionBy("date_created")
         .parquet(str(folder / name)))
    pairs = folder / "pairs"
    jobs.first_seen_dates(spark, sf_small).write.parquet(str(pairs))
    return (spark.read.parquet(str(pairs)), spark.read.parquet(str(folder / "pricing_message")),
            spark.read.parquet(str(folder / "rating_message")), t.pricing_detail)


def log_scans(df) -> list[str]:
    """The plan's scans of the two logs, in text."""
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    text = df._jdf.queryExecution().explainString(mode)
    scans = re.findall(r"\(\d+\) Scan parquet.*?(?=\n\n)", text, flags=re.S)
    return [s for s in scans if "_message" in s]


def assert_cut_to_days(df) -> None:
    scans = log_scans(df)
    assert any("drivers:array" in s for s in scans)
    for s in scans:
        assert re.search(r"PartitionFilters: .*date_created#\d+ <= .*[sS]ubquery", s), s


def test_quote_entities_read_chosen_days(logs):
    pairs, pricing, rating, detail = logs
    located = pairing.locate_messages(pairing.stack_sides(pairs), pricing, rating)
    chosen = features.chosen_quotes(located).checkpoint()
    assert_cut_to_days(features.quote_entities(chosen, pricing, rating, detail))


def test_reconciled_sides_read_chosen_days(logs):
    pairs, pricing, rating, detail = logs
    sides = reconcile.side_requests(pairs, pricing).checkpoint()
    for frame in reconcile.side_frames(sides, pricing, rating, detail):
        assert_cut_to_days(frame)


def test_both_sides_read_each_log_once(logs):
    pairs, pricing, rating, detail = logs
    sides = reconcile.side_requests(pairs, pricing).checkpoint()
    kept = []
    reconcile.side_frames(sides, pricing, rating, detail, keep=lambda rows: kept.append(rows) or rows)
    nested = [s for s in log_scans(kept[0]) if "drivers:array" in s]
    assert len(nested) == 2 and len({re.search(r"(pricing|rating)_message", s)[0] for s in nested}) == 2


def test_counts_read_driver_numbers_only(logs):
    pairs, pricing, rating, detail = logs
    sides = reconcile.side_requests(pairs, pricing).checkpoint()
    kept = []
    reconcile.side_frames(sides, pricing, rating, detail,
                          keep=lambda rows: kept.append(reconcile.counted_parts(rows)) or rows)
    nested = [s for s in log_scans(kept[0]) if "struct<" in s.split("ReadSchema: struct<")[1]]
    assert len(nested) == 1
    for items in ("drivers", "claims", "convictions"):
        assert f"{items}:array<struct<driver_no:int>>" in nested[0]
    assert "vehicle" not in nested[0]


def test_rows_without_days_open_nothing(logs):
    pairs, pricing, *_ = logs
    assert on_days_of(pricing, pairs.limit(0), "rn_date_created").count() == 0
