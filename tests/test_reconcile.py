"""Reconciliation: exact diffs against oracle SQL, and self-comparison properties."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from renewscope import jobs
from renewscope.plans import reconcile, sql
from tests.test_pair_dates import _duck, _same


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_exact_diffs(spark, which, request, tmp_path):
    base = request.getfixturevalue(which)
    seen = jobs.first_seen_dates(spark, base)
    seen.write.parquet(str(tmp_path / "pairs"))
    pairs = spark.read.parquet(str(tmp_path / "pairs"))
    t = jobs._t(spark, base)
    sides = reconcile.side_requests(pairs, t.pricing_message)
    rn, nb = reconcile.side_frames(sides, t.pricing_message, t.rating_message, t.pricing_detail)
    as_of = jobs.newest_day(t.pricing_message)
    checks = {
        "diff_counts": reconcile.diff_counts(rn, nb),
        "diff_claims": reconcile.diff_claims(rn, nb, as_of),
        "diff_convictions": reconcile.diff_convictions(rn, nb),
    }
    for name, df in checks.items():
        n = _same(df, _duck(base, tmp_path / "pairs", sql.load(name)))
        if which == "sf_mid":
            assert n > 0, name


def test_counts_of_missing_and_repeated_items(spark):
    # Made-up sides: no list, an empty one, missing elements and numbers, and a number that comes twice.
    lists = [None, [], [None], [(None, "a")], [(1, "a"), (1, "b")], [(1, "a"), (2, "b"), None]]
    rows = spark.createDataFrame(
        [(f"r{i}{j}", "n", side, i, x, x, x) for i, a in enumerate(lists) for j, b in enumerate(lists) for side, x in (("rn", a), ("nb", b))],
        "rn_submission string, nb_submission string, side string, message_id long, "
        + ", ".join(f"{c} array<struct<driver_no: int, kind: string>>" for c in ("drivers", "claims", "convictions")))
    drivers, items = [0, 0, 0, 0, 1, 2], [0, 0, 1, 1, 2, 3]
    wanted = {(f"r{i}{j}", "n", drivers[i], drivers[j], int(0 < drivers[i] != drivers[j] > 0), *[int(items[i] != items[j])] * 2)
              for i in range(6) for j in range(6)}
    for part in (rows, reconcile.counted_parts(rows)):
        rn, nb = (part.filter(F.col("side") == side) for side in reconcile.SIDES)
        assert {tuple(r) for r in reconcile.diff_counts(rn, nb).collect()} == wanted


def test_quote_against_itself_has_no_differences(spark, sf_mid):
    t = jobs._t(spark, sf_mid)
    sides = reconcile.side_requests(jobs.first_seen_dates(spark, sf_mid), t.pricing_message)
    same = sides.select(F.col("rn_submission"), F.col("rn_submission").alias("nb_submission"),
                        "rn_date_created", F.col("rn_date_created").alias("nb_date_created"),
                        "rn_id", F.col("rn_id").alias("nb_id")).distinct()
    rn, nb = reconcile.side_frames(same, t.pricing_message, t.rating_message, t.pricing_detail)
    conv = reconcile.diff_convictions(rn, nb)
    assert conv.filter("code_flag + date_flag > 0 AND code IS NOT NULL "
                       "AND conviction_date IS NOT NULL").count() == 0
    counts = reconcile.diff_counts(rn, nb)
    assert counts.filter("drivers_flag + claims_flag + convictions_flag > 0").count() == 0
    pol = reconcile.diff_policy(rn, nb)
    # A flag can only be raised where the field is NULL on the quote itself.
    row = pol.agg(*[F.sum(c).alias(c) for c in ("originalchanneltype", "effectivedate",
                                                 "covercode", "model")]).first()
    total = pol.count()
    assert total > 0 and all(v is None or v < total for v in row)


def test_every_flag_is_zero_or_one(spark, sf_mid):
    for job in (jobs.diff_policy, jobs.diff_drivers):
        df = job(spark, sf_mid)
        flags = [c for c, kind in df.dtypes if kind == "int" and c != "driver_no"]
        bad = df.where(" OR ".join(f"{c} IS NULL OR {c} NOT IN (0, 1)" for c in flags))
        assert len(flags) >= 25 and bad.count() == 0 and df.count() > 0
