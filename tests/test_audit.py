"""Price audit: hand-made verdict cases and whole-pipeline properties."""

from __future__ import annotations

from decimal import Decimal

import pytest

from renewscope import jobs
from renewscope.plans import audit

# (pncd, invited net, invited commission, NB net, NB commission, expected verdict)
CASES = [
    ("N", None, 10, 100, 10, "Renewal Declined"),
    ("N", 100, 9501, 100, 10, "Renewal Declined"),
    ("N", 100, 10, None, None, "New Business Declined"),
    ("N", 100, 10, 100, 10, "No Errors"),
    ("N", 200, 20, 100, 10, "Net Rate Issue"),
    ("N", 100, 5, 100, 10, "Commission Lower (Compliant)"),
    ("N", 90, 50, 100, 10, "Net Rate Lower (Compliant)"),
    ("N", 100, 20, 100, 10, "Commission Issue"),
    ("N", 100, -20, 100, 10, "Commission Issue (Compliant)"),
    ("N", 110, 30, 100, 10, "Commission and Net Rate Issue"),
    ("N", 105, 2, 100, 10, "Net Rate Issue (Compliant)"),
    ("N", 120, 2, 100, 10, "Net Rate Issue"),
    (None, 100, 10, 100, 10, "Unknown"),
]


def _frame(spark, pncd_value, use_pncd_columns):
    rows = []
    for i, (pncd, inet, icom, nnet, ncom, want) in enumerate(CASES):
        p = pncd_value if pncd is not None else None
        d = (lambda v: None if v is None else Decimal(v))
        plain = (d(inet), d(icom), d(nnet), d(ncom))
        other = (d(1), d(1), d(1), d(1))
        a, b = (other, plain) if use_pncd_columns else (plain, other)
        nb_scheme = None if nnet is None else "VAN11"
        rows.append((str(i), p, *a, *b, nb_scheme, want))
    schema = ("rn_submission string, pncd string, invited_net decimal(12,2), "
              "invited_commission decimal(12,2), nb_net decimal(12,2), nb_commission decimal(12,2), "
              "invited_netpncd decimal(12,2), invited_commissionpncd decimal(12,2), "
              "nb_netpncd decimal(12,2), nb_commissionpncd decimal(12,2), nb_scheme string, "
              "want string")
    df = spark.createDataFrame(rows, schema)
    return (df.withColumn("nb_gross", df.nb_net + df.nb_commission)
              .withColumn("nb_grosspncd", df.nb_netpncd + df.nb_commissionpncd)
              .withColumn("cheapest_net", df.invited_net)
              .withColumn("cheapest_netpncd", df.invited_netpncd))


@pytest.mark.parametrize("pncd,use_pncd", [("N", False), ("Y", True)])
def test_verdict_cases(spark, pncd, use_pncd):
    got = audit.price_verdict(_frame(spark, pncd, use_pncd)).select("rn_submission", "result",
                                                                      "want")
    rows = got.collect()
    assert len(rows) == len(CASES)
    for r in rows:
        assert r.result == r.want, (r.rn_submission, r.result, r.want)


def test_zero_gross_rates_are_never_equal(spark):
    df = _frame(spark, "N", False).limit(4)
    df = df.withColumn("nb_commission", df.nb_net * 0 - df.nb_net)
    df = df.withColumn("nb_gross", df.nb_net + df.nb_commission)
    flags = audit.price_verdict(df).select("inv_comm_eq_nb_comm", "inv_comm_lt_nb_comm",
                                           "inv_comm_gt_nb_comm").collect()
    assert all(set(r) == {"N"} for r in flags)


def test_case_breakdown_keeps_every_pair_once(spark, sf_mid):
    df = jobs.case_breakdown(spark, sf_mid)
    assert df.columns == list(audit.CASE_BREAKDOWN_COLUMNS)
    rows = df.select("rn_submission", "nb_submission", "result").collect()
    pairs = jobs.pair_submissions(spark, sf_mid).select("rn_submission",
                                                        "nb_submission").distinct()
    assert len(rows) == pairs.count()
    assert len({(r.rn_submission, r.nb_submission) for r in rows}) == len(rows)
    assert {r.result for r in rows} <= set(audit.VERDICTS)
    assert len({r.result for r in rows}) >= 6


def test_verdict_summary_adds_up(spark, sf_mid):
    from renewscope.plans import audit as a
    cases = jobs.case_breakdown(spark, sf_mid).cache()
    rows = a.verdict_summary(cases).collect()
    assert sum(r.n_pairs for r in rows) == cases.count()
    assert abs(sum(r.share for r in rows) - 1.0) < 1e-3


def test_verdict_summary_shares_add_up(spark):
    cases = spark.createDataFrame([("No Errors", "HD")] * 3 + [("Net Rate Issue", None)], "result string, incumbent_brand string")
    got = {tuple(r) for r in audit.verdict_summary(cases).collect()}
    assert got == {("No Errors", "HD", 3, 0.75), ("Net Rate Issue", None, 1, 0.25)}
    assert audit.verdict_summary(cases.limit(0)).isEmpty()
