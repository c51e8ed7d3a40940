"""Quote features: whole-log features against oracle SQL, and the wide
feature table against a brute-force reading of the nested rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from renewscope import jobs
from renewscope.plans import features, sql
from tests.oracle import assert_same_rows

EXACT = ["quote_offers", "commission_pivot", "selected_offer", "credit_features",
         "completed_years"]


@pytest.mark.parametrize("name", EXACT)
def test_matches_reference_sql(spark, sf_mid, name):
    df = getattr(jobs, name)(spark, sf_mid)
    assert assert_same_rows(df, sql.load(name), sf_mid) > 0


@pytest.mark.parametrize("name", EXACT)
def test_odd_tables(spark, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    assert_same_rows(df, sql.load(name), odd_dir)


def test_postcode_region(spark):
    rows = [("e1 0zz",), ("EH1 0ZZ",), ("ZZ1 0ZZ",), (None,), ("B1 1AA",), ("bt7",)]
    df = spark.createDataFrame(rows, "pc string")
    got = [r[0] for r in df.select(features.postcode_region(F.col("pc"))).collect()]
    assert got == ["London", "Scotland", None, None, "West Midlands", "Northern Ireland"]


def test_vulnerable_rules(spark):
    # age, occupation, credit match, score, payment type, years resident
    rows = [(70, None, "L", 500, 1, 30, 1), (30, "42D", "L", 500, 1, 30, 1),
            (30, None, "L", 99, 3, 30, 1), (30, None, "L", 99, 1, 30, 0),
            (25, None, "X", None, 1, 30, 1), (24, None, "X", None, 1, 30, 0),
            (40, None, "L", 149, 1, 5, 1), (40, None, "L", 500, 1, 5, 0)]
    df = spark.createDataFrame(rows, "a int, o string, m string, s int, p int, r int, want int")
    got = df.select(features.vulnerable_flag(F.col("a"), F.col("o"), F.col("m"), F.col("s"),
                                             F.col("p"), F.col("r")).alias("v"), "want")
    assert all(r.v == r.want for r in got.collect())


def _months_floor(eff, event):
    m = (eff.year - event.year) * 12 + eff.month - event.month
    if eff.day < event.day and not (_last_day(eff) and _last_day(event)):
        m -= 1
    return m


def _last_day(d):
    return (d + dt.timedelta(days=1)).month != d.month


def _add_years(d, n):
    try:
        return d.replace(year=d.year + n)
    except ValueError:
        return d.replace(year=d.year + n, day=28)


def test_claim_features_brute_force(spark, sf_mid):
    ent = jobs.quote_entities(spark, sf_mid).cache()
    got = {(r.date_created, r.correlation_id): r
           for r in features.claim_features(ent).collect()}
    n = 0
    for q in ent.select(*features.QUOTE_KEY, "effectivedate", "claims").collect():
        claims = [c for c in (q.claims or [])]
        if not claims:
            assert (q.date_created, q.correlation_id) not in got
            continue
        r = got[(q.date_created, q.correlation_id)]
        eff = q.effectivedate
        for y in (1, 5):
            inside = [c for c in claims if c.claim_date is not None and eff is not None
                      and _add_years(c.claim_date, y) >= eff]
            assert r[f"claiml{y}y"] == len(inside)
            assert r[f"claimmdl{y}y"] == sum(1 for c in inside if c.driver_no == 1)
            assert r[f"claimfaultl{y}y"] == sum(1 for c in inside if c.at_fault == "Y")
        months = [_months_floor(eff, c.claim_date) for c in claims
                  if c.claim_date is not None and eff is not None]
        assert r.claimmonthssince == (min(months) if months else None)
        n += 1
    assert n > 0


def test_credit_value_beyond_an_integer_counts_as_missing(spark):
    row = """SELECT DATE'2024-01-01' AS date_created, 'c' AS correlation_id, 'request' AS message_kind,
             array(named_struct('type', 'Credit', 'key', 'Score', 'value', '99999999999'),
                   named_struct('type', 'Credit', 'key', 'IDScore', 'value', ' 12 ')) AS enrichment"""
    got = features.credit_features(spark.sql(row)).first()
    assert (got.score, got.id_score, got.credit_match) == (None, 12, "L")
