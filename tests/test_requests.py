"""Request documents: pruning rules, deterministic stamps and a render round trip."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from renewscope import jobs
from renewscope.operators.nested import prune_column
from renewscope.plans import requests


def test_prune_rules(spark):
    schema = ("r struct<a:string, b:string, kids:array<struct<x:string, y:string>>, "
              "address:struct<line1:string, line2:string>, empty:struct<p:string>>")
    rows = [(("?", "keep", [("nan", " "), ("1", None)], ("", None), (" ",)),)]
    df = spark.createDataFrame(rows, schema)
    dtype = df.schema["r"].dataType
    out = df.select(prune_column(F.col("r"), dtype, ["line2"]).alias("r")).first().r
    assert out.a is None and out.b == "keep"
    assert len(out.kids) == 1 and out.kids[0].x == "1"
    assert out.address.line1 is None and out.address.line2 == ""
    assert out.empty is None


def test_request_ids_are_deterministic(spark):
    df = spark.createDataFrame([("0000000123",), ("0000000124",)], "s string")
    ts = F.lit(dt.datetime(2024, 6, 1)).cast("timestamp")
    a = [r[0] for r in df.select(requests.request_id(ts, F.col("s"))).collect()]
    b = [r[0] for r in df.select(requests.request_id(ts, F.col("s"))).collect()]
    assert a == b and a[0] != a[1] and len(a[0]) == 36 and a[0].count("-") == 4


def test_render_round_trip(spark, sf_mid):
    t = jobs._t(spark, sf_mid)
    nested = requests.nested_requests(t, jobs.newest_day(t.rating_message)).cache()
    docs = requests.render_requests(requests.prune_empty(
        requests.stamp_requests(nested, dt.datetime(2024, 6, 1))))
    back = docs.select(
        "invite_submission",
        F.xpath_int("body", F.lit("count(/request/drivers/additionalDriver)")).alias("ad"),
        F.xpath_int("body", F.lit("count(//claim)")).alias("claims"),
        F.xpath_int("body", F.lit("count(/request/van/modification)")).alias("mods"),
        F.xpath_string("body", F.lit("/request/drivers/policyholder/driverNumber")).alias("md"))
    want = nested.select(
        "invite_submission",
        F.size(F.coalesce("drivers.additionalDriver", F.array())).alias("ad"),
        (F.coalesce(F.size("drivers.policyholder.claims.claim"), F.lit(0)).cast("int")
         + F.coalesce(F.aggregate(F.coalesce("drivers.additionalDriver", F.array()), F.lit(0),
                                  lambda acc, d: acc + F.coalesce(F.size(d["claims"]["claim"]),
                                                                  F.lit(0))), F.lit(0)))
        .alias("claims"),
        F.coalesce(F.size("van.modification"), F.lit(0)).alias("mods"))
    got = {r.invite_submission: (r.ad, r.claims, r.mods, r.md) for r in back.collect()}
    exp = {r.invite_submission: (r.ad, max(r.claims, 0), max(r.mods, 0), "1")
           for r in want.collect()}
    assert got == exp and len(got) > 0


def test_all_modifications_stay(spark, sf_mid):
    t = jobs._t(spark, sf_mid)
    nested = requests.nested_requests(t, jobs.newest_day(t.rating_message))
    mods = jobs.vehicle_modifications(spark, sf_mid).groupBy("invite_submission").count()
    j = nested.join(mods, "invite_submission").select(
        "count", F.coalesce(F.size("van.modification"), F.lit(-1)).alias("n")).collect()
    assert all(r.n == r["count"] for r in j)
    assert max(r["count"] for r in j) > 7


def test_claims_follow_driver_number(spark, sf_mid):
    t = jobs._t(spark, sf_mid)
    nested = requests.nested_requests(t, jobs.newest_day(t.rating_message))
    extra = nested.select("invite_submission", F.explode("drivers.additionalDriver").alias("d"))
    per = extra.select("invite_submission", F.col("d.driverNumber").alias("driver_no"),
                       F.coalesce(F.size("d.claims.claim"), F.lit(0)).alias("n"))
    claims = jobs.recent_claims(spark, sf_mid).groupBy("invite_submission", "driver_no").count()
    j = per.join(claims, ["invite_submission", "driver_no"], "left").collect()
    assert all(r.n == max(r["count"] or 0, 0) or (r.n == -1 and not r["count"]) for r in j)


def test_owner_and_keeper_codes(spark):
    df = spark.createDataFrame([("1",), ("1_leased_private",), ("H_sibling",), ("unlisted",), (None,)], "v string")
    got = df.select(requests.recode(df.v, requests.OWNER_CODES), requests.recode(df.v, requests.KEEPER_CODES)).collect()
    assert [tuple(r) for r in got] == [("1_PR", "1_PR"), ("4_LP", "1_LP"), ("H_FS", "H_FS"), (None, None), (None, None)]
