"""Request fields: against SQL, and code descriptions on made-up rows."""

import pytest
from pyspark.sql import functions as F

from renewscope import jobs
from renewscope.plans import request_fields, requests, sql
from renewscope.sources.tables import read_table
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
@pytest.mark.parametrize("name", ["driver_fields", "vehicle_fields", "describe_drivers", "describe_ownership"])
def test_same_as_sql(spark, name, which, request):
    base = request.getfixturevalue(which)
    assert assert_same_rows(getattr(jobs, name)(spark, base), sql.load(name), base) > 0


def test_codes_in_words(spark):
    # Made-up declarations; the last driver and van use codes that no list has.
    rows = [(1, "request", [(1, "003", "A", "O", "F_uk_iam"), (2, "5_dr_female", "B", "U", "0_PW"), (3, "003 ", "a", None, "F")], ("H_sibling", "1_leased_private")),
            (2, "request", None, ("1_leased_private", "h")), (3, "result", None, ("1", "1"))]
    log = spark.createDataFrame(rows, "message_id long, message_kind string, drivers array<struct<driver_no:int, title:string, marital_status:string, "
                                      "relationship:string, licence_type:string>>, vehicle struct<ownership:string, keeper:string>")
    drivers = {tuple(r)[1:] for r in request_fields.describe_drivers(log).collect()}
    assert drivers == {(1, "Mr", "Seperated", "Son/Daughter", "Full UK - IAM"),
                       (2, "Dr- Female", "Civil Partnered", "Other / No Relation", "Provisional International"), (3, None, None, None, None)}
    vans = {tuple(r) for r in request_fields.describe_ownership(log).collect()}
    assert vans == {(1, "H_FS", "Brother / Sister", "1_LP", "Leased - private"), (2, "4_LP", "Leased - private", None, None)}


def test_requests_carry_the_fields(spark, sf_mid):
    t = jobs._t(spark, sf_mid)
    docs = requests.build_requests(t, F.lit("2024-06-01").cast("timestamp"), jobs.newest_day(t.rating_message))
    holder = "/request/drivers/policyholder/"
    paths = {"racking": "/request/van/equipment/internalRacking", "named": "/request/van/ncd/namedDriverYears",
             "home": holder + "household/homeOwner", "years": holder + "household/yearsAtAddress",
             "declined": holder + "policyDeclined", "main": holder + "mainUser"}
    got = {r.invite_submission: r for r in docs.select(
        "invite_submission", *[F.xpath_string("body", F.lit(p)).alias(k) for k, p in paths.items()]).collect()}
    vans = {r.invite_submission: r for r in jobs.vehicle_fields(spark, sf_mid).collect()}
    checked = 0
    for d in jobs.driver_fields(spark, sf_mid).filter("driver_no = 1").collect():
        r, van = got.get(d.invite_submission), vans.get(d.invite_submission)
        if r and van:
            checked += 1
            assert (r.racking, r.named) == (str(van.internal_racking).lower(), str(van.named_driver_years))
            assert (r.home, r.years, r.declined, r.main) == (
                str(d.homeowner).lower(), str(d.years_at_address), str(d.policy_declined).lower(), str(d.main_user).lower())
    assert checked


def test_bad_dates_by_day(spark, odd_dir):
    parsed = jobs.parse_driver_dates(spark, odd_dir).collect()
    days = jobs.bad_dates_by_day(spark, odd_dir).collect()
    assert sum(d.bad_dates for d in days) == sum(r.bad_dates for r in parsed)
    assert sum(d.drivers for d in days) == len(parsed)
    assert len(days) == read_table(spark, odd_dir, "rating_message").filter(
        "message_kind = 'request' AND size(drivers) > 0").select("date_created").distinct().count()
