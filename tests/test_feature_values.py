"""Feature values of quotes made up for these tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from renewscope import jobs
from renewscope.plans import features

DAY = dt.date(2024, 3, 1)


def quotes(spark, folder: str, column: str, items: list[dict]):
    """One quote whose list ``column`` holds ``items``; fields left out are NULL."""
    kind = jobs._t(spark, folder).pricing_message.schema[column].dataType
    rows = [tuple(i.get(f) for f in kind.elementType.names) for i in items]
    df = spark.createDataFrame([(rows,)], f"{column} {kind.simpleString()}")
    return df.select(F.lit("S1").alias("submissionnumber"), F.lit(DAY).alias("date_created"),
                     F.lit("c1").alias("correlation_id"), F.lit(DAY).alias("effectivedate"), column)


def test_offers_go_to_their_slots(spark, sf_small):
    got = features.offer_pivot(quotes(spark, sf_small, "offers", [
        {"scheme": "VAN11", "is_incumbent": "N", "net": Decimal(100), "rated_area": "A"},
        {"scheme": "VAN11", "is_incumbent": "N", "net": Decimal(1)},  # a second offer in the slot
        {"scheme": "VAN12", "is_incumbent": "Y", "new_details": "Y", "net": Decimal(200)},
        {"scheme": "VAN31", "is_incumbent": "Y", "new_details": "L", "net": Decimal(300)},
        {"scheme": "VAN32", "is_incumbent": "Y", "new_details": "P", "commission": Decimal(7)},
    ]))
    row = got.first()
    assert len(got.columns) == 2 + 71
    assert (row.van11_net, row.van11_rated_area) == (100, "A")
    assert (row.incumbent_scheme, row.incumbent_net, row.van12_net) == ("VAN12", 200, None)
    assert (row.last_annualised_net, row.previous_year_commission) == (300, 7)
    assert row.van21_net is None


def test_drivers_are_counted_and_averaged(spark):
    main = {"driver_no": 1, "dateofbirth": dt.date(1980, 3, 1), "ukresidencydate": dt.date(2014, 3, 2),
            "licencetype": "F_FM", "licenceyears": 25, "licencemonths": 250, "employmenttype_full": "E",
            "employmenttype_part": "S", "medicalcondition": "99_NO", "accessothervehicles": "N"}
    child = {"driver_no": 2, "dateofbirth": dt.date(2004, 3, 2), "ukresidencydate": dt.date(2004, 3, 2),
             "licencetype": "P_PU", "licenceyears": 1, "licencemonths": 12, "relationshiptoproposer": "O",
             "employmenttype_full": "F", "medicalcondition": "01", "accessothervehicles": "O"}
    texts = ("relationshiptoproposer", "accessothervehicles", "medicalcondition", "nonmotorconvictions",
             "licencetype", "passplusind", "employmenttype_full", "employersbusiness_full",
             "occupationcode_full", "employmenttype_part")
    schema = ("driver_no int, dateofbirth date, ukresidencydate date, licenceyears int, licencemonths int, "
              + ", ".join(f"{t} string" for t in texts))
    names = [c.split()[0] for c in schema.split(", ")]
    drivers = spark.createDataFrame([tuple(d.get(n) for n in names) for d in (main, child)], schema)
    key = [F.lit("S1").alias("submissionnumber"), F.lit(DAY).alias("date_created"), F.lit("c1").alias("correlation_id")]
    row = features.driver_features(drivers.select(*key, F.lit(DAY).alias("effectivedate"), "*")).first()
    assert (row.age, row.agemin, row.agemax, row.agemean) == (44, 19, 44, 31.5)
    assert (row.ukresidentyears, row.ukresidentfrombirth, row.ukresidentfrombirthmean) == (9, "N", 0.5)
    assert (row.licenceyears, row.licencemonths, row.licenceyearsmin) == (20, 240, 1)
    assert (row.licencetypefulluk, row.licencetypeprovisional, row.licencetypefullnonuk) == (1, 1, 0)
    assert (row.drivertotal, row.driverchildren, row.driverparents) == (2, 1, 0)
    assert (row.employmenttypetotale, row.employmenttypetotals, row.employmenttypetotalf) == (1, 1, 1)
    assert (row.employmenttypeparttime, row.medicalconditiontotal, row.accessothervehiclestotal) == (1, 1, 1)


def test_convictions_are_counted_by_age_and_class(spark, sf_small):
    row = features.conviction_features(quotes(spark, sf_small, "convictions", [
        {"driver_no": 1, "code": "SP30", "conviction_date": dt.date(2023, 9, 1)},
        {"driver_no": 2, "code": "DR10", "conviction_date": dt.date(2021, 3, 1)},
        {"driver_no": 1, "code": "IN10", "conviction_date": dt.date(2010, 3, 1)},
    ])).first()
    assert (row.convictionl1y, row.convictionmdl1y, row.convictionadl1y) == (1, 1, 0)
    assert (row.convictionl5y, row.convictionmdl5y, row.convictionadl5y) == (2, 1, 1)
    assert row.convictiontotal == 3
    assert (row.convictiondangerous, row.convictioninsurance) == (1, 1)
    assert (row.convictionmonthssince, row.convictionadmonthssince) == (6, 36)


def test_details_reach_the_feature_table(spark, sf_small):
    got = jobs.quote_features(spark, sf_small)
    assert {*features.POLICY_DETAILS, *features.VEHICLE_DETAILS} <= set(got.columns)
    details = jobs._t(spark, sf_small).pricing_detail.select(
        F.col("message_id").alias("request_id"), F.col("policy.accountnumber").alias("account"),
        F.col("vehicle.noofseats").alias("seats"))
    both = got.join(details, "request_id", "left")
    assert both.where("accountnumber IS NOT NULL AND noofseats IS NOT NULL").count() > 0
    assert both.where("NOT (accountnumber <=> account AND noofseats <=> seats)").count() == 0
