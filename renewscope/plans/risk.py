"""Risk rebuild: find each cohort invite's rating request and read its details.

The rating log holds the risk as the customer declared it (vehicle, no-claims,
drivers, occupations, claims, convictions), one row per message with child
records as lists.  The pricing log holds derived risk.  Matching runs on slim
columns (ids, keys, timestamps); the nested details of the few chosen
messages are fetched afterwards by ``message_id``, so wide rows never pass
through a shuffle-heavy ranking.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewscope.functions.dates import parse_day_first
from renewscope.functions.text import clean_conviction_code
from renewscope.operators.asof import gap_seconds, nearest
from renewscope.operators.top1 import nulls_last, top1
from renewscope.plans.cohort import invite_lines
from renewscope.sources.codes import code_lookup, load_code_table
from renewscope.sources.tables import Tables

# Rating transactions that only add a temporary driver or vehicle; they do
# not describe the renewing risk.
TEMPORARY_TRANSACTIONS = ("TempAddVehicleAdd", "TempAddDriverAdd")

# Preference among requests logged at the same distance from the invite.
TRANSACTION_PREFERENCE = ("Renewal", "QuoteDetail", "MTA")

# Days under which a claim counts as recent (five years).
RECENT_CLAIM_DAYS = 1826


def describes_renewal() -> Column:
    """Predicate on the rating log: requests that can describe a renewing risk."""
    return ((F.col("message_kind") == "request") & F.col("tran_name").isNotNull()
            & ~F.col("tran_name").isin(*TEMPORARY_TRANSACTIONS))


def _tran_rank(c: Column) -> Column:
    rank = F.lit(len(TRANSACTION_PREFERENCE))
    for i, name in reversed(list(enumerate(TRANSACTION_PREFERENCE))):
        rank = F.when(c == name, F.lit(i)).otherwise(rank)
    return rank


def cohort_invites(t: Tables) -> DataFrame:
    """First invite per policy number, with the brand of its product."""
    lines = (invite_lines(t.fact_quote, t.dim_context)
             .select("policy_key", "product_key", "submission_number", "quote_timestamp"))
    per_term = top1(lines, ["policy_key"],
                    [F.col("quote_timestamp"), *nulls_last(F.col("submission_number")),
                     F.col("product_key")])
    terms = t.dim_policy.select("policy_key", "policy_number")
    first = top1(per_term.join(terms, "policy_key"), ["policy_number"],
                 [F.col("quote_timestamp"), *nulls_last(F.col("submission_number")),
                  F.col("policy_key"), F.col("product_key")])
    prod = t.dim_product.select("product_key", "brand")
    return (first.join(prod, "product_key", "left")
                 .select("policy_number", F.col("submission_number").alias("invite_submission"),
                         F.col("quote_timestamp").alias("invite_timestamp"), "brand"))


def match_request(invites: DataFrame, rating_message: DataFrame) -> DataFrame:
    """Nearest rating request at or before each invite, same submission and brand.

    A later request is a fallback only (its gap counts as 9,999,999 s).
    Equal gaps prefer Renewal, QuoteDetail, MTA, then others, then the
    smallest message id.
    """
    req = (rating_message.filter(describes_renewal())
           .select(F.col("quote_reference").alias("__ref"), F.col("brand").alias("__brand"),
                   "message_id", "insert_timestamp", "tran_name", "date_created"))
    on = (invites["invite_submission"] == req["__ref"]) & (invites["brand"] == req["__brand"])
    inv = invites.select("policy_number", "invite_submission", "invite_timestamp", "brand")
    m = nearest(inv, req, on, ["policy_number"],
                gap_seconds(F.col("insert_timestamp"), F.col("invite_timestamp")),
                tie_break=[_tran_rank(F.col("tran_name")), F.col("message_id")])
    return m.select("policy_number", "invite_submission", "message_id", "insert_timestamp",
                    "tran_name", "gap_seconds", "brand", "date_created")


def matched_requests(t: Tables) -> DataFrame:
    """The rating request chosen for every cohort invite (slim columns)."""
    return match_request(cohort_invites(t), t.rating_message)


def matched_details(matched: DataFrame, rating_message: DataFrame, *cols: str) -> DataFrame:
    """Nested columns of the matched messages, fetched by id (and filing date)."""
    m = matched.select("invite_submission", "message_id", "date_created")
    return m.join(rating_message.select("message_id", "date_created", *cols),
                  ["message_id", "date_created"])


def match_pricing_request(matched: DataFrame, pricing_message: DataFrame,
                          *more: str) -> DataFrame:
    """Nearest pricing request logged at or after each matched rating request."""
    req = (pricing_message.filter(F.col("message_kind") == "request")
           .select(F.col("quote_reference").alias("__ref"),
                   F.col("message_id").alias("pricing_message_id"),
                   F.col("insert_timestamp").alias("__pts"),
                   F.col("policy.originalchanneltype").alias("originalchanneltype"),
                   *[F.col(f"policy.{c}").alias(c) for c in more],
                   F.col("policy.noofdriversinfamily").alias("noofdriversinfamily")))
    m = matched.select("invite_submission", F.col("message_id").alias("rating_message_id"),
                       F.col("insert_timestamp").alias("__rts"))
    out = nearest(m, req, m["invite_submission"] == req["__ref"], ["invite_submission"],
                  gap_seconds(F.col("__rts"), F.col("__pts")),
                  tie_break=[F.col("pricing_message_id")])
    return out.select("invite_submission", "rating_message_id", "pricing_message_id",
                      "gap_seconds", "originalchanneltype", "noofdriversinfamily", *more)


def granted_excess(matched: DataFrame, rating_message: DataFrame) -> DataFrame:
    """Vehicle 1's voluntary excess from the rating result answering each request.

    The result has the same submission, transaction and brand and is the
    nearest one logged at or after the request.  No result, no vehicle-1
    element or a NULL value all mean 0.
    """
    res = (rating_message.filter(F.col("message_kind") == "result")
           .select(F.col("quote_reference").alias("__ref"), F.col("tran_name").alias("__tran"),
                   F.col("brand").alias("__brand"),
                   F.col("message_id").alias("result_message_id"),
                   F.col("insert_timestamp").alias("__res_ts"), "excess"))
    m = matched.select("invite_submission", "message_id", "tran_name", "brand",
                       "insert_timestamp").distinct()
    on = ((m["invite_submission"] == res["__ref"]) & (m["tran_name"] == res["__tran"])
          & (m["brand"] == res["__brand"]))
    out = nearest(m, res, on, ["invite_submission", "message_id"],
                  gap_seconds(F.col("insert_timestamp"), F.col("__res_ts")),
                  tie_break=[F.col("result_message_id")], how="left")
    vehicle1 = F.filter("excess", lambda e: e["vehicle_no"] == 1)
    excess = F.coalesce(F.get(vehicle1, 0)["voluntary_excess"], F.lit(0))
    return out.select("invite_submission", "result_message_id",
                      excess.cast("int").alias("voluntary_excess")).distinct()


VEHICLE_RISK_FIELDS = ("model_code", "registration", "body_type", "first_reg_year", "engine_cc",
                       "value", "purchase_date", "annual_mileage", "gross_weight")


def vehicle_risk(matched: DataFrame, rating_message: DataFrame) -> DataFrame:
    """Vehicle, no-claims, use, security and cover of each matched request, flat."""
    d = matched_details(matched, rating_message, "vehicle", "ncd", "use_code",
                        "security_code", "cover_code")
    d = d.filter(F.col("vehicle").isNotNull() & F.col("ncd").isNotNull())
    return d.select("invite_submission", "message_id",
                    *[F.col(f"vehicle.{f}").alias(f) for f in VEHICLE_RISK_FIELDS],
                    F.col("ncd.claimed_years").alias("claimed_years"),
                    F.col("ncd.years_earned").alias("years_earned"),
                    "use_code", "security_code", "cover_code")


def main_user(matched: DataFrame, rating_message: DataFrame) -> DataFrame:
    """Main user(s) of the vehicle: frequency M, process type (NULL as 00) not 04."""
    d = matched_details(matched, rating_message, "driven_by")
    e = d.select("invite_submission", "message_id", F.explode("driven_by").alias("e"))
    keep = (F.col("e.frequency") == "M") & (F.coalesce(F.col("e.process_type"), F.lit("00")) != "04")
    return e.filter(keep).select("invite_submission", "message_id",
                                 F.col("e.driver_no").alias("driver_no"))


DRIVER_RISK_FIELDS = ("driver_no", "title", "first_name", "last_name", "licence_type",
                      "licence_date", "birth_date", "marital_status", "relationship", "medical")


def driver_risk(matched: DataFrame, rating_message: DataFrame) -> DataFrame:
    """Drivers of each matched request that declare at least one occupation."""
    d = matched_details(matched, rating_message, "drivers", "occupations")
    occupied = F.transform(F.coalesce("occupations", F.array()), lambda o: o["driver_no"])
    e = d.select("invite_submission", "message_id", occupied.alias("__occ"),
                 F.explode("drivers").alias("e"))
    e = e.filter(F.array_contains("__occ", F.col("e.driver_no")))
    return e.select("invite_submission", "message_id",
                    *[F.col(f"e.{f}").alias(f) for f in DRIVER_RISK_FIELDS])


def driver_convictions(matched: DataFrame, rating_message: DataFrame) -> DataFrame:
    """Convictions with a code on each matched request, by driver."""
    d = matched_details(matched, rating_message, "convictions")
    e = d.select("invite_submission", "message_id", F.explode("convictions").alias("e"))
    return (e.filter(F.col("e.code").isNotNull())
             .select("invite_submission", "message_id",
                     *[F.col(f"e.{f}").alias(f) for f in
                       ("driver_no", "conviction_date", "code", "points", "ban_length")]))


def driver_occupations(matched: DataFrame, rating_message: DataFrame) -> DataFrame:
    """Every occupation of each driver; the full-time one is primary."""
    d = matched_details(matched, rating_message, "occupations")
    e = d.select("invite_submission", "message_id", F.explode("occupations").alias("e"))
    primary = F.coalesce(F.col("e.full_time") == "Y", F.lit(False))
    return e.select("invite_submission", "message_id", F.col("e.driver_no").alias("driver_no"),
                    primary.alias("is_primary"),
                    F.col("e.employment_type").alias("employment_type"),
                    F.col("e.occupation_code").alias("occupation_code"),
                    F.col("e.business_code").alias("business_code"))


def vehicle_modifications(matched: DataFrame, rating_message: DataFrame) -> DataFrame:
    """Declared modification codes, numbered from 1 in list order."""
    d = matched_details(matched, rating_message, "modifications")
    e = d.select("invite_submission", "message_id", F.posexplode("modifications"))
    return e.select("invite_submission", "message_id", (F.col("pos") + 1).alias("position"),
                    F.col("col").alias("code"))


def recent_claims(matched: DataFrame, rating_message: DataFrame, as_of: Column) -> DataFrame:
    """Claims under five years old at ``as_of`` (future dates count).

    Undated or unparseable claims are dropped; a missing cost is 0.
    """
    d = matched_details(matched, rating_message, "claims")
    e = d.select("invite_submission", F.explode("claims").alias("e"))
    e = e.withColumn("claim_date", parse_day_first(F.col("e.claim_date")))
    e = e.filter(F.col("claim_date").isNotNull()
                 & (F.datediff(as_of, F.col("claim_date")) < RECENT_CLAIM_DAYS))
    return e.select("invite_submission", F.col("e.driver_no").alias("driver_no"), "claim_date",
                    F.col("e.claim_type").alias("claim_type"),
                    F.coalesce(F.col("e.cost"), F.lit(0).cast("decimal(12,2)")).alias("cost"),
                    F.coalesce(F.col("e.at_fault") == "Y", F.lit(False)).alias("at_fault"),
                    F.coalesce(F.col("e.ncd_lost") == "Y", F.lit(False)).alias("ncd_lost"))


def rating_requests(rating_message: DataFrame) -> DataFrame:
    return rating_message.filter(F.col("message_kind") == "request")


def parse_driver_dates(rating_message: DataFrame) -> DataFrame:
    """Birth, licence and residency dates of every requested driver, parsed day-first."""
    e = rating_requests(rating_message).select(
        "message_id", "date_created", F.explode("drivers").alias("e"))
    fields = ("birth_date", "licence_date", "residency_date")
    parsed = {f: parse_day_first(F.col(f"e.{f}")) for f in fields}
    bad = sum((F.when(F.col(f"e.{f}").isNotNull() & parsed[f].isNull(), 1).otherwise(0)
               for f in fields), F.lit(0))
    return e.select("message_id", F.col("e.driver_no").alias("driver_no"),
                    *[parsed[f].alias(f) for f in fields], bad.cast("int").alias("bad_dates"),
                    "date_created")


def bad_dates_by_day(parsed: DataFrame) -> DataFrame:
    """Count of unparseable driver dates per filing day (a data-quality report)."""
    return (parsed.groupBy("date_created")
                  .agg(F.sum("bad_dates").cast("bigint").alias("bad_dates"),
                       F.count(F.lit(1)).alias("drivers")))


def recode_vehicle(rating_message: DataFrame) -> DataFrame:
    """Cover, payment and yes/no vehicle fields as the request encodes them."""
    r = rating_requests(rating_message)
    cover = (F.when(F.col("cover_code") == "01", "comprehensive")
              .when(F.col("cover_code") == "02", "tpft")
              .when(F.col("cover_code") == "03", "thirdParty"))

    def flag(c: Column, value: str) -> Column:
        return F.coalesce(c == value, F.lit(False))

    weight = F.col("vehicle.gross_weight")
    return r.select(
        "message_id", cover.alias("cover"),
        F.when(F.col("instalments_requested") == "Y", "3").otherwise("1").alias("payment_type"),
        flag(F.col("vehicle.drive_side"), "R").alias("right_hand_drive"),
        flag(F.col("ncd.country_earned"), "GB").alias("uk_ncd"),
        flag(F.col("vehicle.tracker"), "Y").alias("tracker"),
        flag(F.col("vehicle.trailer"), "Y").alias("trailer"),
        flag(F.col("hazardous_goods"), "Y").alias("hazardous_goods"),
        F.coalesce(F.col("vehicle.personal_import") != "N", F.lit(True)).alias("personal_import"),
        F.when(weight.isNull() | F.isnan(weight), F.lit(10.0)).otherwise(weight)
        .alias("gross_weight"))


def rating_convictions(rating_message: DataFrame) -> DataFrame:
    return rating_requests(rating_message).select("message_id", F.explode("convictions").alias("e"))


def clean_conviction_codes(rating_message: DataFrame) -> DataFrame:
    """Every requested conviction with its code cut before a dash suffix."""
    e = rating_convictions(rating_message)
    return e.select("message_id", F.col("e.driver_no").alias("driver_no"),
                    F.col("e.code").alias("code"),
                    clean_conviction_code(F.col("e.code")).alias("code_clean"))


def describe_convictions(rating_message: DataFrame, code_list: DataFrame) -> DataFrame:
    """Every requested conviction with its code-list description (NULL if unknown)."""
    codes = code_lookup(load_code_table(code_list), "conviction") \
        .withColumnRenamed("code", "code_clean")
    c = clean_conviction_codes(rating_message)
    return c.join(codes, "code_clean", "left").select("message_id", "driver_no", "code_clean",
                                                      "description")


def split_drivers(rating_message: DataFrame) -> DataFrame:
    """One element per driver number; proposer (1) apart from additional drivers.

    The first element of a driver number in list order counts.  Requests
    without a proposer have no rows.
    """
    e = rating_requests(rating_message).select("message_id", F.posexplode("drivers"))
    e = e.select("message_id", "pos", F.col("col.driver_no").alias("driver_no"),
                 F.col("col.first_name").alias("first_name"),
                 F.col("col.last_name").alias("last_name"),
                 F.col("col.birth_date").alias("birth_date"))
    first = top1(e, ["message_id", "driver_no"], [F.col("pos")],
                 payload=["first_name", "last_name", "birth_date"])
    has_proposer = first.filter(F.col("driver_no") == 1).select("message_id")
    return (first.join(has_proposer, "message_id", "left_semi")
                 .select("message_id", "driver_no",
                         F.when(F.col("driver_no") == 1, "proposer").otherwise("additional")
                         .alias("role"), "first_name", "last_name", "birth_date"))


def match_pricing_driver(matched: DataFrame, rating_message: DataFrame,
                         pricing_message: DataFrame) -> DataFrame:
    """One pricing-log driver row per matched quote and driver.

    The audit ranks candidate pricing requests by **descending** gap from the
    rating request (wrong-side requests count 9,999,999 s, so they come
    first); ties go to the smallest message id.  Other-vehicle use defaults
    to ``no``; its NCD is the rating request's claimed years only for owners
    of another car or van.
    """
    d = matched_details(matched, rating_message, "drivers", "ncd", "insert_timestamp")
    drivers = (d.select("invite_submission", "message_id", "insert_timestamp",
                        F.col("ncd.claimed_years").alias("claimed_years"),
                        F.explode("drivers").alias("e"))
                .select("invite_submission", "message_id", "insert_timestamp", "claimed_years",
                        F.col("e.driver_no").alias("driver_no"))
                .dropDuplicates(["invite_submission", "driver_no"]))
    pd_ = (pricing_message.filter(F.col("message_kind") == "request")
           .select(F.col("quote_reference").alias("__ref"),
                   F.col("message_id").alias("pricing_message_id"),
                   F.col("insert_timestamp").alias("__pts"), F.explode("drivers").alias("p"))
           .select("__ref", "pricing_message_id", "__pts",
                   F.col("p.driver_no").alias("__dno"),
                   F.col("p.licencetype").alias("licence_type"),
                   F.col("p.accessothervehicles").alias("__access")))
    on = ((drivers["invite_submission"] == pd_["__ref"])
          & (drivers["driver_no"] == pd_["__dno"]))
    out = nearest(drivers, pd_, on, ["invite_submission", "driver_no"],
                  gap_seconds(F.col("insert_timestamp"), F.col("__pts")),
                  tie_break=[F.col("pricing_message_id")], farthest=True)
    owns = F.col("__access").isin("own_another_car", "own_van")
    return out.select("invite_submission", "driver_no", "pricing_message_id", "gap_seconds",
                      "licence_type",
                      F.coalesce(F.col("__access"), F.lit("no")).alias("use_other_vehicle"),
                      F.when(owns, F.col("claimed_years")).alias("ncd_other_vehicle"))
