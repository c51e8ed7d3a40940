"""Driver, household and van fields of re-quote requests, and what declared codes mean.

Every field is an expression over one message row or one element of its lists,
so describing codes takes no join; only the matching of requests shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewscope.functions.dates import parse_day_first
from renewscope.plans.code_names import KEEPER_CODES, LICENCE_TYPES, MARITAL_STATUSES, OWNER_CODES, \
    OWNERS, RELATIONSHIPS, TITLES, recode
from renewscope.plans.risk import matched_details, rating_requests


def is_yes(c: Column, yes: str | int = "Y") -> Column:
    """Whether a value is exactly ``yes``; false for NULL."""
    return F.coalesce(c == yes, F.lit(False))


def medical_code(medical: Column) -> Column:
    """Only an explicit ``N`` declares no condition."""
    return F.when(medical == "N", "99_NO").otherwise("99_D0")


def main_user_numbers(driven_by: Column) -> Column:
    """Driver numbers of a van's main users: frequency M, process type (NULL as 00) not 04."""
    main = F.filter(driven_by, lambda d: (d["frequency"] == "M")
                    & (F.coalesce(d["process_type"], F.lit("00")) != "04"))
    return F.coalesce(F.transform(main, lambda d: d["driver_no"]), F.array().cast("array<int>"))


def driver_fields(matched: DataFrame, rating_message: DataFrame) -> DataFrame:
    """Driver and household details of every driver with a declared occupation.

    ``any_children`` is true for exactly one child, as requests define it.
    Household fields are those of the proposer and repeat for each driver.
    """
    d = matched_details(matched, rating_message, "drivers", "occupations", "driven_by",
                        "homeowner", "children", "years_at_address")
    occupied = F.transform("occupations", lambda o: o["driver_no"])
    e = d.select("invite_submission", "message_id", "homeowner", "children", "years_at_address",
                 occupied.alias("occupied"), main_user_numbers(F.col("driven_by")).alias("main_users"),
                 F.explode("drivers").alias("e")).filter(F.array_contains("occupied", F.col("e.driver_no")))
    return e.select(
        "invite_submission", "message_id", F.col("e.driver_no").alias("driver_no"),
        *[parse_day_first(F.col(f"e.{f}")).alias(f) for f in ("birth_date", "licence_date", "residency_date")],
        medical_code(F.col("e.medical")).alias("medical_code"),
        is_yes(F.col("e.policy_cancelled")).alias("policy_declined"),
        is_yes(F.col("e.non_motoring_conviction")).alias("non_motoring_conviction"),
        is_yes(F.col("homeowner")).alias("homeowner"),
        is_yes(F.col("children"), 1).alias("any_children"),
        F.coalesce("years_at_address", F.lit(0)).alias("years_at_address"),
        F.coalesce(F.array_contains("main_users", F.col("e.driver_no")), F.lit(False)).alias("main_user"))


def vehicle_fields(matched: DataFrame, rating_message: DataFrame, pricing_match: DataFrame,
                   pricing_detail: DataFrame) -> DataFrame:
    """Equipment, no-claims and household details of every matched van.

    Equipment is known from the matched pricing request only; without its
    details it counts as absent.  A driver counts as named as soon as years
    earned are declared, 0 included.
    """
    declared = matched_details(matched.select("invite_submission", "message_id", "date_created").distinct(),
                               rating_message, "vehicle", "ncd", "household_vehicles")
    declared = (declared.filter(F.col("vehicle").isNotNull() & F.col("ncd").isNotNull())
                .withColumnRenamed("message_id", "rating_message_id").drop("date_created"))
    equipment = pricing_detail.select(F.col("message_id").alias("pricing_message_id"),
                                      F.col("vehicle").alias("equipment"))
    v = (pricing_match.select("invite_submission", "rating_message_id", "pricing_message_id")
         .join(declared, ["invite_submission", "rating_message_id"])
         .join(equipment, "pricing_message_id", "left"))
    return v.select(
        "invite_submission", "rating_message_id",
        is_yes(F.col("equipment.internalrackingshelving")).alias("internal_racking"),
        is_yes(F.col("equipment.refrigerated")).alias("refrigerated"),
        is_yes(F.col("equipment.signwritten")).alias("sign_written"),
        is_yes(F.col("ncd.protection_required")).alias("ncd_protected"),
        F.col("ncd.years_earned").isNotNull().alias("named_driver"),
        F.coalesce("ncd.years_earned", F.lit(0)).alias("named_driver_years"),
        parse_day_first(F.col("vehicle.purchase_date")).alias("purchase_date"), "household_vehicles")


def describe_drivers(rating_message: DataFrame) -> DataFrame:
    """Title, marital status, relationship and licence of every declared driver in words."""
    e = rating_requests(rating_message).select("message_id", F.explode("drivers").alias("e"))
    return e.select("message_id", F.col("e.driver_no").alias("driver_no"),
                    recode(F.col("e.title"), TITLES).alias("title_description"),
                    recode(F.col("e.marital_status"), MARITAL_STATUSES).alias("marital_description"),
                    recode(F.col("e.relationship"), RELATIONSHIPS).alias("relationship_description"),
                    recode(F.col("e.licence_type"), LICENCE_TYPES).alias("licence_description"))


def describe_ownership(rating_message: DataFrame) -> DataFrame:
    """Request codes of every van's owner and keeper, and who they stand for."""
    r = rating_requests(rating_message).select(
        "message_id", recode(F.col("vehicle.ownership"), OWNER_CODES).alias("owner_code"),
        recode(F.col("vehicle.keeper"), KEEPER_CODES).alias("keeper_code"))
    return r.select("message_id", "owner_code", recode(F.col("owner_code"), OWNERS).alias("owner_description"),
                    "keeper_code", recode(F.col("keeper_code"), OWNERS).alias("keeper_description"))
