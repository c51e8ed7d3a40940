"""How many renewals the price audit reaches, and where the others drop out.

Every source says something about a submission: a request was logged, a reply
came, a pair was priced.  These marks are stacked and combined in one
aggregate per submission, so an invite meets them in a single join and counts
once however many requests, files or pairs it has.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewscope.plans.risk import describes_renewal

STAGES = ("addressed", "matched", "replied", "valid_reply", "priced")


def _marks(df: DataFrame, submission: str, brand: Column | None = None, **marks: Column) -> DataFrame:
    columns = {"brand": brand if brand is not None else F.lit(None).cast("string")}
    columns |= {m: marks.get(m, F.lit(False)) for m in ("replied", "valid_reply", "priced")}
    return df.select(F.col(submission).alias("submission"), *[c.alias(n) for n, c in columns.items()])


def submission_marks(rating_message: DataFrame, parsed: DataFrame, seen: DataFrame) -> DataFrame:
    """Per submission: the brands with a usable rating request, and the stages its replies reached."""
    marks = [_marks(rating_message.filter(describes_renewal()), "quote_reference", F.col("brand")),
             _marks(parsed, "rn_submission", replied=F.lit(True), valid_reply=F.col("valid")),
             _marks(seen.filter("rn_date_created IS NOT NULL AND nb_date_created IS NOT NULL"),
                    "rn_submission", priced=F.lit(True))]
    return (reduce(DataFrame.unionByName, marks).groupBy("submission")
            .agg(F.collect_set("brand").alias("brands"),
                 *[F.max(m).alias(m) for m in ("replied", "valid_reply", "priced")]))


def audit_funnel(invites: DataFrame, address_history: DataFrame, rating_message: DataFrame,
                 parsed: DataFrame, seen: DataFrame) -> DataFrame:
    """Invites per day, and how many have an address, a rating request, a reply, a valid one, and prices.

    ``invites`` has one row per policy number, ``parsed`` is the summary of the
    reply files and ``seen`` the pairs with the days of their first prices.
    """
    addresses = address_history.groupBy("policy_number").agg(F.min("createtime").alias("first_address"))
    marks = submission_marks(rating_message, parsed, seen)
    rows = (invites.select("policy_number", "submission_number", "invite_timestamp",
                           F.col("brand").alias("invite_brand"))
            .join(addresses, "policy_number", "left")
            .join(marks, F.col("submission_number") == F.col("submission"), "left"))
    reached = {"addressed": F.col("first_address") <= F.col("invite_timestamp"),
               "matched": F.array_contains("brands", F.col("invite_brand"))}
    return (rows.groupBy(F.to_date("invite_timestamp").alias("invite_date"))
            .agg(F.count("*").alias("invites"),
                 *[F.count_if(reached.get(s, F.col(s))).alias(s) for s in STAGES]))
