"""Pairing: link each renewal invite to its new-business re-quote.

The re-quote replies name the renewal submission in their file name and the
new-business reference inside the body.  Valid replies for invited
submissions become pairs; both sides are then dated by their first
appearance in the pricing log, stacked so features are computed once per
quote, and correlated with the request, rating and response messages of that
day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewscope.functions.text import renewal_id, response_rn_raw
from renewscope.operators.days import on_days_of
from renewscope.operators.joins import shuffle_join
from renewscope.operators.top1 import top1
from renewscope.plans.cohort import invite_lines
from renewscope.sources.documents import shred_quotes

# The pricing log is trusted from this day on.
LOG_START = dt.date(2021, 12, 1)

PAIR_COLUMNS = ("rn_submission", "nb_submission", "rn_date_created", "nb_date_created")


def invite_submissions(fact_quote: DataFrame, dim_context: DataFrame) -> DataFrame:
    """Distinct submission numbers of renewal-invite quotes."""
    return (invite_lines(fact_quote, dim_context)
            .select(F.col("submission_number").alias("rn_submission"))
            .filter(F.col("rn_submission").isNotNull()).distinct())


def pair_submissions(parsed: DataFrame, invites: DataFrame,
                     run_date: Column) -> tuple[DataFrame, DataFrame]:
    """(pairs, rejects) for one run, from the per-file reply summary.

    ``parsed`` is ``parse_responses`` of the reply files; parsing is the
    costly step, so callers keep its result when they read it more than once.
    Pairs are valid replies whose renewal id is an invite submission, both
    dated ``run_date``.  Rejects list every other file with its reason:
    ``invalid`` (malformed or no ``pncdIndicator``) or ``not an invite``.
    """
    marked = parsed.join(invites.withColumn("__inv", F.lit(True)), "rn_submission", "left")
    pairs = (marked.filter(F.col("valid") & F.col("__inv").isNotNull())
             .select("rn_submission", "nb_submission",
                     run_date.alias("rn_date_created"), run_date.alias("nb_date_created")))
    reason = F.when(~F.col("valid"), "invalid").when(F.col("__inv").isNull(), "not an invite")
    rejects = (marked.select("file_name", "rn_submission", reason.alias("reason"))
               .filter(F.col("reason").isNotNull()))
    return pairs, rejects


def first_seen_dates(pairs: DataFrame, pricing_message: DataFrame,
                     since: dt.date = LOG_START) -> DataFrame:
    """Replace both pair dates with each submission's first pricing-log day.

    Only days on or after ``since`` count; NULL when the submission is unseen.
    The log is cut to the pairs' submissions before it is aggregated.
    """
    ids = (pairs.select(F.col("rn_submission").alias("quote_reference"))
           .union(pairs.select(F.col("nb_submission").alias("quote_reference"))).distinct())
    seen = (pricing_message.filter(F.col("date_created") >= F.lit(since))
            .select("quote_reference", "date_created")
            .join(ids.hint("merge"), "quote_reference", "left_semi")
            .groupBy("quote_reference").agg(F.min("date_created").alias("first_day")))
    rn = seen.select(F.col("quote_reference").alias("rn_submission"),
                     F.col("first_day").alias("rn_date_created"))
    nb = seen.select(F.col("quote_reference").alias("nb_submission"),
                     F.col("first_day").alias("nb_date_created"))
    dated = shuffle_join(pairs.select("rn_submission", "nb_submission"), rn, "rn_submission", "left")
    return shuffle_join(dated, nb, "nb_submission", "left").select(*PAIR_COLUMNS)


def stack_sides(pairs: DataFrame) -> DataFrame:
    """Both sides of every pair as (side, submission, date_created); repeats kept."""
    nb = pairs.select(F.lit("NB").alias("side"), F.col("nb_submission").alias("submission"),
                      F.col("nb_date_created").alias("date_created"))
    rn = pairs.select(F.lit("RN").alias("side"), F.col("rn_submission").alias("submission"),
                      F.col("rn_date_created").alias("date_created"))
    return nb.unionByName(rn)


def correlate_messages(stacked: DataFrame, pricing_message: DataFrame,
                       rating_message: DataFrame) -> DataFrame:
    """Request, rating and response message of each stacked submission and day.

    Requests are pricing requests of the submission filed on the day.  Per
    correlation id: the least request id, the least rating request filed on
    the day or the next, and the least pricing response filed on the day or
    the one before.  The three minima are independent.  A submission with no
    request that day keeps one row of NULLs.
    """
    return locate_messages(stacked, pricing_message, rating_message).drop("rating_day", "response_day")


def locate_messages(stacked: DataFrame, pricing_message: DataFrame,
                    rating_message: DataFrame) -> DataFrame:
    """``correlate_messages`` with the filing days of the rating and response messages.

    A step that reads more of these messages joins on id and day, so that it
    opens the log of those days only.
    """
    subs = stacked.select("submission", "date_created").distinct()
    ids = subs.select(F.col("submission").alias("quote_reference")).distinct()

    def per_day(log: DataFrame, kinds: list[str]) -> DataFrame:
        # Pre-aggregate per (reference, correlation, day, kind) before any band join.
        # Only days within one of a stacked day can matter.
        return (on_days_of(log, subs, "date_created", before=1, after=1)
                .filter(F.col("message_kind").isin(*kinds))
                .select("quote_reference", "correlation_id", "date_created", "message_kind",
                        "message_id")
                .join(ids.hint("merge"), "quote_reference", "left_semi")
                .groupBy("quote_reference", "correlation_id", "date_created", "message_kind")
                .agg(F.min("message_id").alias("message_id")))

    priced = per_day(pricing_message, ["request", "response"])
    req = priced.filter(F.col("message_kind") == "request").select(
        F.col("quote_reference").alias("submission"), "date_created", "correlation_id",
        F.col("message_id").alias("request_id"))
    base = shuffle_join(subs, req, ["submission", "date_created"], "left")

    def banded(log: DataFrame, lo_days: int, hi_days: int, name: str) -> DataFrame:
        m = log.select(F.col("quote_reference").alias("submission"), "correlation_id",
                       F.col("date_created").alias("__d"), "message_id")
        keys = base.select("submission", "date_created", "correlation_id").distinct()
        j = shuffle_join(keys, m, ["submission", "correlation_id"])
        j = j.filter((F.col("__d") >= F.date_add("date_created", lo_days))
                     & (F.col("__d") <= F.date_add("date_created", hi_days)))
        return (j.groupBy("submission", "date_created", "correlation_id")
                 .agg(F.min("message_id").alias(f"{name}_id"),
                      F.min_by("__d", "message_id").alias(f"{name}_day")))

    rating = banded(per_day(rating_message, ["request"]), 0, 1, "rating")
    response = banded(priced.filter(F.col("message_kind") == "response"), -1, 0, "response")
    keys = ["submission", "date_created", "correlation_id"]
    return (shuffle_join(shuffle_join(base, rating, keys, "left"), response, keys, "left")
                .select(*keys, "request_id", "rating_id", "rating_day", "response_id",
                        "response_day"))


def brand_quote(responses: DataFrame, fact_quote: DataFrame, dim_product: DataFrame,
                dim_context: DataFrame) -> DataFrame:
    """The first quote of the invite's own brand in each well-formed reply.

    The invite's brand is the product brand on its invite lines; replies
    whose submission has no invite line, or lines of several brands, are
    skipped.
    """
    lines = (invite_lines(fact_quote, dim_context)
             .join(dim_product.select("product_key", "brand"), "product_key")
             .select(F.col("submission_number").alias("rn_submission"), "brand"))
    brands = (lines.groupBy("rn_submission")
              .agg(F.count_distinct("brand").alias("__n"), F.min("brand").alias("brand"),
                   F.count_if(F.col("brand").isNull()).alias("__nulls"))
              .filter((F.col("__n") == 1) & (F.col("__nulls") == 0))
              .select("rn_submission", "brand"))
    files = responses.select("file_name", "body",
                             renewal_id(response_rn_raw(F.col("file_name"))).alias("rn_submission"))
    files = files.join(brands, "rn_submission")
    quotes = shred_quotes(files.select("file_name", "body"))
    own = quotes.join(files.select("file_name", "brand"), "file_name") \
        .filter(F.col("brand_id") == F.col("brand"))
    first = top1(own, ["file_name"], [F.col("position")],
                 payload=["brand", "position", "quote_reference", "pncd_indicator"])
    return first.select("file_name", "brand", "position", "quote_reference", "pncd_indicator")
