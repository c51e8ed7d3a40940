"""Runnable jobs: each takes a session and the folder holding the input tables.

These are the entry points a scheduler or notebook calls.  Every job reads
the whole tables it names and returns a lazy DataFrame; nothing is collected.
Parameters that the daily run passes (dates, thresholds) have defaults that
cover the whole history, or are derived from the logs themselves.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from renewscope.operators.joins import shuffle_join
from renewscope.plans import audit, cohort, coverage, daily, features, pairing, price_reports, \
    readiness, reconcile, request_fields, requests, risk
from renewscope.session import materialize, shared_folder, stored
from renewscope.streaming import arrivals
from renewscope.sources import documents
from renewscope.sources import codes, keyed
from renewscope.sources.tables import Tables


def _t(spark: SparkSession, base: str) -> Tables:
    return Tables(spark, base)


# Policy-warehouse cohorts -------------------------------------------------

def renewal_invites(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return cohort.renewal_invites(t.fact_quote, t.dim_context)


def bound_transactions(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return cohort.bound_transactions(t.fact_quote, t.dim_context)


def first_invite(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return cohort.first_invite(t.fact_quote, t.dim_context, t.dim_policy)


def last_bound_transaction(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return cohort.last_bound_transaction(t.fact_quote, t.dim_context, t.dim_policy)


def live_policies(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return cohort.live_policies(t.fact_transaction, t.dim_context)


def next_term_invite(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return cohort.next_term_invite(t.dim_policy, t.fact_quote, t.dim_context)


def address_asof(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return cohort.address_asof(t.fact_quote, t.dim_context, t.dim_policy, t.address_history)


def price_components(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return cohort.price_components(t.fact_quote, t.dim_context, t.dim_cost_type)


def quote_star(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return cohort.quote_star(t.fact_quote, t.dim_policy, t.dim_product, t.dim_context,
                             t.dim_cost_type)


def invite_base(spark: SparkSession, base: str, renewal_from=None, renewal_to=None) -> DataFrame:
    return cohort.invite_base(_t(spark, base), renewal_from, renewal_to)


def renewal_breakdown(spark: SparkSession, base: str) -> DataFrame:
    return cohort.renewal_breakdown(_t(spark, base))


# Risk rebuild from the rating and pricing logs ---------------------------

def newest_day(df: DataFrame):
    """Newest filing day of a log, as a scalar subquery (the default run date)."""
    return df.agg(F.max("date_created")).scalar()


def match_request(spark: SparkSession, base: str) -> DataFrame:
    return risk.matched_requests(_t(spark, base)).drop("brand", "date_created")


def match_pricing_request(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return risk.match_pricing_request(risk.matched_requests(t), t.pricing_message)


def granted_excess(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return risk.granted_excess(risk.matched_requests(t), t.rating_message)


def vehicle_risk(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return risk.vehicle_risk(risk.matched_requests(t), t.rating_message)


def main_user(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return risk.main_user(risk.matched_requests(t), t.rating_message)


def driver_risk(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return risk.driver_risk(risk.matched_requests(t), t.rating_message)


def driver_convictions(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return risk.driver_convictions(risk.matched_requests(t), t.rating_message)


def driver_occupations(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return risk.driver_occupations(risk.matched_requests(t), t.rating_message)


def vehicle_modifications(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return risk.vehicle_modifications(risk.matched_requests(t), t.rating_message)


def recent_claims(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    t = _t(spark, base)
    as_of = F.lit(as_of) if as_of is not None else newest_day(t.rating_message)
    return risk.recent_claims(risk.matched_requests(t), t.rating_message, as_of)


def match_pricing_driver(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return risk.match_pricing_driver(risk.matched_requests(t), t.rating_message,
                                     t.pricing_message)


def parse_driver_dates(spark: SparkSession, base: str) -> DataFrame:
    return risk.parse_driver_dates(_t(spark, base).rating_message).drop("date_created")


def recode_vehicle(spark: SparkSession, base: str) -> DataFrame:
    return risk.recode_vehicle(_t(spark, base).rating_message)


def clean_conviction_codes(spark: SparkSession, base: str) -> DataFrame:
    return risk.clean_conviction_codes(_t(spark, base).rating_message)


def describe_convictions(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return risk.describe_convictions(t.rating_message, t.code_list)


def driver_fields(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return request_fields.driver_fields(risk.matched_requests(t), t.rating_message)


def vehicle_fields(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    matched = risk.matched_requests(t)
    return request_fields.vehicle_fields(matched, t.rating_message,
                                         risk.match_pricing_request(matched, t.pricing_message),
                                         t.pricing_detail)


def describe_drivers(spark: SparkSession, base: str) -> DataFrame:
    return request_fields.describe_drivers(_t(spark, base).rating_message)


def describe_ownership(spark: SparkSession, base: str) -> DataFrame:
    return request_fields.describe_ownership(_t(spark, base).rating_message)


def bad_dates_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Unparseable driver dates per filing day of the rating log."""
    return risk.bad_dates_by_day(risk.parse_driver_dates(_t(spark, base).rating_message))


def split_drivers(spark: SparkSession, base: str) -> DataFrame:
    return risk.split_drivers(_t(spark, base).rating_message)


def load_code_table(spark: SparkSession, base: str) -> DataFrame:
    return codes.load_code_table(_t(spark, base).code_list)


# Re-quote replies and pairing ---------------------------------------------

def newest_invite_day(t: Tables):
    """Newest renewal-invite day in the warehouse (default run date of pairing)."""
    lines = cohort.invite_lines(t.fact_quote, t.dim_context)
    return lines.agg(F.max(F.to_date("quote_timestamp"))).scalar()


def parse_responses(spark: SparkSession, base: str) -> DataFrame:
    return documents.parse_responses(_t(spark, base).quote_response)


def normalize_ids(spark: SparkSession, base: str) -> DataFrame:
    return documents.normalize_ids(_t(spark, base).quote_response)


def pairs_and_rejects(spark: SparkSession, base: str, run_date=None):
    return _pairs_and_rejects(_t(spark, base), run_date)


def _pairs_and_rejects(t: Tables, run_date=None):
    day = F.lit(run_date) if run_date is not None else newest_invite_day(t)
    invites = pairing.invite_submissions(t.fact_quote, t.dim_context)
    parsed = materialize(documents.parse_responses(t.quote_response))
    return pairing.pair_submissions(parsed, invites, day)


def pair_submissions(spark: SparkSession, base: str) -> DataFrame:
    return pairs_and_rejects(spark, base)[0]


def first_seen_dates(spark: SparkSession, base: str) -> DataFrame:
    return _first_seen(_t(spark, base))


def _first_seen(t: Tables) -> DataFrame:
    """Pairs dated by first appearance; small, reused by every later step, so kept."""
    return materialize(pairing.first_seen_dates(_pairs_and_rejects(t)[0], t.pricing_message))


def stack_sides(spark: SparkSession, base: str) -> DataFrame:
    return pairing.stack_sides(first_seen_dates(spark, base))


def correlate_messages(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return pairing.correlate_messages(pairing.stack_sides(_first_seen(t)), t.pricing_message,
                                      t.rating_message)


def brand_quote(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return pairing.brand_quote(t.quote_response, t.fact_quote, t.dim_product, t.dim_context)


def audit_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Renewals per invite day, and how many of them each stage of the audit reaches."""
    t = _t(spark, base)
    parsed = materialize(documents.parse_responses(t.quote_response))
    invites = pairing.invite_submissions(t.fact_quote, t.dim_context)
    pairs, _ = pairing.pair_submissions(parsed, invites, newest_invite_day(t))
    return coverage.audit_funnel(cohort.van_invites(t), t.address_history, t.rating_message, parsed,
                                 pairing.first_seen_dates(pairs, t.pricing_message))


# Price reports -------------------------------------------------------------------

def renewal_price_change(spark: SparkSession, base: str) -> DataFrame:
    """Sold and invited price of every renewing term, and whether it renewed."""
    t = _t(spark, base)
    return price_reports.renewal_price_change(t.dim_policy, t.fact_quote, t.dim_context, t.dim_cost_type)


def scheme_price_gap(spark: SparkSession, base: str) -> DataFrame:
    """Renewal against new-business prices per month and insurer scheme."""
    t = _t(spark, base)
    return price_reports.scheme_price_gap(reconcile.side_requests(_first_seen(t), t.pricing_message),
                                          t.pricing_message)


def _pair_prices(t: Tables) -> DataFrame:
    return price_reports.pair_prices(reconcile.side_requests(_first_seen(t), t.pricing_message),
                                     t.pricing_message)


def overpaid_renewals(spark: SparkSession, base: str) -> DataFrame:
    """Accepted renewals that cost more than the same customer's new-business quote."""
    t = _t(spark, base)
    return price_reports.overpaid_renewals(_pair_prices(t), t.fact_quote, t.dim_context, t.dim_policy)


def gap_causes(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Risk differences that go with dearer renewals."""
    t, rn, nb = _sides(spark, base)
    sides = shuffle_join(rn.select(*reconcile.PAIR_DATES, "rn_id"), nb.select(*reconcile.PAIR, "nb_id"), reconcile.PAIR)
    return price_reports.gap_causes(reconcile.issue_summary(rn, nb, _as_of(t, as_of)),
                                    price_reports.pair_prices(sides, t.pricing_message))


def repriced_quotes(spark: SparkSession, base: str) -> DataFrame:
    """Price movements of quotes that were priced more than once."""
    return price_reports.repriced_quotes(_t(spark, base).pricing_message)


# Quote features -------------------------------------------------------------

def quote_offers(spark: SparkSession, base: str) -> DataFrame:
    return features.quote_offers(_t(spark, base).pricing_message)


def commission_pivot(spark: SparkSession, base: str) -> DataFrame:
    return features.commission_pivot(_t(spark, base).pricing_message)


def selected_offer(spark: SparkSession, base: str) -> DataFrame:
    return features.selected_offer(_t(spark, base).pricing_message)


def credit_features(spark: SparkSession, base: str) -> DataFrame:
    return features.credit_features(_t(spark, base).pricing_message)


def completed_years(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return features.completed_years_by_driver(t.pricing_message, t.rating_message)


def quote_entities(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return _entities(t, _first_seen(t))


def _entities(t: Tables, seen: DataFrame) -> DataFrame:
    """Nested entities of every quote the pairs' correlation chose, stored whole."""
    return stored(_entities_read(t, seen), "entities")


def _entities_read(t: Tables, seen: DataFrame) -> DataFrame:
    """The same entities, not stored: a job that uses few of their columns shuffles only those."""
    return _entities_of(t, pairing.stack_sides(seen))


def _entities_of(t: Tables, stacked: DataFrame, narrowed=lambda log: log) -> DataFrame:
    """Entities of the quotes of ``stacked``, read from the pricing log as ``narrowed`` leaves it."""
    located = pairing.locate_messages(stacked, t.pricing_message, t.rating_message)
    chosen = materialize(features.chosen_quotes(located))
    return features.quote_entities(chosen, narrowed(t.pricing_message), t.rating_message, t.pricing_detail)


def offer_pivot(spark: SparkSession, base: str) -> DataFrame:
    return features.offer_pivot(quote_entities(spark, base))


def driver_features(spark: SparkSession, base: str) -> DataFrame:
    return features.driver_features(features.quote_drivers(quote_entities(spark, base)))


def claim_features(spark: SparkSession, base: str) -> DataFrame:
    return features.claim_features(quote_entities(spark, base))


def conviction_features(spark: SparkSession, base: str) -> DataFrame:
    return features.conviction_features(quote_entities(spark, base))


def quote_features(spark: SparkSession, base: str) -> DataFrame:
    return features.quote_features(quote_entities(spark, base))


def _audit_inputs(spark: SparkSession, base: str):
    """Tables, dated pairs and the price features of their renewal quotes, each built once per job.

    New-business prices come from the log itself, so those quotes need no features.
    """
    t = _t(spark, base)
    pairs = _first_seen(t)
    renewals = pairing.stack_sides(pairs).filter(F.col("side") == "RN")
    feats = stored(audit.price_features(features.quote_features(_entities_of(t, renewals, audit.priced_log))), "features")
    return t, pairs, feats


def postcode_region(spark: SparkSession, base: str) -> DataFrame:
    """Region of every priced quote's vehicle postcode."""
    req = features.requests(_t(spark, base).pricing_message)
    pc = F.col("vehicle.postcodefull")
    return req.select(*features.QUOTE_KEY, "message_id", pc.alias("postcodefull"),
                      features.postcode_area(pc).alias("postcode_area"),
                      features.postcode_region(pc).alias("region"))


def vulnerable_flag(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    f = features.quote_features(_entities_read(t, _first_seen(t)))
    return f.select("submissionnumber", *features.QUOTE_KEY, "age", "occupationcode",
                    "credit_match", "credit_score", "insurancepaymenttype",
                    "ukresidentyears", "vulnerable")


# Price audit ------------------------------------------------------------------

def invited_price(spark: SparkSession, base: str) -> DataFrame:
    t, pairs, feats = _audit_inputs(spark, base)
    return audit.invited_price(pairs.select("rn_submission").distinct(),
                               audit.renewal_features(feats))


def cheapest_offer(spark: SparkSession, base: str) -> DataFrame:
    t, pairs, feats = _audit_inputs(spark, base)
    return audit.cheapest_offer(pairs.select("rn_submission").distinct(),
                                audit.renewal_features(feats))


def best_nb_offer(spark: SparkSession, base: str) -> DataFrame:
    t, pairs, feats = _audit_inputs(spark, base)
    return audit.best_nb_offer(pairs, t.pricing_message, audit.renewal_features(feats))


def case_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """Flagship: prices, comparison flags and verdict for every pair."""
    t, pairs, feats = _audit_inputs(spark, base)
    return audit.case_breakdown(pairs, feats, t.pricing_message)


def verdict_summary(spark: SparkSession, base: str) -> DataFrame:
    """Pairs per verdict and incumbent brand."""
    return audit.verdict_summary(case_breakdown(spark, base))


def price_verdict(spark: SparkSession, base: str) -> DataFrame:
    df = case_breakdown(spark, base)
    return df.select("rn_submission", "nb_submission", "pncd", "cheapest_selected",
                     "inv_net_lt_nb_net", "inv_net_le_nb_net", "inv_comm_eq_nb_comm",
                     "inv_comm_lt_nb_comm", "inv_comm_gt_nb_comm", "inv_gross_le_nb_gross",
                     "result")


# Reconciliation -----------------------------------------------------------------

def _sides(spark: SparkSession, base: str, parts=lambda rows: rows):
    """Both sides of every pair, built once and kept for all diffs of a job.

    A job that reads little of them names those ``parts``, so that no more is shuffled and stored.
    """
    t = _t(spark, base)
    sides = materialize(reconcile.side_requests(_first_seen(t), t.pricing_message))
    return t, *reconcile.side_frames(sides, t.pricing_message, t.rating_message, t.pricing_detail,
                                     keep=lambda rows: stored(parts(rows), "sides"))


def _as_of(t: Tables, as_of):
    return F.lit(as_of) if as_of is not None else newest_day(t.pricing_message)


def diff_policy(spark: SparkSession, base: str) -> DataFrame:
    t, rn, nb = _sides(spark, base)
    return reconcile.diff_policy(rn, nb)


def diff_drivers(spark: SparkSession, base: str) -> DataFrame:
    t, rn, nb = _sides(spark, base)
    return reconcile.diff_drivers(rn, nb)


def diff_counts(spark: SparkSession, base: str) -> DataFrame:
    t, rn, nb = _sides(spark, base, reconcile.counted_parts)
    return reconcile.diff_counts(rn, nb)


def diff_claims(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    t, rn, nb = _sides(spark, base)
    return reconcile.diff_claims(rn, nb, _as_of(t, as_of))


def diff_convictions(spark: SparkSession, base: str) -> DataFrame:
    t, rn, nb = _sides(spark, base)
    return reconcile.diff_convictions(rn, nb)


def issue_summary(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    t, rn, nb = _sides(spark, base)
    return reconcile.issue_summary(rn, nb, _as_of(t, as_of))


def data_issues(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Reconciliation report: field-level differences per pair."""
    t, rn, nb = _sides(spark, base)
    return reconcile.data_issues(rn, nb, _as_of(t, as_of))


# Log readiness ----------------------------------------------------------------------

def readiness_check(spark: SparkSession, base: str, since=None) -> DataFrame:
    """Default ``since``: midnight of the newest pricing-log filing day."""
    t = _t(spark, base)
    ts = F.lit(since) if since is not None else newest_day(t.pricing_message).cast("timestamp")
    return readiness.readiness_check({"rating_message": t.rating_message,
                                      "pricing_message": t.pricing_message}, ts)


def late_messages(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return readiness.late_messages({"rating_message": t.rating_message,
                                    "pricing_message": t.pricing_message})


def pricing_log_arrivals(spark: SparkSession, base: str, work_dir: str | None = None) -> DataFrame:
    """Stream the pricing log to its end and report arrivals per day and kind.

    The stream's checkpoint and partial counts live under ``work_dir``, by
    default the session's checkpoint folder.  A later call with the same folder
    reads only files that are new.
    """
    work = work_dir or shared_folder(spark)
    return arrivals.pricing_log_arrivals(spark, f"{base.rstrip('/')}/pricing_message.parquet",
                                         work)


# Re-quote requests ---------------------------------------------------------------------

def _run_ts(t: Tables):
    """Default run time: midnight after the newest invite day."""
    return F.date_add(newest_invite_day(t), 1).cast("timestamp")


def nest_risk(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return requests.nested_requests(t, newest_day(t.rating_message))


def stamp_requests(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return requests.stamp_requests(requests.nested_requests(t, newest_day(t.rating_message)),
                                   _run_ts(t))


def prune_empty(spark: SparkSession, base: str) -> DataFrame:
    return requests.prune_empty(stamp_requests(spark, base))


def render_requests(spark: SparkSession, base: str) -> DataFrame:
    return requests.render_requests(prune_empty(spark, base))


def build_requests(spark: SparkSession, base: str) -> DataFrame:
    """Re-quote request documents for every cohort invite."""
    t = _t(spark, base)
    return requests.build_requests(t, _run_ts(t), newest_day(t.rating_message))


def store_request_documents(spark: SparkSession, base: str, folder: str | None = None,
                            run_date=None) -> DataFrame:
    """Store the day's request and response documents by submission; returns what the day holds.

    ``sources.keyed.find_key`` finds one submission's documents again.
    """
    t = _t(spark, base)
    day = run_date or dt.date.fromisoformat(str(newest_invite_day_value(t)))
    folder = folder or f"{shared_folder(spark)}/documents-{uuid.uuid4().hex}"
    docs = requests.request_documents(build_requests(spark, base)).unionByName(
        documents.reply_documents(t.quote_response))
    keyed.write_day(docs, folder, day, "submission", daily.DOCUMENT_GROUPS)
    return spark.read.parquet(folder).filter(F.col("run_date") == F.lit(day)).drop("key_group")


def store_message_logs(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Store both message logs by filing day and submission; returns what each day holds."""
    t = _t(spark, base)
    run = uuid.uuid4().hex
    folder = folder or f"{shared_folder(spark)}/logs-{run}"
    names = ("rating_message", "pricing_message")
    buckets = keyed.log_buckets(spark, folder, [t.path(name) for name in names])
    stored_logs = {}
    for name in names:
        log = keyed.LogTable(spark, f"{name}_{run}", f"{folder}/{name}", t.table(name), buckets)
        log.load(t.table(name))
        stored_logs[name] = log.read()
    return keyed.log_summary(stored_logs)


def newest_invite_day_value(t: Tables):
    lines = cohort.invite_lines(t.fact_quote, t.dim_context)
    return lines.agg(F.max(F.to_date("quote_timestamp"))).first()[0]


def daily_audit_run(spark: SparkSession, base: str, run_date=None,
                    out_dir: str | None = None) -> DataFrame:
    """Run the whole audit for one date; returns the stage summary."""
    t = _t(spark, base)
    day = run_date or daily.default_run_date(t)
    out = out_dir or f"{shared_folder(spark)}/audit-{uuid.uuid4().hex}"
    return daily.run_summary(spark, day, daily.daily_audit_run(t, day, out))
