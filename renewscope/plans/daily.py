"""The daily audit run for one run date.

Stages, in order, each writing only what belongs to the run date:

1. cohort: invites renewing 28 days after the run date, published as a table
   and a dated CSV report; an empty cohort stops the run;
2. requests: the cohort's re-quote requests, stored as documents of the day;
3. pairing: pairs of renewal and new-business submissions from the replies,
   with the rejected files listed apart;
4. price audit: the case breakdown report;
5. reconciliation: the data-issues report.

Later stages read what earlier ones wrote, which also cuts the lineage.  A
ledger keeps which stages are finished and what they read.  So a run that
failed goes on with the failed stage, and after a change of an input table
only the stages run again that depend on it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from renewscope.operators.joins import shuffle_join
from renewscope.plans import audit, cohort, features, pairing, reconcile, requests
from renewscope.session import materialize, stored
from renewscope.sources import documents, keyed, sinks
from renewscope.sources.ledger import Ledger, Result, combined, files_fingerprint
from renewscope.sources.tables import Tables

# Renewal lead time of the daily cohort.
RENEWAL_LEAD_DAYS = 28

# Hash groups of submissions in a day's documents: about one file each.
DOCUMENT_GROUPS = 16

PAIRS = "rn_submission string, nb_submission string, rn_date_created date, nb_date_created date"


@dataclass(frozen=True)
class Run:
    """One run date with its input tables and output folder."""

    t: Tables
    day: dt.date
    out: str

    def publish(self, df: DataFrame, name: str) -> DataFrame:
        """Store ``df`` as a table of the day and read it back."""
        sinks.publish_table(df, f"{self.out}/tables", name, self.day)
        return self.published(name)

    def published(self, name: str) -> DataFrame:
        return sinks.read_published(self.t.spark, f"{self.out}/tables", name, self.day)

    def report(self, df: DataFrame, name: str, order_by: str) -> str:
        return sinks.write_report(df, f"{self.out}/reports", name, self.day, order_by)


def run_cohort(run: Run) -> list[Result]:
    renew = run.day + dt.timedelta(days=RENEWAL_LEAD_DAYS)
    base = run.publish(cohort.invite_base(run.t, renew, renew), "invite_base")
    return [("cohort", base.count(), run.report(base, "invite_base", "policy_number"))]


def run_requests(run: Run) -> list[Result]:
    midnight = dt.datetime.combine(run.day, dt.time())
    built = requests.build_requests(run.t, midnight, F.lit(run.day), cohort=run.published("invite_base"))
    folder = f"{run.out}/documents"
    keyed.write_day(requests.request_documents(built), folder, run.day, "submission", DOCUMENT_GROUPS)
    return [("requests", sinks.read_day(run.t.spark, folder, run.day).count(), folder)]


def run_pairing(run: Run) -> list[Result]:
    invites = pairing.invite_submissions(run.t.fact_quote, run.t.dim_context)
    parsed = materialize(documents.parse_responses(run.t.quote_response))
    pairs, rejects = pairing.pair_submissions(parsed, invites, F.lit(run.day))
    pairs_path = run.report(pairs, "pairs", "rn_submission")
    rejects_path = run.report(rejects, "rejected_responses", "file_name")
    pairs = run.t.spark.read.option("header", True).schema(PAIRS).csv(pairs_path)
    run.publish(pairing.first_seen_dates(pairs, run.t.pricing_message), "pairs_first_seen")
    return [("pairing", pairs.count(), pairs_path), ("rejects", rejects.count(), rejects_path)]


def run_price_audit(run: Run) -> list[Result]:
    t, seen = run.t, run.published("pairs_first_seen")
    located = pairing.locate_messages(pairing.stack_sides(seen), t.pricing_message, t.rating_message)
    chosen = materialize(features.chosen_quotes(located))
    entities = stored(features.quote_entities(chosen, t.pricing_message, t.rating_message, t.pricing_detail),
                      "entities")
    feats = run.publish(features.quote_features(entities), "quote_features")
    cases = run.publish(audit.case_breakdown(seen, feats, t.pricing_message), "case_breakdown")
    return [("price audit", cases.count(), run.report(cases, "case_breakdown", "rn_submission"))]


def run_reconciliation(run: Run) -> list[Result]:
    t = run.t
    sides = materialize(reconcile.side_requests(run.published("pairs_first_seen"), t.pricing_message))
    rn, nb = reconcile.side_frames(sides, t.pricing_message, t.rating_message, t.pricing_detail,
                                   keep=lambda rows: stored(rows, "sides"))
    issues = run.publish(reconcile.data_issues(rn, nb, F.lit(run.day)), "data_issues")
    return [("reconciliation", issues.count(), run.report(issues, "data_issues", "rn_submission"))]


@dataclass(frozen=True)
class Stage:
    """A step of the run, the tables it reads, and the stages whose results it reads."""

    name: str
    work: Callable[[Run], list[Result]]
    tables: tuple[str, ...]
    after: tuple[str, ...] = ()


WAREHOUSE = ("fact_quote", "dim_policy", "dim_product", "dim_context", "dim_cost_type", "address_history")
LOGS = ("pricing_message", "rating_message")
STAGES = (
    Stage("cohort", run_cohort, WAREHOUSE),
    Stage("requests", run_requests, (*LOGS, "code_list"), ("cohort",)),
    Stage("pairing", run_pairing, ("quote_response", "fact_quote", "dim_context", "pricing_message")),
    Stage("price_audit", run_price_audit, (*LOGS, "pricing_detail"), ("pairing",)),
    Stage("reconciliation", run_reconciliation, (*LOGS, "pricing_detail"), ("pairing",)),
)


def daily_audit_run(t: Tables, run_date: dt.date, out_dir: str, stages: tuple[Stage, ...] = STAGES) -> list[Result]:
    """Run every stage of ``run_date`` that isn't finished yet; returns (stage, rows, path) of all."""
    run = Run(t, run_date, out_dir.rstrip("/"))
    ledger = Ledger(t.spark, f"{run.out}/ledger/run_date={run_date:%Y-%m-%d}")
    inputs: dict[str, str] = {}
    reads: dict[str, str] = {}
    done: list[Result] = []
    for stage in stages:
        for name in stage.tables:
            inputs[name] = inputs.get(name) or files_fingerprint(t.spark, t.path(name))
        reads[stage.name] = combined([stage.name, *(inputs[n] for n in stage.tables), *(reads[n] for n in stage.after)])
        results = ledger.results(stage.name, reads[stage.name])
        if results is None:
            results = stage.work(run)
            ledger.enter(stage.name, reads[stage.name], results)
        done += results
        if stage.name == "cohort" and not results[0][1]:
            return [*done, ("stopped: empty cohort", 0, results[0][2])]
    return done


def default_run_date(t: Tables) -> dt.date:
    """Run date whose cohort holds the newest policy-system van invite's renewal."""
    ctx = t.dim_context.filter(cohort.is_invite() & (F.col("source_system") == cohort.POLICY_SYSTEM))
    prod = t.dim_product.filter(F.col("lob") == cohort.VAN_LOB).select("product_key")
    lines = t.fact_quote.join(ctx.select("context_key"), "context_key").join(prod, "product_key")
    terms = t.dim_policy.select("policy_key", "cover_start_date_key")
    newest = (shuffle_join(lines, terms, "policy_key")
              .agg(F.max_by("cover_start_date_key", "quote_timestamp")).first()[0])
    renewal = dt.datetime.strptime(str(newest), "%Y%m%d").date()
    return renewal - dt.timedelta(days=RENEWAL_LEAD_DAYS)


def run_summary(spark: SparkSession, run_date: dt.date, stages) -> DataFrame:
    return spark.createDataFrame([(run_date, s, n, p) for s, n, p in stages],
                                 "run_date date, stage string, n_rows bigint, path string")
