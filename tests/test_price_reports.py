"""Coverage and price reports: against SQL, and against plain Python over the pairs."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from renewscope import jobs
from renewscope.plans import cohort, price_reports, reconcile, sql
from renewscope.sources.tables import Tables, read_table
from tests.oracle import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_renewal_price_change(spark, which, request):
    base = request.getfixturevalue(which)
    assert assert_same_rows(jobs.renewal_price_change(spark, base), sql.load("renewal_price_change"), base) > 0


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_scheme_price_gap(spark, which, request):
    base = request.getfixturevalue(which)
    seen = {(r.rn_submission, r.nb_submission): (r.rn_date_created, r.nb_date_created) for r in jobs.first_seen_dates(spark, base).collect()}
    asked = defaultdict(dict)
    for r in read_table(spark, base, "pricing_message").where("message_kind = 'request'").select("message_id", "quote_reference", "date_created", "offers").collect():
        asked[r.quote_reference, r.date_created][r.message_id] = r.offers or []
    wanted = defaultdict(list)
    for (rn, nb), (rn_day, nb_day) in seen.items():
        sides = [asked.get((rn, rn_day)), asked.get((nb, nb_day))]
        if not all(sides):
            continue
        nets = []
        for side in sides:
            lowest = defaultdict(list)
            for o in side[min(side)]:
                if o.new_details == "Y" and None not in (o.scheme, o.net, o.commission) and o.commission <= 9000:
                    lowest[o.scheme].append(o.net)
            nets.append({scheme: min(found) for scheme, found in lowest.items()})
        for scheme in nets[0].keys() & nets[1].keys():
            wanted[rn_day.replace(day=1), scheme].append((nets[0][scheme], nets[1][scheme]))
    expected = {k: (len(v), sum(a > b for a, b in v), sum(a < b for a, b in v), sum(a for a, _ in v), sum(b for _, b in v)) for k, v in wanted.items()}
    assert {(r.month, r.scheme): tuple(r)[2:] for r in jobs.scheme_price_gap(spark, base).collect()} == expected and expected


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_audit_funnel(spark, which, request):
    base = request.getfixturevalue(which)
    invites = cohort.van_invites(Tables(spark, base)).collect()
    addresses = defaultdict(list)
    for r in read_table(spark, base, "address_history").select("policy_number", "createtime").collect():
        addresses[r.policy_number].append(r.createtime)
    requests = {tuple(r) for r in read_table(spark, base, "rating_message").where(
        F.expr("message_kind = 'request' AND tran_name NOT IN ('TempAddVehicleAdd', 'TempAddDriverAdd')")).select("quote_reference", "brand").collect()}
    files = jobs.parse_responses(spark, base).select("rn_submission", "valid").collect()
    priced = {r.rn_submission for r in jobs.first_seen_dates(spark, base).collect() if r.rn_date_created and r.nb_date_created}
    wanted = defaultdict(lambda: [0] * 6)
    for i in invites:
        marks = [True, any(c <= i.invite_timestamp for c in addresses[i.policy_number]), (i.submission_number, i.brand) in requests,
                 any(f.rn_submission == i.submission_number for f in files), any(f.rn_submission == i.submission_number and f.valid for f in files), i.submission_number in priced]
        day = wanted[i.invite_timestamp.date()]
        day[:] = [n + m for n, m in zip(day, marks)]
    got = {r.invite_date: list(r)[1:] for r in jobs.audit_funnel(spark, base).collect()}
    assert got == dict(wanted) and all(isinstance(d, dt.date) for d in got)


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_repriced_quotes(spark, which, request):
    base = request.getfixturevalue(which)
    assert_same_rows(jobs.repriced_quotes(spark, base), sql.load("repriced_quotes"), base)


OFFER = "array<struct<scheme:string, brand:string, new_details:string, is_incumbent:string, net:decimal(12,2), net_pncd:decimal(12,2), commission:decimal(12,2)>>"


def offer(scheme, net, brand="own", details="Y", incumbent="Y", pncd=None, commission=10):
    return scheme, brand, details, incumbent, *[None if v is None else Decimal(v) for v in (net, pncd, commission)]


def test_repriced_quotes_by_hand(spark):
    # Made-up pricings: two at the same time, one without the scheme, one declined, one of another quote.
    rows = [("q", 1, 1, [offer("a", 50), offer("a", 40), offer("b", 9)]), ("q", 2, 3, [offer("a", 70), offer("a", 60)]), ("q", 2, 2, [offer("a", 20)]),
            ("q", 3, 4, [offer("a", 5, commission=9999), offer("a", None), offer(None, 1)]), ("q", 4, 5, None), ("r", 1, 6, [offer("a", 1)])]
    log = spark.createDataFrame([(q, dt.datetime(2024, 1, d), n, "request", o) for q, d, n, o in rows],
                                f"quote_reference string, insert_timestamp timestamp, message_id long, message_kind string, offers {OFFER}")
    got = [tuple(r) for r in price_reports.repriced_quotes(log).collect()]
    assert got == [("q", "a", 3, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2), 40, 60, 20, 60, 20)]


def test_pair_prices_by_hand(spark):
    # Made-up pairs: plain prices, prices with protected no-claims, and one whose brand is not offered again.
    day = dt.date(2024, 1, 1)
    logs = [(1, None, [offer("a", 90), offer("b", 10, brand="other", incumbent="N"), offer("c", 5, details="N")]), (2, None, [offer("a", 80, incumbent="N"), offer("a", 1, commission=None)]),
            (3, "Y", [offer("a", 1, pncd=70), offer("a", 1)]), (4, None, [offer("a", 2, pncd=75)]), (5, None, [offer("a", 9)]), (6, None, [offer("a", 9, brand="new")])]
    log = spark.createDataFrame([(n, day, p, o) for n, p, o in logs], f"message_id long, date_created date, pncd string, offers {OFFER}")
    sides = spark.createDataFrame([("p", "x", day, day, 1, 2), ("q", "y", day, day, 3, 4), ("r", "z", day, day, 5, 6)],
                                  "rn_submission string, nb_submission string, rn_date_created date, nb_date_created date, rn_id long, nb_id long")
    assert {tuple(r) for r in price_reports.pair_prices(sides, log).collect()} == {("p", "x", 90, 80), ("q", "y", 70, 75)}


def test_pair_prices_without_offers(spark):
    # Made-up requests: one without a list of offers, one with a missing offer in it.
    day = dt.date(2024, 1, 1)
    log = spark.createDataFrame([(1, day, None, None), (2, day, None, [offer("a", 8)]), (3, day, None, [None, offer("a", 9)])],
                                f"message_id long, date_created date, pncd string, offers {OFFER}")
    sides = spark.createDataFrame([("p", "x", day, day, 1, 2), ("q", "y", day, day, 3, 2), ("r", "z", day, day, 2, 1)],
                                  "rn_submission string, nb_submission string, rn_date_created date, nb_date_created date, rn_id long, nb_id long")
    assert [tuple(r) for r in price_reports.pair_prices(sides, log).collect()] == [("q", "y", 9, 8)]


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_overpaid_renewals(spark, which, request):
    base = request.getfixturevalue(which)
    prices = {(r.rn_submission, r.nb_submission): (r.renewal_price, r.new_business_price) for r in jobs._pair_prices(Tables(spark, base)).collect()}
    _, lines = duckdb_rows("SELECT policy_key, submission_number, quote_timestamp, sale_flag, context_type = 'Renewal', "
                           "business_subtype IN ('Renewal Invite (Rebroke)', 'Renewal Invite (Non Rebroke)') "
                           "FROM fact_quote JOIN dim_context USING (context_key)", base)
    invited, sold = {}, defaultdict(list)
    for term, submission, at, sale, renewal, invite in lines:
        if renewal and invite and submission:
            invited[term, submission] = min(at, invited.get((term, submission), at))
        if renewal and sale == 1:
            sold[term].append(at)
    first = {}
    by_renewal = defaultdict(list)
    for rn, nb in prices:
        by_renewal[rn].append(nb)
    for (term, rn), at in invited.items():
        for nb in by_renewal[rn]:
            first[term] = min((at, rn, nb), first.get(term, (at, rn, nb)))
    wanted = {}
    for term, (at, rn, nb) in first.items():
        renewal, new = prices[rn, nb]
        accepted = [s for s in sold[term] if s >= at]
        if renewal > new and accepted:
            wanted[term] = (rn, nb, at, min(accepted), renewal, new, renewal - new)
    got = jobs.overpaid_renewals(spark, base).collect()
    assert {r.policy_key: tuple(r)[2:] for r in got} == wanted and len(got) == len(wanted) and prices


def test_gap_causes(spark, sf_mid):
    prices = {(r.rn_submission, r.nb_submission): r.renewal_price > r.new_business_price for r in jobs._pair_prices(Tables(spark, sf_mid)).collect()}
    issues = [r.asDict() for r in jobs.issue_summary(spark, sf_mid).collect()]
    kinds = [k for k in issues[0] if k not in reconcile.PAIR_DATES]
    wanted = {k: [0, 0, 0, 0] for k in [*kinds, "none"]}
    for row in issues:
        pair = row["rn_submission"], row["nb_submission"]
        if pair in prices:
            has = {k: (row[k] or 0) > 0 for k in kinds}
            has["none"] = not any(has.values())
            for k, h in has.items():
                wanted[k][0 if h else 2] += 1
                wanted[k][1 if h else 3] += prices[pair]
    got = {r.issue: list(r)[1:] for r in jobs.gap_causes(spark, sf_mid).collect()}
    assert got == wanted and len(got) == 17 and sum(got["none"]) > 0
