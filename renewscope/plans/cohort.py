"""Renewal cohorts from the policy warehouse.

The warehouse is a star schema: ``fact_quote`` has one row per cost line of a
quote, ``dim_policy`` one row per policy term, and three small, fixed-size
dimensions (product, context, cost type) that Catalyst broadcasts on its own
size check.  ``dim_policy`` and both facts grow with the book and are joined
by shuffle; facts are reduced per term before they meet ``dim_policy``, so a
fleet policy that holds a tenth of all lines costs one row per map task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewscope.functions.dates import key_to_date
from renewscope.operators.top1 import nulls_last, top1
from renewscope.sources.tables import Tables

# Context of a renewal invite: the first renewal offer made to a customer.
INVITE_CONTEXT_TYPE = "Renewal"
INVITE_SUBTYPES = ("Renewal Invite (Rebroke)", "Renewal Invite (Non Rebroke)")

# Transaction reasons that are not real sales: temporary changes and a
# deceased policyholder.
NON_SALE_REASONS = ("Temp_Change", "DeceasedPH", "TemporaryDriver", "TemporaryVehicle")

# Policy-system source and van line of business.
POLICY_SYSTEM = "PC"
VAN_LOB = "CV"

# Price component columns, in report order.
PRICE_COLUMNS = (
    "netpremium", "commission", "ipt", "fee", "ancillary", "interest", "grosspremium",
    "streetprice", "streetprice_ancillary", "streetprice_dd", "streetprice_ancillary_dd",
)
MONEY_SUM = "decimal(22,2)"


def is_invite(context: DataFrame | None = None) -> Column:
    """Predicate on dim_context columns selecting renewal-invite contexts."""
    return ((F.col("context_type") == INVITE_CONTEXT_TYPE)
            & F.col("business_subtype").isin(*INVITE_SUBTYPES))


def is_bound_sale() -> Column:
    """Bound policy-system sale that is not a temporary or deceased change."""
    return ((F.col("sale_flag") == 1) & (F.col("source_system") == POLICY_SYSTEM)
            & F.col("reason").isNotNull() & ~F.col("reason").isin(*NON_SALE_REASONS))


def invite_lines(fact_quote: DataFrame, dim_context: DataFrame) -> DataFrame:
    """Cost lines of renewal-invite quotes, with their context columns."""
    ctx = (dim_context.filter(is_invite())
           .select("context_key", "source_system", "business_subtype"))
    return fact_quote.join(ctx, "context_key")


def renewal_invites(fact_quote: DataFrame, dim_context: DataFrame) -> DataFrame:
    """Distinct renewal-invite quotes (any source system or product)."""
    return (invite_lines(fact_quote, dim_context)
            .select("policy_key", "submission_number", "quote_datekey", "quote_timekey",
                    "quote_timestamp", "source_system", "business_subtype")
            .distinct())


def bound_transactions(fact_quote: DataFrame, dim_context: DataFrame) -> DataFrame:
    """Distinct bound sales from the policy system, temporary changes excluded."""
    ctx = dim_context.select("context_key", "source_system", "reason")
    return (fact_quote.join(ctx, "context_key").filter(is_bound_sale())
            .select("policy_key", "submission_number", "quote_timestamp", "context_key", "reason")
            .distinct())


def _first_line_per_term(lines: DataFrame, latest: bool = False) -> DataFrame:
    """Earliest (or latest) line per policy_key, ties on submission number.

    Earliest breaks ties on the smallest submission number with NULL last;
    latest on the greatest, where NULL is naturally last.
    """
    sub = F.col("submission_number")
    order = [F.col("quote_timestamp"), *(nulls_last(sub) if not latest else [sub])]
    return top1(lines.select("policy_key", "submission_number", "quote_timestamp"),
                ["policy_key"], order, largest=latest)


def _per_policy_number(per_term: DataFrame, dim_policy: DataFrame, latest: bool) -> DataFrame:
    terms = dim_policy.select("policy_key", "policy_number")
    sub = F.col("submission_number")
    order = [F.col("quote_timestamp"), *(nulls_last(sub) if not latest else [sub]),
             F.col("policy_key")]
    return top1(per_term.join(terms, "policy_key"), ["policy_number"], order, largest=latest,
                payload=["policy_key", "submission_number", "quote_timestamp"])


def first_invite(fact_quote: DataFrame, dim_context: DataFrame, dim_policy: DataFrame) -> DataFrame:
    """Earliest renewal invite per policy number.

    Ties go to the smallest submission number (NULL last), then the smallest
    policy key.  Lines whose term is unknown are ignored.
    """
    per_term = _first_line_per_term(invite_lines(fact_quote, dim_context))
    return _per_policy_number(per_term, dim_policy, latest=False)


def last_bound_transaction(fact_quote: DataFrame, dim_context: DataFrame,
                           dim_policy: DataFrame) -> DataFrame:
    """Latest bound sale per policy number (ties: greatest submission, NULL last)."""
    ctx = dim_context.select("context_key", "source_system", "reason")
    bound = fact_quote.join(ctx, "context_key").filter(is_bound_sale())
    per_term = _first_line_per_term(bound, latest=True)
    return _per_policy_number(per_term, dim_policy, latest=True)


def live_policies(fact_transaction: DataFrame, dim_context: DataFrame) -> DataFrame:
    """Terms whose latest policy-system transaction is typed and not a cancellation.

    Ties on the timestamp go to the greatest context key, so a reinstatement
    logged with its cancellation's timestamp keeps the term live when its key
    is the greater one.
    """
    ctx = (dim_context.filter(F.col("source_system") == POLICY_SYSTEM)
           .select("context_key", "context_type"))
    txns = fact_transaction.join(ctx, "context_key")
    last = top1(txns, ["policy_key"],
                [F.col("transaction_timestamp"), F.col("context_key")], largest=True,
                payload=["context_type", "transaction_timestamp"])
    return (last.filter(F.col("context_type").isNotNull()
                        & (F.col("context_type") != "Cancellation"))
                .select("policy_key", F.col("context_type").alias("last_context_type"),
                        F.col("transaction_timestamp").alias("last_transaction_timestamp")))


def next_term_invite(dim_policy: DataFrame, fact_quote: DataFrame,
                     dim_context: DataFrame) -> DataFrame:
    """Each term, the following term of the same policy, and its first invite."""
    cur = dim_policy.select("policy_key", "policy_number",
                            F.col("cover_end_date_key").alias("__link"))
    nxt = dim_policy.select(F.col("policy_key").alias("next_policy_key"),
                            F.col("policy_number").alias("__pn"),
                            F.col("cover_start_date_key").alias("__start"))
    pairs = cur.join(nxt, (cur["policy_number"] == nxt["__pn"]) & (cur["__link"] == nxt["__start"]))
    first = (_first_line_per_term(invite_lines(fact_quote, dim_context))
             .select(F.col("policy_key").alias("next_policy_key"),
                     F.col("submission_number").alias("invite_submission"),
                     F.col("quote_timestamp").alias("invite_timestamp")))
    return (pairs.join(first, "next_policy_key")
                 .select("policy_key", "next_policy_key", "policy_number",
                         "invite_submission", "invite_timestamp"))


def oldest_address_asof(anchors: DataFrame, address_history: DataFrame,
                        at: str = "invite_timestamp") -> DataFrame:
    """The oldest address version created at or before each anchor time.

    ``anchors`` has ``policy_number`` and ``at``.  Policies with no such
    version are dropped.  This keeps the reporting rule of the audit (the
    oldest, not the newest version); ties go to the smallest address id.
    """
    addr = address_history.select(
        F.col("policy_number").alias("__pn"), "address_id", "createtime",
        "line1", "line2", "line3", "city", "county", "postcode")
    joined = anchors.join(addr, (anchors["policy_number"] == addr["__pn"])
                          & (addr["createtime"] <= anchors[at])).drop("__pn")
    payload = [c for c in joined.columns if c != "policy_number"]
    return top1(joined, ["policy_number"], [F.col("createtime"), F.col("address_id")],
                payload=payload)


def address_asof(fact_quote: DataFrame, dim_context: DataFrame, dim_policy: DataFrame,
                 address_history: DataFrame) -> DataFrame:
    """Address of each policy at its first renewal invite (oldest version then)."""
    inv = (first_invite(fact_quote, dim_context, dim_policy)
           .select("policy_number", F.col("quote_timestamp").alias("invite_timestamp")))
    return (oldest_address_asof(inv, address_history)
            .select("policy_number", "invite_timestamp", "address_id", "line1", "line2",
                    "line3", "city", "county", "postcode"))


def _component_sums(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Eleven price components over cost lines that carry cost-type columns.

    Categories may overlap, so a line counts in each one it meets.  NULL
    amounts are ignored and an empty sum is 0.
    """
    core = F.col("coverage_group").isin("Core", "Line Item")
    income = F.col("is_income") == 1
    amount = F.col("amount")

    def total(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, amount)), F.lit(0).cast(MONEY_SUM))

    sums = lines.groupBy(*keys).agg(
        total(core & (F.col("cost_group") == "Premium")).alias("netpremium"),
        total(core & (F.col("cost_group") == "Commission")).alias("commission"),
        total(core & (F.col("cost_group") == "Tax")).alias("ipt"),
        total(income & (F.col("cost_group") == "Fee")).alias("fee"),
        total(F.col("coverage_group") == "Ancillary").alias("ancillary"),
        total(income & (F.col("cost_group") == "DirectDebit")).alias("interest"),
    )
    gross = F.col("netpremium") + F.col("commission")
    street = gross + F.col("ipt") + F.col("fee")
    return sums.select(
        *keys, *[F.col(c).cast(MONEY_SUM) for c in
                 ("netpremium", "commission", "ipt", "fee", "ancillary", "interest")],
        gross.cast(MONEY_SUM).alias("grosspremium"),
        street.cast(MONEY_SUM).alias("streetprice"),
        (street + F.col("ancillary")).cast(MONEY_SUM).alias("streetprice_ancillary"),
        (street + F.col("interest")).cast(MONEY_SUM).alias("streetprice_dd"),
        (street + F.col("ancillary") + F.col("interest")).cast(MONEY_SUM)
        .alias("streetprice_ancillary_dd"),
    )


QUOTE_TIME_KEY = ["policy_key", "quote_datekey", "quote_timekey"]


def price_components(fact_quote: DataFrame, dim_context: DataFrame,
                     dim_cost_type: DataFrame, quotes: DataFrame | None = None) -> DataFrame:
    """Eleven price components per invite (policy_key, quote_datekey, quote_timekey).

    With ``quotes`` (a frame holding those three keys) only those invites are
    summed; the semi-join runs before the aggregate so a one-day cohort reads
    its own lines only.
    """
    lines = invite_lines(fact_quote, dim_context)
    if quotes is not None:
        lines = lines.join(quotes.select(*QUOTE_TIME_KEY).distinct(), QUOTE_TIME_KEY, "left_semi")
    lines = lines.join(dim_cost_type, "cost_type_key")
    return _component_sums(lines, QUOTE_TIME_KEY)


def quote_star(fact_quote: DataFrame, dim_policy: DataFrame, dim_product: DataFrame,
               dim_context: DataFrame, dim_cost_type: DataFrame) -> DataFrame:
    """Cost lines joined to all four dimensions; lines missing one are dropped."""
    pol = dim_policy.select("policy_key", "policy_number",
                            key_to_date("cover_start_date_key").alias("cover_start"),
                            key_to_date("cover_end_date_key").alias("cover_end"))
    prod = dim_product.select("product_key", "lob", "brand", "scheme")
    ctx = dim_context.select("context_key", "source_system", "context_type",
                             "business_subtype", "reason")
    cost = dim_cost_type.select("cost_type_key", "coverage_group", "cost_group", "is_income")
    # Terms are hashed, so the lines, of which one policy may hold a large part, are never sorted.
    star = (fact_quote.join(prod, "product_key").join(ctx, "context_key")
            .join(cost, "cost_type_key").join(pol.hint("shuffle_hash"), "policy_key"))
    return star.select(
        "policy_key", "policy_number", "cover_start", "cover_end", "lob", "brand", "scheme",
        "source_system", "context_type", "business_subtype", "reason", "coverage_group",
        "cost_group", "is_income", "submission_number",
        key_to_date("quote_datekey").alias("quote_date"), "quote_timekey", "quote_timestamp",
        "sale_flag", "amount")


INVITE_BASE_COLUMNS = (
    "policy_key", "policy_number", "lob", "brand", "scheme", "broker_tenure", "renewal_date",
    "invite_reference", "invite_datekey", "invite_timekey", "invite_date", "invite_timestamp",
    "addressline1", "addressline2", "addressline3", "city", "county", "postcode",
) + PRICE_COLUMNS


def _in_range(c: Column, lo: dt.date | None, hi: dt.date | None) -> Column:
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (c >= F.lit(lo))
    if hi is not None:
        cond = cond & (c <= F.lit(hi))
    return cond


def van_invites(t: Tables, renewal_from: dt.date | None = None,
                renewal_to: dt.date | None = None) -> DataFrame:
    """First policy-system van invite per policy number, with its term and product.

    Only terms that start (renew) in ``[renewal_from, renewal_to]`` count;
    ``None`` leaves a side open.
    """
    ctx = (t.dim_context.filter(is_invite() & (F.col("source_system") == POLICY_SYSTEM))
           .select("context_key"))
    prod = t.dim_product.filter(F.col("lob") == VAN_LOB).select("product_key")
    terms = (t.dim_policy.select("policy_key", "policy_number", "broker_tenure",
                                 key_to_date("cover_start_date_key").alias("renewal_date"))
             .filter(_in_range(F.col("renewal_date"), renewal_from, renewal_to)))
    lines = (t.fact_quote.join(ctx, "context_key").join(prod, "product_key")
             .select("policy_key", "product_key", "submission_number", "quote_datekey",
                     "quote_timekey", "quote_timestamp"))
    # Reduce to one candidate per term before meeting dim_policy.
    per_term = top1(lines, ["policy_key"],
                    [F.col("quote_timestamp"), *nulls_last(F.col("submission_number")),
                     F.col("product_key"), F.col("quote_datekey"), F.col("quote_timekey")])
    first = top1(per_term.join(terms, "policy_key"), ["policy_number"],
                 [F.col("quote_timestamp"), *nulls_last(F.col("submission_number")),
                  F.col("policy_key")])
    return first.join(t.dim_product.select("product_key", "lob", "brand", "scheme"),
                      "product_key").withColumnRenamed("quote_timestamp", "invite_timestamp")


def invite_base(t: Tables, renewal_from: dt.date | None = None,
                renewal_to: dt.date | None = None) -> DataFrame:
    """Daily renewal cohort with address and prices (29 columns).

    The invites are those of :func:`van_invites`; policies with no address
    created by the invite are dropped.
    """
    first = van_invites(t, renewal_from, renewal_to)
    # One linear chain: the address match carries the invite along, then the
    # invite's own cost lines are joined and summed once per policy.
    base = oldest_address_asof(first, t.address_history)
    base_cols = [c for c in base.columns if c not in ("address_id", "createtime")]
    lines = (invite_lines(t.fact_quote, t.dim_context)
             .select(*QUOTE_TIME_KEY, "cost_type_key", "amount")
             .join(t.dim_cost_type, "cost_type_key"))
    priced = _component_sums(base.select(*base_cols).join(lines, QUOTE_TIME_KEY), base_cols)
    return priced.select(
        "policy_key", "policy_number", "lob", "brand", "scheme", "broker_tenure", "renewal_date",
        F.col("submission_number").alias("invite_reference"),
        F.col("quote_datekey").alias("invite_datekey"),
        F.col("quote_timekey").alias("invite_timekey"),
        F.to_date("invite_timestamp").alias("invite_date"), "invite_timestamp",
        F.col("line1").alias("addressline1"), F.col("line2").alias("addressline2"),
        F.col("line3").alias("addressline3"), "city", "county", "postcode",
        *PRICE_COLUMNS)


def renewal_breakdown(t: Tables, renewal_from: dt.date | None = None,
                      renewal_to: dt.date | None = None, invite_from: dt.date | None = None,
                      invite_to: dt.date | None = None) -> DataFrame:
    """Live expiring van policies, their last sale, next invite and its prices (34 columns).

    1. Bound policy-system van sales on terms ending (renewing) in the renewal
       range; the latest per policy number is its last transaction.
    2. The term stays only if its latest policy-system transaction is live.
    3. The next term (same number, starting when this one ends) gives the
       first renewal invite, earliest by (term key, timestamp).
    4. The invite range applies after that invite is chosen; prices are the
       invite's eleven components.
    """
    ctx = t.dim_context.select("context_key", "source_system", "context_type", "reason")
    prod = t.dim_product.select("product_key", "lob", "brand", "scheme")
    terms = t.dim_policy.select("policy_key", "policy_number", "broker_tenure",
                                "cover_end_date_key",
                                key_to_date("cover_end_date_key").alias("renewal_date"))
    terms = terms.filter(_in_range(F.col("renewal_date"), renewal_from, renewal_to))
    sold = (t.fact_quote.join(ctx, "context_key").filter(is_bound_sale())
            .join(prod.filter(F.col("lob") == VAN_LOB), "product_key"))
    sold_cols = ["policy_key", "submission_number", "quote_datekey", "quote_timekey",
                 "quote_timestamp", "context_type", "reason", "lob", "brand", "scheme"]
    per_term = top1(sold.select(*sold_cols), ["policy_key"],
                    [F.col("quote_timestamp"), F.col("submission_number"),
                     F.col("quote_datekey"), F.col("quote_timekey")], largest=True)
    last = top1(per_term.join(terms, "policy_key"), ["policy_number"],
                [F.col("quote_timestamp"), F.col("submission_number"), F.col("policy_key")],
                largest=True)
    live = live_policies(t.fact_transaction, t.dim_context).select("policy_key")
    last = last.join(live, "policy_key", "left_semi")
    nxt = t.dim_policy.select(F.col("policy_key").alias("invite_policy_key"),
                              F.col("policy_number").alias("__pn"),
                              F.col("cover_start_date_key").alias("__start"))
    linked = last.join(nxt, (last["policy_number"] == nxt["__pn"])
                       & (last["cover_end_date_key"] == nxt["__start"]))
    inv_lines = (invite_lines(t.fact_quote, t.dim_context)
                 .join(prod.select("product_key", F.col("brand").alias("invite_brand"),
                                   F.col("scheme").alias("invite_scheme")), "product_key")
                 .select(F.col("policy_key").alias("invite_policy_key"), "invite_brand",
                         "invite_scheme", "submission_number", "quote_datekey",
                         "quote_timekey", "quote_timestamp")
                 .withColumnRenamed("submission_number", "invite_quote_reference")
                 .withColumnRenamed("quote_datekey", "invite_datekey")
                 .withColumnRenamed("quote_timekey", "invite_timekey")
                 .withColumnRenamed("quote_timestamp", "invite_timestamp"))
    inv_first = top1(inv_lines, ["invite_policy_key"],
                     [F.col("invite_timestamp"), *nulls_last(F.col("invite_quote_reference")),
                      F.col("invite_datekey"), F.col("invite_timekey"),
                      F.col("invite_brand"), F.col("invite_scheme")])
    # Earliest by (term key, timestamp) per policy number.
    cand = linked.join(inv_first, "invite_policy_key")
    keep = [c for c in cand.columns if c != "policy_number"]
    chosen = top1(cand, ["policy_number"],
                  [F.col("invite_policy_key"), F.col("invite_timestamp"),
                   *nulls_last(F.col("invite_quote_reference"))], payload=keep)
    chosen = chosen.withColumn("invite_date", F.to_date("invite_timestamp"))
    chosen = chosen.filter(_in_range(F.col("invite_date"), invite_from, invite_to))
    lines = (invite_lines(t.fact_quote, t.dim_context)
             .select(F.col("policy_key").alias("invite_policy_key"),
                     F.col("quote_datekey").alias("invite_datekey"),
                     F.col("quote_timekey").alias("invite_timekey"), "cost_type_key", "amount")
             .join(t.dim_cost_type, "cost_type_key"))
    out = _component_sums(chosen.join(lines, ["invite_policy_key", "invite_datekey",
                                              "invite_timekey"]), chosen.columns)
    return out.select(
        "policy_key", "policy_number", "lob", "brand", "scheme", "broker_tenure",
        "cover_end_date_key", "renewal_date",
        F.col("submission_number").alias("lasttxn_quote_reference"),
        F.col("quote_datekey").alias("lasttxn_datekey"),
        F.col("quote_timekey").alias("lasttxn_timekey"),
        F.to_date("quote_timestamp").alias("lasttxn_date"),
        F.col("quote_timestamp").alias("lasttxn_timestamp"),
        F.col("context_type").alias("lasttxn_type"), F.col("reason").alias("lasttxn_reason"),
        "invite_policy_key", "invite_scheme", "invite_brand", "invite_quote_reference",
        "invite_datekey", "invite_timekey", "invite_date", "invite_timestamp",
        *PRICE_COLUMNS)
