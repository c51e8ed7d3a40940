"""Reports on renewal prices: against the price last paid, and against new business."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewscope.operators.joins import shuffle_join
from renewscope.operators.top1 import nulls_last, top1
from renewscope.plans.cohort import MONEY_SUM, bound_transactions, invite_lines, next_term_invite
from renewscope.plans.reconcile import PAIR, PAIR_DATES

# A commission above this marks a declined offer.
MOST_COMMISSION = 9000


def renewal_price_change(dim_policy: DataFrame, fact_quote: DataFrame, dim_context: DataFrame,
                         dim_cost_type: DataFrame) -> DataFrame:
    """Price at which each expiring term was sold, and at which its next term is offered.

    The sold quote is the term's earliest bound sale.  A price sums premium,
    commission and tax of the core cover over all lines of the quote; a quote
    without such lines costs 0.  Submission numbers may be missing, so NULL
    equals NULL when lines are looked up.  ``renewed`` tells whether the next
    term has a sold renewal line.
    """
    terms = next_term_invite(dim_policy, fact_quote, dim_context)
    sold = top1(bound_transactions(fact_quote, dim_context), ["policy_key"],
                [F.col("quote_timestamp"), *nulls_last(F.col("submission_number"))],
                payload=["submission_number", "quote_timestamp"])
    invited = terms.select(F.col("next_policy_key").alias("policy_key"),
                           F.col("invite_submission").alias("submission_number"),
                           F.col("invite_timestamp").alias("quote_timestamp"))
    # A term has at most one quote of each kind, so the kind is key enough after this join.
    quotes = sold.withColumn("kind", F.lit("sold")).unionByName(
        invited.distinct().withColumn("kind", F.lit("invited"))).alias("q")
    priced = dim_cost_type.filter(F.col("coverage_group").isin("Core", "Line Item")
                                  & F.col("cost_group").isin("Premium", "Commission", "Tax"))
    lines = fact_quote.join(priced.select("cost_type_key"), "cost_type_key").alias("l")
    same = ((F.col("q.policy_key") == F.col("l.policy_key"))
            & (F.col("q.quote_timestamp") == F.col("l.quote_timestamp"))
            & F.col("q.submission_number").eqNullSafe(F.col("l.submission_number")))
    prices = (quotes.join(lines, same, "left").groupBy("q.policy_key", "kind")
              .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_SUM).alias("price")))

    def price(kind: str, key: str) -> DataFrame:
        return prices.filter(F.col("kind") == kind).select(F.col("policy_key").alias(key),
                                                           F.col("price").alias(f"{kind}_price"))

    renewals = dim_context.filter(F.col("context_type") == "Renewal").select("context_key")
    renewed = (fact_quote.filter(F.col("sale_flag") == 1).join(renewals, "context_key")
               .select(F.col("policy_key").alias("next_policy_key"), F.lit(True).alias("renewed")).distinct())
    out = (terms.join(price("sold", "policy_key"), "policy_key")
           .join(price("invited", "next_policy_key"), "next_policy_key")
           .join(renewed, "next_policy_key", "left"))
    return out.select("policy_key", "next_policy_key", "policy_number", "sold_price", "invited_price",
                      (F.col("invited_price") - F.col("sold_price")).cast("decimal(23,2)").alias("price_change"),
                      F.coalesce("renewed", F.lit(False)).alias("renewed"))


def scheme_price_gap(sides: DataFrame, pricing_message: DataFrame) -> DataFrame:
    """Per month and scheme: pairs offered it on both sides, and their lowest net prices.

    ``sides`` has the pricing request of each side of a pair.  Both sides'
    offers are lined up in one aggregate per pair and scheme; a scheme that is
    offered on one side only is left out.  Offers without a scheme or a price,
    declined ones and those not marked as new details don't count.
    """
    pair = ["rn_submission", "nb_submission"]
    month = F.trunc("rn_date_created", "month").alias("month")
    asked = [sides.select(*pair, month, F.lit(side).alias("side"), F.col(f"{side}_id").alias("message_id"),
                          F.col(f"{side}_date_created").alias("date_created")) for side in ("rn", "nb")]
    offers = (asked[0].unionByName(asked[1])
              .join(pricing_message.select("message_id", "date_created", "offers"), ["message_id", "date_created"])
              .select(*pair, "month", "side", F.explode("offers").alias("o"))
              .filter((F.col("o.new_details") == "Y") & F.col("o.scheme").isNotNull()
                      & (F.col("o.commission") <= MOST_COMMISSION)))
    lowest = (offers.groupBy(*pair, "month", F.col("o.scheme").alias("scheme"))
              .agg(*[F.min(F.when(F.col("side") == side, F.col("o.net"))).alias(side) for side in ("rn", "nb")])
              .filter("rn IS NOT NULL AND nb IS NOT NULL"))
    return lowest.groupBy("month", "scheme").agg(
        F.count("*").alias("pairs"), F.count_if(F.col("rn") > F.col("nb")).alias("renewal_higher"),
        F.count_if(F.col("rn") < F.col("nb")).alias("renewal_lower"),
        F.sum("rn").cast(MONEY_SUM).alias("renewal_net"), F.sum("nb").cast(MONEY_SUM).alias("new_business_net"))


def counted_offers(offers: Column | str) -> Column:
    """Offers that state a price to pay: marked as new details and not declined."""
    return F.filter(offers, lambda o: (o["new_details"] == "Y") & (o["commission"] <= MOST_COMMISSION))


def pair_prices(sides: DataFrame, pricing_message: DataFrame) -> DataFrame:
    """Lowest renewal and new-business price of every pair that has both.

    Only brands that insured the customer before count; the renewal request
    names them, and says whether prices with protected no-claims apply.
    """
    def lowest(counted: Column) -> Column:
        own = F.filter(counted, lambda o: F.array_contains("brands", o["brand"]))
        return F.array_min(F.transform(own, lambda o: F.when(F.col("pncd") == "Y", o["net_pncd"]).otherwise(o["net"])))

    # A renewal's price needs no other row, so it is taken before the joins, which then carry no offers of it.
    incumbent = F.filter("offers", lambda o: (o["new_details"] == "Y") & (o["is_incumbent"] == "Y"))
    renewals = (pricing_message.withColumn("brands", F.transform(incumbent, lambda o: o["brand"]))
                .select(F.col("message_id").alias("rn_id"), F.col("date_created").alias("rn_date_created"), "pncd", "brands",
                        lowest(counted_offers("offers")).alias("renewal_price"))
                .filter("renewal_price IS NOT NULL"))
    priced = F.transform(counted_offers("offers"), lambda o: F.struct(*[o[f].alias(f) for f in ("brand", "net", "net_pncd")]))
    requotes = (pricing_message.filter(F.col("offers").isNotNull())
                .select(F.col("message_id").alias("nb_id"), F.col("date_created").alias("nb_date_created"), priced.alias("nb_offers")))
    both = shuffle_join(shuffle_join(sides, renewals, ["rn_id", "rn_date_created"]), requotes, ["nb_id", "nb_date_created"])
    return (both.select(*PAIR, "renewal_price", lowest(F.col("nb_offers")).alias("new_business_price"))
            .filter("new_business_price IS NOT NULL"))


def overpaid_renewals(prices: DataFrame, fact_quote: DataFrame, dim_context: DataFrame,
                      dim_policy: DataFrame) -> DataFrame:
    """Accepted renewals dearer than the customer's own new-business quote: refunds due.

    A policy term counts once, by its earliest invited pair with both prices.
    It is accepted by the first sold renewal line at or after that invite.
    """
    invited = (invite_lines(fact_quote, dim_context)
               .groupBy("policy_key", F.col("submission_number").alias("rn_submission"))
               .agg(F.min("quote_timestamp").alias("invited_at")))
    first = top1(invited.join(prices, "rn_submission"), ["policy_key"],
                 [F.col("invited_at"), F.col("rn_submission"), F.col("nb_submission")])
    dearer = first.withColumn("overpaid", (F.col("renewal_price") - F.col("new_business_price")).cast("decimal(13,2)")).filter("overpaid > 0")
    renewals = dim_context.filter(F.col("context_type") == "Renewal").select("context_key")
    sold = (fact_quote.filter(F.col("sale_flag") == 1).join(renewals, "context_key")
            .select("policy_key", F.col("quote_timestamp").alias("accepted_at")))
    accepted = (dearer.select("policy_key", "invited_at").join(sold, "policy_key")
                .filter(F.col("accepted_at") >= F.col("invited_at"))
                .groupBy("policy_key").agg(F.min("accepted_at").alias("accepted_at")))
    return (dearer.join(accepted, "policy_key")
            .join(dim_policy.select("policy_key", "policy_number"), "policy_key", "left")
            .select("policy_key", "policy_number", *PAIR, "invited_at", "accepted_at",
                    "renewal_price", "new_business_price", "overpaid"))


def gap_causes(issues: DataFrame, prices: DataFrame) -> DataFrame:
    """How often renewals are dearer with and without each kind of risk difference.

    ``issues`` has one column per kind, above 0 where the two quotes differ.
    ``none`` stands for pairs whose quotes describe the same risk.
    """
    kinds = [c for c in issues.columns if c not in PAIR_DATES]
    has = {k: F.coalesce(F.col(k) > 0, F.lit(False)) for k in kinds}
    has["none"] = ~F.greatest(*has.values())
    dearer = F.col("renewal_price") > F.col("new_business_price")
    counts = shuffle_join(issues, prices, PAIR).agg(
        F.count("*").alias("pairs"), F.count_if(dearer).alias("dearer"),
        *[F.struct(F.count_if(h).alias("pairs"), F.count_if(h & dearer).alias("dearer")).alias(f"with_{k}") for k, h in has.items()])
    rows = [F.struct(F.lit(k).alias("issue"), F.col(f"with_{k}.pairs").alias("pairs_with"), F.col(f"with_{k}.dearer").alias("dearer_with"),
                     (F.col("pairs") - F.col(f"with_{k}.pairs")).alias("pairs_without"),
                     (F.col("dearer") - F.col(f"with_{k}.dearer")).alias("dearer_without")) for k in has]
    return counts.select(F.inline(F.array(*rows)))


def repriced_quotes(pricing_message: DataFrame) -> DataFrame:
    """How each scheme's lowest price moved over the pricings of one quote.

    Pricings without the scheme are passed over; schemes offered in a single
    pricing are left out.
    """
    def cheapest(offers: Column) -> Column:
        schemes = F.array_distinct(F.transform(offers, lambda o: o["scheme"]))
        return F.transform(schemes, lambda s: F.struct(s.alias("scheme"), F.array_min(
            F.transform(F.filter(offers, lambda o: o["scheme"] == s), lambda o: o["net"])).alias("net")))

    offers = F.filter(counted_offers("offers"), lambda o: o["scheme"].isNotNull() & o["net"].isNotNull())
    priced = (pricing_message.filter(F.col("message_kind") == "request")
              .select("quote_reference", "insert_timestamp", "message_id", offers.alias("counted"))
              .select("quote_reference", "insert_timestamp", "message_id", F.inline(cheapest(F.col("counted")))))
    at = F.struct("insert_timestamp", "message_id", "net")
    moved = (priced.groupBy("quote_reference", "scheme")
             .agg(F.count("*").alias("pricings"), F.min(at).alias("first"), F.max(at).alias("last"),
                  F.min("net").alias("lowest_net"), F.max("net").alias("highest_net"))
             .filter(F.col("pricings") > 1))
    return moved.select("quote_reference", "scheme", "pricings",
                        F.col("first.insert_timestamp").alias("first_priced"), F.col("last.insert_timestamp").alias("last_priced"),
                        F.col("first.net").alias("first_net"), F.col("last.net").alias("last_net"), "lowest_net", "highest_net",
                        (F.col("last.net") - F.col("first.net")).cast("decimal(13,2)").alias("net_change"))
