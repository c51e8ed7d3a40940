"""Price audit: was each renewal priced worse than its new-business twin?

For every pair the renewal side gives the invited and cheapest eligible
prices (from its feature row), the new-business side gives its best offer in
the incumbent's brand, and seven Y/N flags pick one of the verdict labels.
Left joins keep every pair; a renewal with no feature row has NULL ``pncd``
and no new-business match, so it reads "New Business Declined".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from renewscope.operators.joins import shuffle_join
from renewscope.operators.top1 import nulls_last, top1
from renewscope.plans.features import QUOTE_KEY, requests, responses

# The panel's insurers, each as (HD scheme, HP scheme).
PANEL_INSURERS = (("VAN11", "VAN12"), ("VAN21", "VAN22"), ("VAN31", "VAN32"))

# Commission of a declined offer.
DECLINED_COMMISSION = 99999
# An offer with commission above this cannot be the cheapest.
INELIGIBLE_COMMISSION = 9000
# Invited commission above this means the renewal was declined.
RENEWAL_DECLINED_COMMISSION = 9500

MONEY = "decimal(12,2)"

VERDICTS = (
    "Renewal Declined", "New Business Declined", "No Errors", "Net Rate Issue",
    "Commission Lower (Compliant)", "Net Rate Lower (Compliant)", "Commission Issue",
    "Commission Issue (Compliant)", "Commission and Net Rate Issue",
    "Net Rate Issue (Compliant)", "Unknown",
)


def _slot(s: str) -> str:
    return s.lower()


# The features that the prices of a renewal are read from.
PRICE_FEATURES = (
    "pncd", "instalments", "incumbent_brand", "incumbent_scheme", "incumbent_net", "incumbent_net_pncd",
    "inc_commission", "inc_commission_pncd", "selected_incumbent", "selected_scheme",
    "selected_commission", "selected_commission_pncd",
    *[f"{_slot(scheme)}_{field}" for pair in PANEL_INSURERS for scheme in pair
      for field in ("net", "net_pncd", "commission", "commission_pncd")],
)


def price_features(features: DataFrame) -> DataFrame:
    """The part of the feature table that the price audit reads."""
    return features.select("submissionnumber", "request_id", *QUOTE_KEY, *PRICE_FEATURES)


# What the price features read of an offer in the log.
PRICED_FIELDS = ("scheme", "brand", "new_details", "is_incumbent", "net", "net_pncd", "commission")


def priced_log(pricing_message: DataFrame) -> DataFrame:
    """The log with NULL in the fields of its offers that no price feature reads, so that joins don't carry them."""
    offer = pricing_message.schema["offers"].dataType.elementType
    fields = lambda o: F.struct(*[
        (o[f.name] if f.name in PRICED_FIELDS else F.lit(None).cast(f.dataType)).alias(f.name) for f in offer])
    return pricing_message.withColumn("offers", F.transform("offers", lambda o: F.when(o.isNotNull(), fields(o))))


def _kept(items: str, keep, fields: tuple[str, ...]) -> Column:
    """The list ``items`` cut to some elements and fields before a join."""
    return F.transform(F.filter(items, keep), lambda o: F.struct(*[o[f].alias(f) for f in fields]))


def renewal_features(features: DataFrame) -> DataFrame:
    """The price features of each submission, from the quote of its least request message."""
    return top1(price_features(features),
                ["submissionnumber"], [F.col("request_id"), *map(F.col, QUOTE_KEY)],
                payload=PRICE_FEATURES)


def invited_price(pairs: DataFrame, feats: DataFrame) -> DataFrame:
    """Incumbent and invited net, commission and gross, plain and PNCD.

    Invited net is the incumbent's when the incumbent was selected, else the
    selected HD panel scheme's.  The PNCD branch looks at the incumbent
    scheme: an HP incumbent reads the same insurer's HD PNCD price.  These
    are the audit's rules and they decide verdicts, so they are kept.
    """
    f = feats.withColumnRenamed("submissionnumber", "rn_submission")
    a = shuffle_join(pairs.select("rn_submission"), f, "rn_submission", "left")
    net = F.when(F.col("selected_incumbent") == "Y", F.col("incumbent_net"))
    net_pncd = F.when(F.col("selected_incumbent") == "Y", F.col("incumbent_net_pncd"))
    for hd, hp in PANEL_INSURERS:
        net = net.when(F.col("selected_scheme") == hd, F.col(f"{_slot(hd)}_net"))
    for hd, hp in PANEL_INSURERS:
        net_pncd = net_pncd.when(F.col("incumbent_scheme") == hp, F.col(f"{_slot(hd)}_net_pncd"))
    return a.select(
        "rn_submission", F.col("pncd"),
        F.when(F.col("instalments") == 12, "Y").otherwise("N").alias("dd_duq"),
        "incumbent_brand", "incumbent_scheme", "incumbent_net",
        F.col("incumbent_net_pncd").alias("incumbent_netpncd"),
        F.col("inc_commission").alias("incumbent_commission"),
        F.col("inc_commission_pncd").alias("incumbent_commissionpncd"),
        (F.col("incumbent_net") + F.col("inc_commission")).alias("incumbent_gross"),
        (F.col("incumbent_net_pncd") + F.col("inc_commission_pncd")).alias("incumbent_grosspncd"),
        F.col("selected_incumbent").alias("incumbent_selected"),
        F.col("selected_scheme").alias("invited_scheme"),
        net.alias("invited_net"), net_pncd.alias("invited_netpncd"),
        F.col("selected_commission").alias("invited_commission"),
        F.col("selected_commission_pncd").alias("invited_commissionpncd"),
    ).withColumn("invited_gross", F.col("invited_net") + F.col("invited_commission")) \
     .withColumn("invited_grosspncd", F.col("invited_netpncd") + F.col("invited_commissionpncd"))


def _eligible(net: Column, commission: Column) -> Column:
    """The net, or NULL when the offer is declined or has no commission."""
    return F.when(commission <= INELIGIBLE_COMMISSION, net).cast(MONEY)


def cheapest_offer(pairs: DataFrame, feats: DataFrame) -> DataFrame:
    """Cheapest eligible renewal offer in the incumbent's brand, plain and PNCD.

    The cheapest net is the least of the incumbent and the three panel offers
    of the incumbent's brand (HP when the incumbent is HP, else HD), the
    eligibility test using the plain commission for both.  Its commission is
    found by equal net in the order incumbent, HP panel, HD panel; its
    scheme in the order own-brand net, own-brand PNCD net, incumbent.  All are
    NULL when no offer is eligible.
    """
    f = feats.withColumnRenamed("submissionnumber", "rn_submission")
    a = shuffle_join(pairs.select("rn_submission"), f, "rn_submission", "left")
    inc_net, inc_pn = F.col("incumbent_net"), F.col("incumbent_net_pncd")
    inc_c, inc_cp = F.col("inc_commission"), F.col("inc_commission_pncd")

    def panel(brand_index: int, field: str) -> list[Column]:
        return [F.col(f"{_slot(pair[brand_index])}_{field}") for pair in PANEL_INSURERS]

    def least(brand_index: int, price: str) -> Column:
        inc_price = inc_net if price == "net" else inc_pn
        offers = [_eligible(inc_price, inc_c)] + [
            _eligible(p, c) for p, c in zip(panel(brand_index, price), panel(brand_index, "commission"))]
        return F.least(*offers)

    is_hp = F.col("incumbent_brand") == "HP"
    cheap_net = F.when(is_hp, least(1, "net")).otherwise(least(0, "net"))
    cheap_pncd = F.when(is_hp, least(1, "net_pncd")).otherwise(least(0, "net_pncd"))
    a = a.withColumn("__cn", cheap_net).withColumn("__cp", cheap_pncd)
    cn, cp = F.col("__cn"), F.col("__cp")

    comm = F.when(inc_net == cn, inc_c)
    comm_p = F.when(inc_pn == cp, inc_cp)
    for idx in (1, 0):
        for pair in PANEL_INSURERS:
            s = _slot(pair[idx])
            comm = comm.when(F.col(f"{s}_net") == cn, F.col(f"{s}_commission"))
            comm_p = comm_p.when(F.col(f"{s}_net_pncd") == cp, F.col(f"{s}_commission_pncd"))
    scheme = None
    for price, cheapest in (("net", cn), ("net_pncd", cp)):
        for pair in PANEL_INSURERS:
            for idx, brand in ((0, "HD"), (1, "HP")):
                cond = (cheapest == F.col(f"{_slot(pair[idx])}_{price}")) & \
                    (F.col("incumbent_brand") == brand)
                scheme = F.when(cond, F.lit(pair[idx])) if scheme is None else \
                    scheme.when(cond, F.lit(pair[idx]))
    scheme = scheme.when(cn.isNotNull() | cp.isNotNull(), F.col("incumbent_scheme"))
    a = a.withColumn("__cc", comm).withColumn("__ccp", comm_p)
    return a.select(
        "rn_submission", scheme.alias("cheapest_scheme"),
        F.round(cn, 2).alias("cheapest_net"), F.round(cp, 2).alias("cheapest_netpncd"),
        F.round("__cc", 2).alias("cheapest_commission"),
        F.round("__ccp", 2).alias("cheapest_commissionpncd"),
        F.round(cn + F.col("__cc"), 2).alias("cheapest_gross"),
        F.round(cp + F.col("__ccp"), 2).alias("cheapest_grosspncd"))


def best_nb_offer(pairs: DataFrame, pricing_message: DataFrame, feats: DataFrame) -> DataFrame:
    """Lowest unprotected new-business net per pair in the incumbent's brand.

    New-details offers of the NB submission's pricing requests meet the
    response commissions on (submission, scheme, brand, new details);
    declined offers (commission 99999) are dropped.  The lowest net per
    (NB submission, brand) wins (ties: scheme, then message ids), and only
    the renewal incumbent's brand is kept.  The log is read from the day before
    the first new-business day of the pairs.
    """
    since = pairs.agg(F.date_sub(F.min("nb_date_created"), 1).alias("since")).scalar()
    pricing_message = pricing_message.filter(F.col("date_created") >= since)
    nb_ids = pairs.select(F.col("nb_submission").alias("quote_reference")).distinct()
    a = (requests(pricing_message)
         .select("quote_reference", F.col("message_id").alias("__a"),
                 _kept("offers", lambda o: o["new_details"] == "Y", (
                     "scheme", "brand", "new_details", "net", "net_pncd", "referral")).alias("o"))
         .join(nb_ids, "quote_reference", "left_semi")
         .select("quote_reference", "__a", F.inline("o")))
    b = (responses(pricing_message)
         .select("quote_reference", F.col("message_id").alias("__b"),
                 _kept("offer_results", lambda r: (r["commission"] != DECLINED_COMMISSION) & (r["new_details"] == "Y"), (
                     "scheme", "brand", "new_details", "commission", "commission_pncd")).alias("r"))
         .join(nb_ids, "quote_reference", "left_semi")
         .select("quote_reference", "__b", F.inline("r")))
    offers = shuffle_join(a, b, ["quote_reference", "scheme", "brand", "new_details"])
    best = top1(offers, ["quote_reference", "brand"],
                [*nulls_last(F.col("net")), F.col("scheme"), F.col("__a"), F.col("__b"),
                 F.col("net_pncd"), F.col("commission"), F.col("commission_pncd")],
                payload=["scheme", "net", "net_pncd", "commission", "commission_pncd",
                         "referral"])
    inc = feats.select(F.col("submissionnumber").alias("rn_submission"),
                       F.col("incumbent_brand").alias("brand"))
    p = pairs.select("rn_submission", "nb_submission").distinct()
    won = shuffle_join(shuffle_join(p, inc, "rn_submission"),
                       best.withColumnRenamed("quote_reference", "nb_submission"),
                       ["nb_submission", "brand"])
    return won.select("rn_submission", "nb_submission", F.col("brand").alias("nb_brand"),
                      F.col("scheme").alias("nb_scheme"),
                      F.col("net").cast("decimal(10,2)").alias("nb_net"),
                      F.col("net_pncd").cast("decimal(10,2)").alias("nb_netpncd"),
                      F.col("commission").cast("decimal(10,2)").alias("nb_commission"),
                      F.col("commission_pncd").cast("decimal(10,2)").alias("nb_commissionpncd"),
                      (F.col("net") + F.col("commission")).alias("nb_gross"),
                      (F.col("net_pncd") + F.col("commission_pncd")).alias("nb_grosspncd"))


def _yn(cond: Column) -> Column:
    return F.when(cond, "Y").otherwise("N")


def _by_pncd(plain: Column, protected: Column) -> Column:
    """Y when the comparison for the quote's price set holds; any other pncd gives N."""
    p = F.col("pncd")
    return _yn(((p == "N") & plain) | ((p == "Y") & protected))


def _rate_cmp(c1: Column, g1: Column, c2: Column, g2: Column, op: str) -> Column:
    """Compare |c1/g1| with |c2/g2| exactly, by cross-multiplying; a zero gross is never Y."""
    left, right = F.abs(c1) * F.abs(g2), F.abs(c2) * F.abs(g1)
    ok = (g1 != 0) & (g2 != 0)
    cmp = {"=": left == right, "<": left < right, ">": left > right}[op]
    return ok & cmp


def price_verdict(priced: DataFrame) -> DataFrame:
    """Seven comparison flags and the verdict of each priced pair.

    The first matching rule wins: declined renewal, declined new business,
    then the combinations of commission rate, net and gross comparisons.
    """
    inv_n, inv_np = F.col("invited_net"), F.col("invited_netpncd")
    inv_c, inv_cp = F.col("invited_commission"), F.col("invited_commissionpncd")
    nb_n, nb_np = F.col("nb_net"), F.col("nb_netpncd")
    nb_c, nb_cp = F.col("nb_commission"), F.col("nb_commissionpncd")
    inv_g, inv_gp = inv_n + inv_c, inv_np + inv_cp
    nb_g, nb_gp = F.col("nb_gross"), F.col("nb_grosspncd")
    flags = {
        "cheapest_selected": _by_pncd(inv_n == F.col("cheapest_net"),
                                      inv_np == F.col("cheapest_netpncd")),
        "inv_net_lt_nb_net": _by_pncd(inv_n < nb_n, inv_np < nb_np),
        "inv_net_le_nb_net": _by_pncd(inv_n <= nb_n, inv_np <= nb_np),
        "inv_comm_eq_nb_comm": _by_pncd(_rate_cmp(inv_c, inv_g, nb_c, nb_g, "="),
                                        _rate_cmp(inv_cp, inv_gp, nb_cp, nb_gp, "=")),
        "inv_comm_lt_nb_comm": _by_pncd(_rate_cmp(inv_c, inv_g, nb_c, nb_g, "<"),
                                        _rate_cmp(inv_cp, inv_gp, nb_cp, nb_gp, "<")),
        "inv_comm_gt_nb_comm": _by_pncd(_rate_cmp(inv_c, inv_g, nb_c, nb_g, ">"),
                                        _rate_cmp(inv_cp, inv_gp, nb_cp, nb_gp, ">")),
        "inv_gross_le_nb_gross": _by_pncd(inv_g <= nb_g, inv_gp <= nb_gp),
    }
    out = priced.select("*", *[v.alias(k) for k, v in flags.items()])
    p = F.col("pncd")
    y = {k: F.col(k) == "Y" for k in flags}
    n = {k: F.col(k) == "N" for k in flags}
    declined = (((p == "N") & (inv_n.isNull() | (inv_c > RENEWAL_DECLINED_COMMISSION) | inv_c.isNull()))
                | ((p == "Y") & (inv_np.isNull() | (inv_cp > RENEWAL_DECLINED_COMMISSION)
                                 | inv_cp.isNull())))
    result = (F.when(declined, "Renewal Declined")
               .when(F.col("nb_scheme").isNull(), "New Business Declined")
               .when(y["inv_comm_eq_nb_comm"] & y["inv_net_le_nb_net"], "No Errors")
               .when(y["inv_comm_eq_nb_comm"] & n["inv_net_le_nb_net"], "Net Rate Issue")
               .when(y["inv_comm_lt_nb_comm"] & y["inv_net_le_nb_net"], "Commission Lower (Compliant)")
               .when(y["inv_net_lt_nb_net"], "Net Rate Lower (Compliant)")
               .when(y["inv_comm_gt_nb_comm"] & y["inv_net_le_nb_net"] & n["inv_gross_le_nb_gross"],
                     "Commission Issue")
               .when(y["inv_comm_gt_nb_comm"] & y["inv_net_le_nb_net"] & y["inv_gross_le_nb_gross"],
                     "Commission Issue (Compliant)")
               .when(y["inv_comm_gt_nb_comm"] & n["inv_net_le_nb_net"], "Commission and Net Rate Issue")
               .when(y["inv_gross_le_nb_gross"] & y["inv_comm_lt_nb_comm"] & n["inv_net_lt_nb_net"],
                     "Net Rate Issue (Compliant)")
               .when(n["inv_gross_le_nb_gross"] & y["inv_comm_lt_nb_comm"] & n["inv_net_lt_nb_net"],
                     "Net Rate Issue")
               .otherwise("Unknown"))
    return out.withColumn("result", result)


CASE_BREAKDOWN_COLUMNS = (
    "rn_submission", "pncd", "dd_duq", "incumbent_brand", "incumbent_scheme", "incumbent_net",
    "incumbent_netpncd", "incumbent_commission", "incumbent_commissionpncd", "incumbent_gross",
    "incumbent_grosspncd", "incumbent_selected", "invited_scheme", "invited_net",
    "invited_netpncd", "invited_commission", "invited_commissionpncd", "invited_gross",
    "invited_grosspncd", "cheapest_scheme", "cheapest_net", "cheapest_netpncd",
    "cheapest_commission", "cheapest_commissionpncd", "cheapest_gross", "cheapest_grosspncd",
    "cheapest_selected", "nb_submission", "nb_brand", "nb_scheme", "nb_net", "nb_netpncd",
    "nb_commission", "nb_commissionpncd", "nb_gross", "nb_grosspncd", "inv_net_lt_nb_net",
    "inv_net_le_nb_net", "inv_comm_eq_nb_comm", "inv_comm_lt_nb_comm", "inv_comm_gt_nb_comm",
    "inv_gross_le_nb_gross", "result",
)


def case_breakdown(pairs: DataFrame, features: DataFrame, pricing_message: DataFrame) -> DataFrame:
    """Prices, flags and verdict for every pair (43 columns), one row per pair.

    ``features`` is the feature table of the stacked quotes, or its price features.  Every pair
    is kept: missing renewal features or new-business offers leave NULLs.
    """
    feats = renewal_features(features)
    p = pairs.select("rn_submission", "nb_submission").distinct()
    inv = invited_price(p, feats)
    cheap = cheapest_offer(p, feats)
    nb = best_nb_offer(pairs, pricing_message, feats)
    priced = shuffle_join(shuffle_join(p, inv, "rn_submission", "left"), cheap, "rn_submission", "left")
    priced = shuffle_join(priced, nb, ["rn_submission", "nb_submission"], "left")
    return price_verdict(priced).select(*CASE_BREAKDOWN_COLUMNS)


def ordered_report(df: DataFrame, key: str = "rn_submission") -> DataFrame:
    """Sort a report by its renewal id; used at the sink only."""
    return df.orderBy(F.col(key).asc_nulls_last())


def verdict_summary(cases: DataFrame) -> DataFrame:
    """Pairs per verdict and incumbent brand, with their share of all pairs.

    The headline of a run: how many renewals were priced compliantly, how
    many were declined, and how many need review.
    """
    total = F.sum("n_pairs").over(Window.partitionBy())  # of the few grouped counts
    return (cases.groupBy("result", "incumbent_brand")
            .agg(F.count(F.lit(1)).alias("n_pairs"))
            .select("result", "incumbent_brand", "n_pairs",
                    F.round(F.col("n_pairs") / total, 4).alias("share")))
