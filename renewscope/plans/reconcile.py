"""Reconciliation: was each renewal compared with a like-for-like re-quote?

Each side of a pair is the least pricing request of its submission on its
first-seen day; the rating request with the same correlation id (filed that
day or the next) supplies what only the rating log holds.  Flags are 0 only
when both values are equal, so two NULLs count as a mismatch, as the audit
defines it; fields with an agreed default get it first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewscope.functions.dates import parse_day_first
from renewscope.operators.days import on_days_of
from renewscope.operators.joins import shuffle_join
from renewscope.operators.top1 import first_per_number, nulls_last, top1

PAIR = ["rn_submission", "nb_submission"]
PAIR_DATES = ["rn_submission", "nb_submission", "rn_date_created", "nb_date_created"]
SIDES = ("rn", "nb")

# Value used for missing fields before comparison.
ZERO_DEFAULT = ("noofdriversinfamily", "claimedyearsearned", "timeataddress", "fueltype",
                "mylicenceresult")
NONE_DEFAULT = ("nonstandardvan", "employersbusiness_part", "occupationcode_part",
                "employmenttype_part")

# Policy fields compared, in report order (from the pricing request; date of
# birth from the rating request's proposer).
POLICY_FIELDS = ("originalchanneltype", "originalchannelcode", "currentdatetime", "effectivedate",
                 "dateofbirth", "pricingrandomid", "insurancepaymenttype", "homeownerind",
                 "timeataddress", "noofchildren", "noofdriversinfamily",
                 "noofvehiclesavailabletofamily", "instalments")
# Vehicle fields compared, in report order.
VEHICLE_FIELDS = ("alarmimmobiliser", "annualmileage", "bodytype", "claimedentitlementreason",
                  "claimedprotectionreqdind", "claimedyears", "claimedyearsearned", "classofuse",
                  "covercode", "coverperiod", "cubiccapacity", "driversallowed", "firstregdyear",
                  "fueltype", "keeper", "righthanddrive", "locationkeptovernight", "manufacturer",
                  "model", "modifiedind", "noofseats", "ownedmonths", "ownedyears", "ownership",
                  "personalimportind", "postcodefull", "purchasedate", "trackerdevicefittedind",
                  "transmissiontype", "value", "vehicleage", "volxsamt", "carryhazardousgoods",
                  "internalrackingshelving", "signwritten", "refrigerated", "grossweight",
                  "towtrailer", "nonstandardvan")
# Compared fields that are constant zero by definition.
ALWAYS_EQUAL = ("currentdatetime", "manufacturer")

# Where the pricing vehicle lacks a field, the rating request's declared
# value stands in for it.
RATING_STAND_INS = {
    "claimedentitlementreason": "__rv.ncd.entitlement_reason",
    "righthanddrive": "__rv.vehicle.drive_side",
    "locationkeptovernight": "__rv.vehicle.kept_overnight",
    "modifiedind": "__rv.modifications",
    "noofseats": "__rv.vehicle.seats",
    "personalimportind": "__rv.vehicle.personal_import",
    "postcodefull": "__rv.vehicle.postcode",
    "purchasedate": "__rv.vehicle.purchase_date",
    "trackerdevicefittedind": "__rv.vehicle.tracker",
    "transmissiontype": "__rv.vehicle.transmission",
    "carryhazardousgoods": "__rv.hazardous_goods",
    "towtrailer": "__rv.vehicle.trailer",
}


def _stand_in(name: str) -> Column:
    c = F.col(RATING_STAND_INS[name])
    if name == "modifiedind":
        return F.when(F.size(F.coalesce(c, F.array())) > 0, "Y").otherwise("N")
    return c
# Fields that only the pricing log's further details carry.
IN_DETAILS = ("alarmimmobiliser", "coverperiod", "driversallowed", "ownedmonths", "ownedyears",
              "vehicleage", "internalrackingshelving", "signwritten", "refrigerated")

DRIVER_FIELDS = ("driverprn", "relationshiptoproposer", "dateofbirth", "ukresidencydate",
                 "accessothervehicles", "licencetype", "passplusind", "licenceyears",
                 "licencemonths", "maritalstatus", "medicalcondition", "mylicenceind",
                 "mylicenceresult", "nonmotorconvictions", "insurancerefused", "anydriverpolicy",
                 "publicliability", "membertradeorganisation", "employersbusiness_full",
                 "occupationcode_full", "employmenttype_full", "companyestablished",
                 "employersbusiness_part", "occupationcode_part", "employmenttype_part")
DRIVER_IN_DETAILS = ("anydriverpolicy", "publicliability", "membertradeorganisation",
                     "companyestablished")

# What is compared of the pricing request's own policy and vehicle, and of the rating request.
POLICY_IN_REQUEST = [f for f in POLICY_FIELDS if f not in (*ALWAYS_EQUAL, "dateofbirth")]
VEHICLE_IN_REQUEST = [f for f in VEHICLE_FIELDS if f not in (*ALWAYS_EQUAL, *IN_DETAILS, *RATING_STAND_INS)]
RATING_VEHICLE_FIELDS = [path.removeprefix("__rv.vehicle.") for path in RATING_STAND_INS.values()
                         if path.startswith("__rv.vehicle.")]
RATING_DRIVER_FIELDS = ("driver_no", "birth_date", "marital_status", "medical", "non_motoring_conviction")

RECENT_YEARS = 5


def _flag(a: Column, b: Column) -> Column:
    """0 when equal, else 1 (NULL against anything is a mismatch)."""
    return F.when(a == b, 0).otherwise(1)


def _default(name: str, c: Column) -> Column:
    if name in ZERO_DEFAULT:
        return F.coalesce(c.cast("string"), F.lit("0"))
    if name in NONE_DEFAULT:
        return F.coalesce(c, F.lit("none"))
    return c


def side_requests(pairs: DataFrame, pricing_message: DataFrame) -> DataFrame:
    """Both sides' request ids per pair; pairs missing either side are dropped.

    A side's request is the least pricing request of its submission filed on
    its first-seen day.
    """
    p = pairs.select(*PAIR_DATES).distinct()
    wanted = p.select(F.col("rn_submission").alias("quote_reference"),
                      F.col("rn_date_created").alias("date_created")).union(
        p.select("nb_submission", "nb_date_created")).distinct()
    req = (pricing_message.filter(F.col("message_kind") == "request")
           .join(wanted.hint("merge"), ["quote_reference", "date_created"], "left_semi")
           .groupBy("quote_reference", "date_created")
           .agg(F.min("message_id").alias("message_id")))
    rn = req.select(F.col("quote_reference").alias("rn_submission"),
                    F.col("date_created").alias("rn_date_created"),
                    F.col("message_id").alias("rn_id"))
    nb = req.select(F.col("quote_reference").alias("nb_submission"),
                    F.col("date_created").alias("nb_date_created"),
                    F.col("message_id").alias("nb_id"))
    found = shuffle_join(p, rn, ["rn_submission", "rn_date_created"])
    return (shuffle_join(found, nb, ["nb_submission", "nb_date_created"])
            .select(*PAIR_DATES, "rn_id", "nb_id"))


def side_frames(sides: DataFrame, pricing_message: DataFrame, rating_message: DataFrame,
                pricing_detail: DataFrame,
                keep: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> tuple[DataFrame, DataFrame]:
    """(renewal side, new-business side): one row per pair each.

    Both sides are read from the logs in one pass.  Every diff reads these two
    frames, so a job lets ``keep`` store their rows before they are told apart.
    """
    rows = keep(_side_rows(sides, pricing_message, rating_message, pricing_detail))
    rn, nb = (rows.filter(F.col("side") == side).drop("side").withColumnRenamed("message_id", f"{side}_id")
              for side in SIDES)
    return rn, nb


def _fields(row: str, names: Iterable[str]) -> Column:
    return F.struct(*[F.col(f"{row}.{name}") for name in names]).alias(row)


def _side_rows(sides: DataFrame, pricing_message: DataFrame, rating_message: DataFrame,
               pricing_detail: DataFrame) -> DataFrame:
    """Request row of each ``side`` of a pair, its further details and its correlated rating request.

    The last two may be NULL.  Messages are first chosen by their ids alone;
    the nested columns are then read by id, on those days, and only the fields
    that are compared.  ``sides`` should be stored: its days decide which days
    of the logs are read.
    """
    asked = sides.select(*PAIR_DATES, F.inline(F.array(*[
        F.struct(F.lit(side).alias("side"), F.col(f"{side}_id").alias("message_id"),
                 F.col(f"{side}_date_created").alias("date_created")) for side in SIDES])))
    priced = on_days_of(pricing_message, asked, "date_created").filter(F.col("message_kind") == "request")
    rated = on_days_of(rating_message, asked, "date_created", after=1).filter(F.col("message_kind") == "request")
    ids = priced.select("message_id", "date_created", "quote_reference", "correlation_id")
    # The rating request is filed on the day of the pricing request or the next.
    s = (shuffle_join(asked, ids, ["message_id", "date_created"])
         .withColumn("__rday", F.explode(F.array("date_created", F.date_add("date_created", 1)))))
    rat = rated.select("quote_reference", "correlation_id", F.col("date_created").alias("__rday"),
                       F.col("message_id").alias("__rid"))
    linked = shuffle_join(s, rat, ["quote_reference", "correlation_id", "__rday"], "left")
    first = top1(linked, [*PAIR, "side"], nulls_last(F.col("__rid")),
                 payload=["rn_date_created", "nb_date_created", "message_id", "__rid", "__rday"])
    req = priced.select("message_id", _fields("policy", POLICY_IN_REQUEST), _fields("vehicle", VEHICLE_IN_REQUEST),
                        "drivers", "claims", "convictions")
    drivers = F.transform("drivers", lambda d: F.struct(*[d[f].alias(f) for f in RATING_DRIVER_FIELDS]))
    rv = rated.select(F.col("message_id").alias("__rid"), F.col("date_created").alias("__rday"),
                      F.struct(_fields("vehicle", RATING_VEHICLE_FIELDS), _fields("ncd", ["entitlement_reason"]),
                               "modifications", "hazardous_goods", drivers.alias("drivers")).alias("__rv"))
    details = pricing_detail.select("message_id", F.struct("vehicle", "drivers").alias("__pd"))
    # The request rows are the widest, so they come last and are shuffled once.
    found = shuffle_join(first, rv, ["__rid", "__rday"], "left")
    return shuffle_join(shuffle_join(found, req, "message_id"), details, "message_id", "left")


def _policy_values(s: DataFrame) -> DataFrame:
    proposer = F.get(F.filter("__rv.drivers",
                              lambda d: F.coalesce(d["driver_no"], F.lit(1)) == 1), 0)
    cols = {f: F.col(f"policy.{f}") for f in POLICY_IN_REQUEST}
    cols["dateofbirth"] = parse_day_first(proposer["birth_date"])
    for f in VEHICLE_FIELDS:
        if f in ALWAYS_EQUAL:
            continue
        cols[f] = F.col(f"__pd.vehicle.{f}") if f in IN_DETAILS else (
            _stand_in(f) if f in RATING_STAND_INS else F.col(f"vehicle.{f}"))
    return s.select(*PAIR, *[_default(k, v).alias(k) for k, v in cols.items()])


def diff_policy(rn_side: DataFrame, nb_side: DataFrame) -> DataFrame:
    """0/1 flags for the policy and vehicle fields of each pair, plus two constant zeros.

    A value missing on either side, or on both, is a mismatch.
    """
    rn = _policy_values(rn_side)
    nb = _policy_values(nb_side)
    names = [c for c in rn.columns if c not in PAIR]
    rn = rn.select(*PAIR, *[F.col(c).alias(f"r_{c}") for c in names])
    nb = nb.select(*PAIR, *[F.col(c).alias(f"n_{c}") for c in names])
    j = shuffle_join(shuffle_join(rn_side.select(*PAIR_DATES), rn, PAIR), nb, PAIR)
    out = []
    for f in POLICY_FIELDS + VEHICLE_FIELDS:
        if f in ALWAYS_EQUAL:
            out.append(F.lit(0).alias(f))
        else:
            out.append(_flag(F.col(f"r_{f}"), F.col(f"n_{f}")).alias(f))
    return j.select(*PAIR_DATES, *out)


def side_drivers(s: DataFrame) -> DataFrame:
    """One row per driver number of a side: pricing fields plus rating-log ones."""
    first = s.select(*PAIR, F.explode(first_per_number("drivers", "driver_no")).alias("d"), "__rv", "__pd")
    first = first.select("*", F.col("d.driver_no").alias("driver_no"))
    more = F.get(F.filter("__pd.drivers", lambda r: r["driver_no"] == F.col("driver_no")), 0)
    rd = F.get(F.filter("__rv.drivers", lambda r: r["driver_no"] == F.col("driver_no")), 0)
    vals = {
        "driverprn": F.col("driver_no"),
        "relationshiptoproposer": F.col("d.relationshiptoproposer"),
        "dateofbirth": parse_day_first(rd["birth_date"]),
        "ukresidencydate": F.col("d.ukresidencydate"),
        "accessothervehicles": F.col("d.accessothervehicles"),
        "licencetype": F.col("d.licencetype"), "passplusind": F.col("d.passplusind"),
        "licenceyears": F.col("d.licenceyears"), "licencemonths": F.col("d.licencemonths"),
        "maritalstatus": rd["marital_status"], "medicalcondition": rd["medical"],
        "mylicenceind": F.col("d.mylicenceind"), "mylicenceresult": F.col("d.mylicenceresult"),
        "nonmotorconvictions": rd["non_motoring_conviction"],
        "insurancerefused": F.col("d.insurancerefused"),
        "employersbusiness_full": F.col("d.employersbusiness_full"),
        "occupationcode_full": F.col("d.occupationcode_full"),
        "employmenttype_full": F.col("d.employmenttype_full"),
        "employersbusiness_part": F.col("d.employersbusiness_part"),
        "occupationcode_part": F.col("d.occupationcode_part"),
        "employmenttype_part": F.col("d.employmenttype_part"),
        **{f: more[f] for f in DRIVER_IN_DETAILS},
    }
    return first.select(*PAIR, "driver_no", *[_default(k, v).alias(k) for k, v in vals.items()])


def diff_drivers(rn_side: DataFrame, nb_side: DataFrame) -> DataFrame:
    """Twenty-five flags per driver number present on both sides of a pair."""
    rn = side_drivers(rn_side)
    nb = side_drivers(nb_side)
    names = [c for c in rn.columns if c not in PAIR and c != "driver_no"]
    rn = rn.select(*PAIR, "driver_no", *[F.col(c).alias(f"r_{c}") for c in names])
    nb = nb.select(*PAIR, "driver_no", *[F.col(c).alias(f"n_{c}") for c in names])
    j = shuffle_join(rn, nb, [*PAIR, "driver_no"])
    out = [_flag(F.col(f"r_{f}"), F.col(f"n_{f}")).alias(f) for f in DRIVER_FIELDS]
    return j.select(*PAIR, "driver_no", *out)


def counted_parts(rows: DataFrame) -> DataFrame:
    """The part of the sides' rows that ``diff_counts`` reads: of each list, the driver numbers."""
    numbers = [F.transform(f"{items}.driver_no", lambda n: F.struct(n.alias("driver_no"))).alias(items)
               for items in ("drivers", "claims", "convictions")]
    return rows.select(*PAIR, "side", "message_id", *numbers)


def diff_counts(rn_side: DataFrame, nb_side: DataFrame) -> DataFrame:
    """Flags for differing numbers of drivers, claims and convictions per pair."""
    frames = {"rn": rn_side, "nb": nb_side}

    def counts(side: str) -> DataFrame:
        r = frames[side]
        nums = F.array_distinct(F.transform(F.coalesce("drivers", F.array()),
                                            lambda d: d["driver_no"]))
        return r.select(*PAIR,
                        F.size(F.filter(nums, lambda x: x.isNotNull())).alias(f"{side}_drivers"),
                        F.size(F.coalesce("claims", F.array())).alias(f"{side}_claims"),
                        F.size(F.coalesce("convictions", F.array())).alias(f"{side}_convictions"))
    j = shuffle_join(counts("rn"), counts("nb"), PAIR)
    both = (F.col("rn_drivers") > 0) & (F.col("nb_drivers") > 0)
    return j.select(*PAIR, "rn_drivers", "nb_drivers",
                    F.when(both & (F.col("rn_drivers") != F.col("nb_drivers")), 1).otherwise(0)
                    .alias("drivers_flag"),
                    F.when(F.col("rn_claims") != F.col("nb_claims"), 1).otherwise(0)
                    .alias("claims_flag"),
                    F.when(F.col("rn_convictions") != F.col("nb_convictions"), 1).otherwise(0)
                    .alias("convictions_flag"))


def recent_rn_claims(rn_side: DataFrame, as_of: Column) -> DataFrame:
    """Renewal-side claims dated on or after ``as_of`` minus five years."""
    e = rn_side.select(*PAIR, F.posexplode("claims").alias("pos", "c"))
    return e.filter(F.col("c.claim_date") >= F.add_months(as_of, -12 * RECENT_YEARS))


def diff_claims(rn_side: DataFrame, nb_side: DataFrame, as_of: Column) -> DataFrame:
    """Each recent renewal claim: is it missing on the NB side, or its whole-pound cost?"""
    rn = recent_rn_claims(rn_side, as_of)
    nb = nb_side.select(*PAIR, F.explode("claims").alias("n"))
    on = [rn[k] == nb[k] for k in PAIR] + [
        rn["c.driver_no"] == nb["n.driver_no"], rn["c.claim_type"] == nb["n.claim_type"],
        rn["c.claim_date"] == nb["n.claim_date"], rn["c.at_fault"] == nb["n.at_fault"]]
    j = shuffle_join(rn, nb, on, "left").select(rn["rn_submission"], rn["nb_submission"], "pos", "c", "n")
    floor0 = (lambda c: F.floor(F.coalesce(c, F.lit(0))))
    same_cost = F.col("n").isNotNull() & (floor0(F.col("c.cost")) == floor0(F.col("n.cost")))
    agg = j.groupBy(*PAIR, "pos").agg(
        F.first("c").alias("c"),
        F.max(F.col("n").isNotNull().cast("int")).alias("__matched"),
        F.max(same_cost.cast("int")).alias("__same"))
    return agg.select(*PAIR, F.col("c.driver_no").alias("driver_no"),
                      F.col("c.claim_date").alias("claim_date"),
                      F.col("c.claim_type").alias("claim_type"),
                      (1 - F.col("__matched")).alias("claim_match"),
                      (1 - F.col("__same")).alias("cost_match"))


def diff_convictions(rn_side: DataFrame, nb_side: DataFrame) -> DataFrame:
    """Each renewal conviction against the same driver's NB convictions, best match."""
    rn = rn_side.select(*PAIR, F.posexplode("convictions").alias("pos", "c"))
    nb = nb_side.select(*PAIR, F.explode("convictions").alias("n"))
    on = [rn[k] == nb[k] for k in PAIR] + [rn["c.driver_no"] == nb["n.driver_no"]]
    j = shuffle_join(rn, nb, on, "left").select(rn["rn_submission"], rn["nb_submission"], "pos", "c", "n")
    code = F.when(F.col("n").isNotNull() & (F.col("c.code") == F.col("n.code")), 0).otherwise(1)
    date = F.when(F.col("n").isNotNull()
                  & (F.col("c.conviction_date") == F.col("n.conviction_date")), 0).otherwise(1)
    best = j.groupBy(*PAIR, "pos").agg(
        F.first("c").alias("c"),
        F.min(F.struct((code + date).alias("t"), code.alias("code_flag"),
                       date.alias("date_flag"))).alias("b"))
    return best.select(*PAIR, F.col("c.driver_no").alias("driver_no"),
                       F.col("c.code").alias("code"),
                       F.col("c.conviction_date").alias("conviction_date"),
                       F.col("b.code_flag").alias("code_flag"),
                       F.col("b.date_flag").alias("date_flag"))


def _s(*cols: str) -> Column:
    return sum((F.coalesce(F.col(c), F.lit(0)) for c in cols), F.lit(0))


# Issue groups summed from the policy and vehicle flags.
POLICY_GROUPS = {
    "date_issue": ("pricingrandomid",),
    "channel_issue": ("originalchanneltype", "originalchannelcode"),
    "proposer_issue": ("dateofbirth", "postcodefull", "homeownerind", "noofchildren",
                       "noofvehiclesavailabletofamily"),
    "cover_issue": ("covercode", "coverperiod", "volxsamt", "classofuse", "driversallowed",
                    "annualmileage"),
    "vehicle_issue": ("ownership", "keeper", "locationkeptovernight", "purchasedate",
                      "firstregdyear", "value", "manufacturer", "model", "bodytype", "noofseats",
                      "cubiccapacity", "fueltype", "transmissiontype", "modifiedind",
                      "personalimportind", "alarmimmobiliser", "trackerdevicefittedind"),
    "ncd_issue": ("claimedyears", "claimedentitlementreason", "claimedyearsearned",
                  "claimedprotectionreqdind"),
}
DRIVER_GROUPS = {
    "driver_issue": ("dateofbirth", "maritalstatus", "ukresidencydate", "nonmotorconvictions",
                     "accessothervehicles", "medicalcondition", "relationshiptoproposer"),
    "licence_issue": ("licenceyears", "licencemonths", "licencetype", "mylicenceind",
                      "mylicenceresult", "passplusind"),
    "part_emp_issue": ("employersbusiness_part", "occupationcode_part", "employmenttype_part"),
}
# Per-field driver sums of the data-issues report, as (report name, flag).
DRIVER_SUMS = (("driver_dateofbirth", "dateofbirth"), ("driver_maritalstatus", "maritalstatus"),
               ("ukresidencydate", "ukresidencydate"),
               ("nonmotorconvictions", "nonmotorconvictions"),
               ("accessothervehicles", "accessothervehicles"),
               ("medicalcondition", "medicalcondition"),
               ("relationshiptoproposer", "relationshiptoproposer"),
               ("licenceyears", "licenceyears"), ("licencemonths", "licencemonths"),
               ("licencetype", "licencetype"), ("mylicenceind", "mylicenceind"),
               ("mylicenceresult", "mylicenceresult"), ("passplusind", "passplusind"),
               ("employersbusiness_full", "employersbusiness_full"),
               ("occupationcode_full", "occupationcode_full"),
               ("employmenttype_full", "employmenttype_full"),
               ("employersbusiness_part", "employersbusiness_part"),
               ("occupationcode_part", "occupationcode_part"),
               ("employmenttype_part", "employmenttype_part"))


def _count_tails(rn_side: DataFrame, nb_side: DataFrame, as_of: Column) -> DataFrame:
    """Count flags and claim and conviction sums per pair (left-joinable)."""
    # The cut-off is a column of the row: a subquery may not sit inside a lambda.
    recent = F.filter(F.coalesce("claims", F.array()), lambda c: c["claim_date"] >= F.col("__cut"))
    rn = rn_side.withColumn("__cut", F.add_months(as_of, -12 * RECENT_YEARS))
    rn = rn.select(*PAIR, F.size(recent).alias("__clr"),
                        F.size(F.coalesce("convictions", F.array())).alias("__cnr"))
    nb = nb_side.select(*PAIR, F.size(F.coalesce("claims", F.array())).alias("__cln"),
                        F.size(F.coalesce("convictions", F.array())).alias("__cnn"))
    drv_rn = side_drivers(rn_side).groupBy(*PAIR).agg(F.count("driver_no").alias("__dr"))
    drv_nb = side_drivers(nb_side).groupBy(*PAIR).agg(F.count("driver_no").alias("__dn"))
    cl = diff_claims(rn_side, nb_side, as_of).groupBy(*PAIR).agg(
        F.sum("claim_match").alias("nb_claim_missing"),
        F.sum("cost_match").alias("nb_claim_wrong"))
    cv = diff_convictions(rn_side, nb_side).groupBy(*PAIR).agg(
        F.sum("code_flag").alias("conv_code_wrong"), F.sum("date_flag").alias("conv_date_wrong"))
    t = shuffle_join(rn, nb, PAIR)
    for part in (drv_rn, drv_nb, cl, cv):
        t = shuffle_join(t, part, PAIR, "left")
    z = (lambda c: F.coalesce(F.col(c), F.lit(0)))
    return t.select(
        *PAIR,
        F.when(F.col("__dr") != F.col("__dn"), 1).otherwise(0).alias("driver_num_issue"),
        F.when(z("__clr") != z("__cln"), 1).otherwise(0).alias("claim_num_issue"),
        "nb_claim_missing", "nb_claim_wrong",
        F.when(z("__cnr") != z("__cnn"), 1).otherwise(0).alias("conv_num_issue"),
        "conv_code_wrong", "conv_date_wrong")


def issue_summary(rn_side: DataFrame, nb_side: DataFrame, as_of: Column) -> DataFrame:
    """Twenty columns per pair: the pair, issue-group sums, count flags and sums."""
    pol = diff_policy(rn_side, nb_side)
    base = pol.select(*PAIR_DATES, *[_s(*cols).alias(k) for k, cols in POLICY_GROUPS.items()])
    drv = diff_drivers(rn_side, nb_side).groupBy(*PAIR).agg(
        *[F.sum(_s(*cols)).alias(k) for k, cols in DRIVER_GROUPS.items()])
    tails = _count_tails(rn_side, nb_side, as_of)
    j = shuffle_join(shuffle_join(base, tails, PAIR, "left"), drv, PAIR, "left")
    return j.select(*PAIR_DATES, *POLICY_GROUPS, "driver_num_issue", "driver_issue",
                    "licence_issue", "part_emp_issue", "claim_num_issue", "nb_claim_missing",
                    "nb_claim_wrong", "conv_num_issue", "conv_code_wrong", "conv_date_wrong")


def data_issues(rn_side: DataFrame, nb_side: DataFrame, as_of: Column) -> DataFrame:
    """Field-level differences per pair: 56 policy and vehicle columns, the driver
    count flag, 19 per-field driver sums, and claim and conviction columns."""
    pol = diff_policy(rn_side, nb_side)
    drv = diff_drivers(rn_side, nb_side).groupBy(*PAIR).agg(
        *[F.sum(flag).alias(name) for name, flag in DRIVER_SUMS])
    tails = _count_tails(rn_side, nb_side, as_of)
    j = shuffle_join(shuffle_join(pol, tails, PAIR, "left"), drv, PAIR, "left")
    return j.select(*pol.columns, "driver_num_issue", *[n for n, _ in DRIVER_SUMS],
                    "claim_num_issue", "nb_claim_missing", "nb_claim_wrong", "conv_num_issue",
                    "conv_code_wrong", "conv_date_wrong")
