"""Quote features from the pricing and rating logs.

A quote is keyed by (date_created, correlation_id) of its pricing messages.
The single-message features (offers, credit) and the whole-log pivots
(commissions, selected offer) run over any set of pricing messages; the
feature table computes the same features inside the row of each chosen quote,
where all its lists are.  Only drivers are exploded and aggregated per quote,
with a map-side partial step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewscope.functions.dates import completed_years, months_since_floor_sql, parse_day_first, \
    within_years_sql
from renewscope.operators.days import on_days_of
from renewscope.operators.joins import shuffle_join
from renewscope.operators.slots import list_slots, slot_pivot
from renewscope.operators.top1 import first_per_number, top1

QUOTE_KEY = ["date_created", "correlation_id"]

# The panel: three insurers, each offered under two brands.  The last digit
# of a scheme code is the brand: 1 is HD, 2 is HP.
PANEL_SCHEMES = ("VAN11", "VAN12", "VAN21", "VAN22", "VAN31", "VAN32")
BRAND_BY_DIGIT = {"1": "HD", "2": "HP"}

# Licence types grouped as the features count them.
PROVISIONAL_LICENCES = ("P_PU", "U_PN", "O_PE", "0_PW", "O_PW", "P")
FULL_UK_LICENCES = ("F_FM", "F_FA", "F_FI", "F_FP", "F")
FULL_NON_UK_LICENCES = ("E_FE", "H_FN", "N_FW", "E")

# Offence classes (by the first two characters of a conviction code).  The
# three four-character codes can never equal a two-character prefix; they
# are kept as the audit defines the class.
DANGEROUS_OFFENCES = ("BA", "CD", "DD", "DR", "DG", "TT", "MR09", "MR29", "MR49")
SPEEDING_OFFENCE = "SP"
INSURANCE_OFFENCE = "IN"

# Sentinel reported when a quote has no claim or conviction to measure from.
NO_EVENT_MONTHS = 999

_INTEGER_TEXT = r"^\s*-?[0-9]+\s*$"


def _slot(scheme: str) -> str:
    return scheme.lower()


def brand_from_scheme(scheme: Column) -> Column:
    b = F.lit(None).cast("string")
    for digit, brand in BRAND_BY_DIGIT.items():
        b = F.when(scheme.endswith(digit), F.lit(brand)).otherwise(b)
    return b


def requests(pricing_message: DataFrame) -> DataFrame:
    return pricing_message.filter(F.col("message_kind") == "request")


def responses(pricing_message: DataFrame) -> DataFrame:
    return pricing_message.filter(F.col("message_kind") == "response")


# Whole-log features -------------------------------------------------------

def quote_offers(pricing_message: DataFrame) -> DataFrame:
    """One row per offer of every pricing request, with the message's quote key."""
    e = requests(pricing_message).select("message_id", *QUOTE_KEY, F.explode("offers").alias("o"))
    return e.select("message_id", *QUOTE_KEY, F.col("o.scheme").alias("scheme"),
                    F.col("o.brand").alias("brand"),
                    brand_from_scheme(F.col("o.scheme")).alias("brand_from_scheme"),
                    F.col("o.new_details").alias("new_details"),
                    F.col("o.is_incumbent").alias("is_incumbent"), F.col("o.net").alias("net"),
                    F.col("o.net_pncd").alias("net_pncd"),
                    F.col("o.commission").alias("commission"))


def _offer_results(pricing_message: DataFrame) -> DataFrame:
    return responses(pricing_message).select(
        "message_id", *QUOTE_KEY, F.posexplode("offer_results").alias("pos", "r"))


COMMISSION_FIELDS = ("commission", "commission_pncd")


def _panel_slots(panel) -> dict:
    """For each panel scheme, what an offer or offer result must meet to be in its slot."""
    def fits(scheme: str):
        return lambda o: (o["scheme"] == scheme) & (o["is_incumbent"] == "N")
    return {_slot(s): fits(s) for s in panel}


def _commission_slots(panel) -> dict:
    return {"inc": lambda r: r["is_incumbent"] == "Y"} | _panel_slots(panel)


def commission_pivot(pricing_message: DataFrame, panel=PANEL_SCHEMES) -> DataFrame:
    """Commission and PNCD commission of the incumbent and each panel scheme per quote.

    A slot takes the element of the least message id, then earliest in its
    list; quotes whose responses hold no element still get a row of NULLs.
    """
    r = _offer_results(pricing_message).select("*", *[f"r.{c}" for c in COMMISSION_FIELDS])
    slots = {name: fits(F.col("r")) for name, fits in _commission_slots(panel).items()}
    wide = slot_pivot(r, QUOTE_KEY, slots, [F.col("message_id"), F.col("pos")], COMMISSION_FIELDS)
    keys = responses(pricing_message).select(*QUOTE_KEY).distinct()
    return shuffle_join(keys, wide, QUOTE_KEY, "left")


def _selected() -> Column:
    return F.filter("offer_results", lambda r: r["is_selected"] == "Y")


def selected_offer(pricing_message: DataFrame) -> DataFrame:
    """The selected offer per responded quote; NULLs unless exactly one was selected."""
    # Only selected elements count, so the others stay out of the shuffle.
    r = responses(pricing_message).select(*QUOTE_KEY, F.explode_outer(_selected()).alias("r")).distinct()
    agg = r.groupBy(*QUOTE_KEY).agg(
        F.count("r").alias("n_selected"),
        F.min(F.when(F.col("r").isNotNull(), F.struct(
            "r.scheme", "r.is_incumbent", "r.commission", "r.commission_pncd"))).alias("__s"))
    one = F.col("n_selected") == 1
    return agg.select(*QUOTE_KEY, "n_selected",
                      *[F.when(one, F.col(f"__s.{c}")).alias(c) for c in
                        ("scheme", "is_incumbent", "commission", "commission_pncd")],
                      F.when(F.col("n_selected") > 1, 1).otherwise(0).alias("more_selected"))


def _score(e: Column) -> Column:
    """The value of an enrichment element as an integer, else NULL."""
    return F.when(e["value"].rlike(_INTEGER_TEXT), F.trim(e["value"]).try_cast("int"))


def _is_score(e: Column, key: str) -> Column:
    return (e["type"] == "Credit") & (e["key"] == key)


def _credit_match(score: Column, id_score: Column) -> Column:
    no_match = (F.coalesce(score, F.lit(0)) == 0) & (F.coalesce(id_score, F.lit(99)) == 99)
    return F.when(no_match, "X").otherwise("L")


def credit_features(pricing_message: DataFrame) -> DataFrame:
    """Credit score, identity score and credit-match code per priced quote.

    Scores are the largest integer value of their key; the match is ``X``
    when the score is missing or 0 and the identity score missing or 99.
    A value too large for an integer counts as missing.
    """
    e = requests(pricing_message).select(*QUOTE_KEY, F.explode_outer("enrichment").alias("e"))
    element = F.col("e")
    agg = e.groupBy(*QUOTE_KEY).agg(
        F.max(F.when(_is_score(element, "Score"), _score(element))).alias("score"),
        F.max(F.when(_is_score(element, "IDScore"), _score(element))).alias("id_score"))
    return agg.select("*", _credit_match(F.col("score"), F.col("id_score")).alias("credit_match"))


def _first_per_driver(df: DataFrame, key: list[str], fields: list[str]) -> DataFrame:
    return top1(df, [*key, "driver_no"], [F.col("pos")], payload=fields)


def completed_years_by_driver(pricing_message: DataFrame, rating_message: DataFrame) -> DataFrame:
    """Each priced driver's completed years at the policy effective date.

    The birth date comes from the rating request with the same submission
    and correlation id (least message id), same driver number, first element.
    """
    req = requests(pricing_message)
    pd_ = req.select("message_id", "quote_reference", "correlation_id",
                     F.col("policy.effectivedate").alias("effectivedate"),
                     F.posexplode("drivers").alias("pos", "d"))
    pd_ = pd_.select("message_id", "quote_reference", "correlation_id", "effectivedate", "pos",
                     F.col("d.driver_no").alias("driver_no"))
    pd_ = _first_per_driver(pd_, ["message_id"],
                            ["quote_reference", "correlation_id", "effectivedate"])
    rr = (rating_message.filter(F.col("message_kind") == "request")
          .groupBy("quote_reference", "correlation_id")
          .agg(F.min("message_id").alias("__rid")))
    rd = (rating_message.select(F.col("message_id").alias("__rid"),
                                F.posexplode("drivers").alias("pos", "d"))
          .join(rr.select("__rid"), "__rid", "left_semi")
          .select("__rid", "pos", F.col("d.driver_no").alias("driver_no"),
                  F.col("d.birth_date").alias("birth_text")))
    rd = _first_per_driver(rd, ["__rid"], ["birth_text"])
    rd = rd.join(rr, "__rid").select("quote_reference", "correlation_id", "driver_no",
                                     parse_day_first(F.col("birth_text")).alias("birth_date"))
    out = pd_.join(rd, ["quote_reference", "correlation_id", "driver_no"], "left")
    return out.select("message_id", "driver_no", "birth_date", "effectivedate",
                      completed_years("birth_date", "effectivedate").alias("age"))


# Entities of chosen quotes -------------------------------------------------

def chosen_quotes(located: DataFrame) -> DataFrame:
    """Stacked submissions that found a pricing request, one row per quote key."""
    return (located.filter(F.col("request_id").isNotNull())
            .select(F.col("submission").alias("submissionnumber"), *QUOTE_KEY,
                    "request_id", "rating_id", "rating_day", "response_id", "response_day"))


POLICY_FIELDS = ("policynumber", "transactiontype", "originalchanneltype", "originalchannelcode",
                 "pricingrandomid", "homeownerind", "effectivedate", "inceptiondate",
                 "insurancepaymenttype", "timeataddress", "noofchildren", "noofdriversinfamily",
                 "noofvehiclesavailabletofamily", "instalments", "brokertenure", "apr")
VEHICLE_FIELDS = ("model", "manufacturer", "bodytype", "firstregdyear", "cubiccapacity",
                  "fueltype", "value", "annualmileage", "covercode", "classofuse", "volxsamt",
                  "ownership", "keeper", "grossweight", "claimedyears", "claimedyearsearned",
                  "claimedprotectionreqdind", "nonstandardvan", "motortrade")
# Fields that the pricing log keeps apart, in its further details.
POLICY_DETAILS = ("accountnumber", "campaigncode", "currentdate", "enddate", "firstseendate",
                  "daystoinception", "seentoinception", "emaildomain", "insurertenure", "deposit",
                  "existingcustomer", "userrole", "mtacount", "lastmtadate")
VEHICLE_DETAILS = ("alarmimmobiliser", "claimedentitlementreason", "coverperiod", "driversallowed",
                   "righthanddrive", "locationkeptovernight", "modifiedind", "noofseats",
                   "ownedmonths", "ownedyears", "personalimportind", "purchasedate",
                   "trackerdevicefittedind", "transmissiontype", "vehicleage",
                   "carryhazardousgoods", "internalrackingshelving", "signwritten",
                   "refrigerated", "towtrailer")


def quote_entities(chosen: DataFrame, pricing_message: DataFrame, rating_message: DataFrame,
                   pricing_detail: DataFrame) -> DataFrame:
    """One nested row per chosen quote: policy, vehicle and child lists.

    Policy and vehicle come from the pricing request; the proposer's birth
    date (a NULL driver number read as 1) and the vehicle postcode come from
    the correlated rating request.  Quotes without a rating proposer are
    dropped, as the audit requires both logs.  Child lists stay nested
    (drivers, claims, convictions, enrichment, offers) with the response's
    offer results beside them.  ``policy_details`` and ``vehicle_details`` hold
    the request's further details, NULL where it has none.  ``chosen`` should be
    stored: its days decide which days of the logs are read.
    """
    req = on_days_of(pricing_message, chosen, "date_created").select(
        F.col("message_id").alias("request_id"), "pncd",
        "policy", "vehicle", "drivers", "claims", "convictions", "enrichment", "offers")
    rat = on_days_of(rating_message, chosen, "rating_day").select(
        F.col("message_id").alias("rating_id"), F.col("date_created").alias("rating_day"),
        F.col("drivers").alias("__rd"), F.col("vehicle.postcode").alias("postcodefull"))
    res = on_days_of(pricing_message, chosen, "response_day").select(
        F.col("message_id").alias("response_id"), F.col("date_created").alias("response_day"),
        "offer_results")
    details = pricing_detail.select(F.col("message_id").alias("request_id"),
                                    F.col("policy").alias("policy_details"),
                                    F.col("vehicle").alias("vehicle_details"))
    # Ids find the rating request and the response first; everything then meets on the request
    # id, so the wide request rows are shuffled once.
    rated = shuffle_join(chosen.drop("response_day"), rat, ["rating_id", "rating_day"])
    replied = shuffle_join(chosen.select("request_id", "response_id", "response_day"), res,
                           ["response_id", "response_day"]).select("request_id", "offer_results")
    q = shuffle_join(rated, req, "request_id")
    q = shuffle_join(shuffle_join(q, details, "request_id", "left"), replied, "request_id", "left")
    proposer = F.get(F.filter("__rd", lambda d: F.coalesce(d["driver_no"], F.lit(1)) == 1), 0)
    q = q.withColumn("dateofbirth", parse_day_first(proposer["birth_date"])) \
         .filter(proposer.isNotNull())
    return q.select("submissionnumber", *QUOTE_KEY, "request_id", "rating_id", "response_id",
                    "pncd", *[F.col(f"policy.{f}").alias(f) for f in POLICY_FIELDS],
                    "dateofbirth", "policy_details", "vehicle", "vehicle_details", "postcodefull",
                    "drivers",
                    F.col("__rd").alias("rating_drivers"), "claims", "convictions",
                    "enrichment", "offers", "offer_results")


def quote_drivers(entities: DataFrame) -> DataFrame:
    """One row per driver of each quote: pricing fields plus rating-log ones.

    Each side keeps its first element per driver number; the two meet on the
    driver number, so every driver is counted once.
    """
    key = ["submissionnumber", *QUOTE_KEY]
    pd_ = entities.select(*key, "effectivedate", "rating_drivers",
                          F.explode(first_per_number("drivers", "driver_no")).alias("d"))
    rated = F.filter("rating_drivers", lambda r: r["driver_no"] == F.col("d.driver_no"))
    j = pd_.select(*key, "effectivedate", "d", F.get(rated, 0).alias("r")).filter(F.col("r").isNotNull())
    return j.select(*key, "effectivedate", "d.*",
                    parse_day_first(F.col("r.birth_date")).alias("dateofbirth"),
                    F.col("r.marital_status").alias("maritalstatus"),
                    F.col("r.medical").alias("medicalcondition"),
                    F.col("r.non_motoring_conviction").alias("nonmotorconvictions"))


def offer_pivot(entities: DataFrame, panel=PANEL_SCHEMES) -> DataFrame:
    """Nine offer slots per quote, 71 columns: last annualised, previous year,
    incumbent and the six panel schemes.  A slot with several offers takes the
    first in list order."""
    return _with_offers(entities.select(*QUOTE_KEY, "offers"), panel).drop("offers")


def _with_offers(entities: DataFrame, panel) -> DataFrame:
    head = ["referral", "brand", "scheme", "net", "net_pncd", "commission"]
    panel_fields = ["referral", "net", "net_pncd", "variant", "excess_granted", "ncd_granted",
                    "rated_area", "rated_terms", "rated_category"]
    slots = {"last_annualised": lambda o: o["new_details"] == "L",
             "previous_year": lambda o: o["new_details"] == "P",
             "incumbent": lambda o: (o["new_details"] == "Y") & (o["is_incumbent"] == "Y")}
    fields = {"last_annualised": head, "previous_year": head, "incumbent": head[:5]}
    of_panel = _panel_slots(panel)
    return list_slots(entities, "offers", slots | of_panel, fields | dict.fromkeys(of_panel, panel_fields))


def driver_features(drivers: DataFrame) -> DataFrame:
    """Forty-two driver features per quote (ages, residency, licence, indicators,
    employment and household counts)."""
    key = ["submissionnumber", *QUOTE_KEY]
    md = F.col("driver_no") == 1
    months = F.when(F.col("licencemonths") > 240, 240).otherwise(F.col("licencemonths"))
    years = F.when(F.col("licenceyears") > 20, 20).otherwise(F.col("licenceyears"))
    d = drivers.select(
        *key, "driver_no", months.alias("lm"), years.alias("ly"),
        completed_years("dateofbirth", "effectivedate").alias("age"),
        completed_years("ukresidencydate", "effectivedate").alias("res"),
        "relationshiptoproposer", "accessothervehicles", "medicalcondition",
        "nonmotorconvictions", "licencetype", "passplusind", "employmenttype_full",
        "employersbusiness_full", "occupationcode_full", "employmenttype_part")
    d = d.withColumn("from_birth", F.when(F.col("res") >= F.col("age"), "Y").otherwise("N"))
    age, res = F.col("age"), F.col("res")
    full, part = F.col("employmenttype_full"), F.col("employmenttype_part")

    def count(cond: Column) -> Column:
        return F.sum(F.when(cond, 1).otherwise(0))

    def either(*codes: str) -> Column:
        return count(full.isin(*codes) | part.isin(*codes))

    def of_md(c: Column, default=None) -> Column:
        return F.max(F.when(md, c).otherwise(F.lit(default) if default is not None else None))

    younger = age > res
    return d.groupBy(*key).agg(
        F.min(F.when(md, age)).alias("age"), F.min(age).alias("agemin"),
        F.avg(age).alias("agemean"), F.max(age).alias("agemax"),
        F.max(F.when(md & younger, res).otherwise(0)).alias("ukresidentyears"),
        F.min(F.when(younger, res)).alias("ukresidentyearsmin"),
        F.avg(F.when(younger, res)).alias("ukresidentyearsmean"),
        of_md(F.col("from_birth")).alias("ukresidentfrombirth"),
        F.min("from_birth").alias("ukresidentfrombirthmin"),
        F.avg(F.when(F.col("from_birth") == "Y", 1).otherwise(0)).alias("ukresidentfrombirthmean"),
        F.max(F.when(md, F.col("ly")).otherwise(0)).alias("licenceyears"),
        F.min("ly").alias("licenceyearsmin"), F.max("ly").alias("licenceyearsmax"),
        F.avg("ly").alias("licenceyearsmean"),
        F.max(F.when(md, F.col("lm")).otherwise(0)).alias("licencemonths"),
        F.min("lm").alias("licencemonthsmin"), F.avg("lm").alias("licencemonthsmean"),
        of_md(F.col("licencetype")).alias("licencetype"),
        count(F.col("licencetype").isin(*PROVISIONAL_LICENCES)).alias("licencetypeprovisional"),
        count(F.col("licencetype").isin(*FULL_UK_LICENCES)).alias("licencetypefulluk"),
        count(F.col("licencetype").isin(*FULL_NON_UK_LICENCES)).alias("licencetypefullnonuk"),
        of_md(F.col("passplusind")).alias("passplusind"),
        of_md(F.col("accessothervehicles")).alias("accessothervehicles"),
        count(F.coalesce(F.col("accessothervehicles"), F.lit("N")) != "N")
        .alias("accessothervehiclestotal"),
        of_md(F.col("medicalcondition")).alias("medicalcondition"),
        count(~F.col("medicalcondition").isin("99_NO", "N")).alias("medicalconditiontotal"),
        of_md(F.col("nonmotorconvictions")).alias("nonmotorconvictions"),
        of_md(full).alias("employmenttype"),
        of_md(F.col("employersbusiness_full")).alias("employersbusiness"),
        of_md(F.col("occupationcode_full")).alias("occupationcode"),
        F.max(F.when(md & part.isNotNull(), 1).otherwise(0)).alias("employmenttypeparttime"),
        either("E").alias("employmenttypetotale"), either("S").alias("employmenttypetotals"),
        either("R").alias("employmenttypetotalr"), either("H").alias("employmenttypetotalh"),
        either("F").alias("employmenttypetotalf"), either("U", "N").alias("employmenttypetotalu"),
        F.count("driver_no").alias("drivertotal"),
        count(F.col("relationshiptoproposer") == "M").alias("driverparents"),
        count(F.col("relationshiptoproposer") == "O").alias("driverchildren"),
        count(F.col("relationshiptoproposer").isin("S", "A", "J", "W")).alias("driverotherrelative"),
        count(F.col("relationshiptoproposer") == "U").alias("drivernonrelative"),
    )


# The look-back features are many small expressions over each row's lists.
# They are written as SQL text: one expression is then one call to the JVM,
# where building it from Python lambdas costs dozens.

def _in_row(items: str, var: str, cond: str, value: str | None = None) -> str:
    """SQL: count (or sum of ``value``) over the list elements meeting ``cond``.

    ``cond`` and ``value`` are SQL over the element ``var`` and the row.
    """
    kept = f"filter(coalesce({items}, array()), {var} -> {cond})"
    if value is None:
        return f"cast(size({kept}) as bigint)"
    return (f"aggregate({kept}, cast(0 as decimal(22,2)), "
            f"(acc, {var}) -> cast(acc + coalesce({value}, 0) as decimal(22,2)))")


def _row_min(items: str, var: str, value: str, name: str) -> Column:
    """Least ``value`` over the list, else the no-event sentinel."""
    return F.expr(f"coalesce(array_min(transform(coalesce({items}, array()), {var} -> {value})), "
                  f"{NO_EVENT_MONTHS}) AS {name}")


def _sql_list(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


def _within_years(event: str, years: int) -> str:
    return within_years_sql(event, "effectivedate", years)


def _months_since_floor(event: str) -> str:
    return months_since_floor_sql("effectivedate", event)


def claim_feature_columns() -> list[Column]:
    """Thirty-five claim look-back features computed inside each quote row.

    The claims list and the effective date sit in the same row, so the
    features need no shuffle: each is a filtered count, sum or minimum over
    the list.  A quote without claims gets zero counts and 999 months.
    """
    md, ad = "cl.driver_no = 1", "cl.driver_no != 1"
    fault, nonfault = "cl.at_fault = 'Y'", "cl.at_fault = 'N'"
    windscreen, accident = "cl.claim_type = 'W'", "cl.claim_type = 'A'"
    other = "NOT cl.claim_type IN ('A', 'W')"

    def n(name: str, *conds: str) -> Column:
        return F.expr(f"{_in_row('claims', 'cl', ' AND '.join(conds))} AS {name}")

    cols = []
    for y in (1, 5):
        w = _within_years("cl.claim_date", y)
        cols += [n(f"claimmdl{y}y", md, w), n(f"claimadl{y}y", ad, w), n(f"claiml{y}y", w)]
    for y in (1, 5):
        w = _within_years("cl.claim_date", y)
        cols += [n(f"claimfaultmdl{y}y", md, w, fault), n(f"claimfaultadl{y}y", ad, w, fault),
                 n(f"claimfaultl{y}y", w, fault)]
    for y in (1, 5):
        w = _within_years("cl.claim_date", y)
        cols += [n(f"claimnonfaultmdl{y}y", md, w, nonfault),
                 n(f"claimnonfaultadl{y}y", ad, w, nonfault),
                 n(f"claimnonfaultl{y}y", w, nonfault)]
    for y in (1, 5):
        w = _within_years("cl.claim_date", y)
        cols += [F.expr(f"ceil({_in_row('claims', 'cl', w, value='cl.cost')}) AS claimcostl{y}y"),
                 n(f"claimwindscreenl{y}y", w, windscreen),
                 n(f"claimaccidentl{y}y", w, accident),
                 n(f"claimfaultwindscreenl{y}y", w, windscreen, fault),
                 n(f"claimfaultaccidentl{y}y", w, accident, fault),
                 n(f"claimotherl{y}y", w, other),
                 n(f"claimfaultotherl{y}y", w, other, fault)]
    since = _months_since_floor("cl.claim_date")
    cols += [_row_min("claims", "cl", since, "claimmonthssince"),
             _row_min("claims", "cl", f"CASE WHEN {md} THEN {since} ELSE {NO_EVENT_MONTHS} END",
                      "claimmdmonthssince"),
             _row_min("claims", "cl", f"CASE WHEN {ad} THEN {since} ELSE {NO_EVENT_MONTHS} END",
                      "claimadmonthssince")]
    return cols


def conviction_feature_columns() -> list[Column]:
    """Thirteen conviction features computed inside each quote row."""
    prefix = "substring(cv.code, 1, 2)"

    def n(name: str, *conds: str) -> Column:
        return F.expr(f"{_in_row('convictions', 'cv', ' AND '.join(conds))} AS {name}")

    cols = []
    for y in (1, 5):
        w = _within_years("cv.conviction_date", y)
        cols += [n(f"convictionmdl{y}y", "cv.driver_no = 1", w),
                 n(f"convictionadl{y}y", "cv.driver_no != 1", w),
                 n(f"convictionl{y}y", w)]
    since = _months_since_floor("cv.conviction_date")
    cols += [
        F.expr("cast(size(coalesce(convictions, array())) as bigint) AS convictiontotal"),
        n("convictionnonspeeding", f"{prefix} != '{SPEEDING_OFFENCE}'"),
        n("convictiondangerous", f"{prefix} IN ({_sql_list(DANGEROUS_OFFENCES)})"),
        n("convictioninsurance", f"{prefix} = '{INSURANCE_OFFENCE}'"),
        # This one is rounded where the others are floored, as the audit defines it.
        _row_min("convictions", "cv",
                 "cast(round(months_between(effectivedate, cv.conviction_date, false)) as int)",
                 "convictionmonthssince"),
        _row_min("convictions", "cv",
                 f"CASE WHEN cv.driver_no = 1 THEN {since} ELSE {NO_EVENT_MONTHS} END",
                 "convictionmdmonthssince"),
        _row_min("convictions", "cv",
                 f"CASE WHEN cv.driver_no != 1 THEN {since} ELSE {NO_EVENT_MONTHS} END",
                 "convictionadmonthssince")]
    return cols


def claim_features(entities: DataFrame) -> DataFrame:
    """Claim features of every quote that declares at least one claim."""
    key = ["submissionnumber", *QUOTE_KEY]
    return (entities.filter(F.size(F.coalesce("claims", F.array())) > 0)
            .select(*key, *claim_feature_columns()))


def conviction_features(entities: DataFrame) -> DataFrame:
    """Conviction features of every quote that declares at least one conviction."""
    key = ["submissionnumber", *QUOTE_KEY]
    return (entities.filter(F.size(F.coalesce("convictions", F.array())) > 0)
            .select(*key, *conviction_feature_columns()))


# Postcode areas of each region.  An area is the first letter of a
# postcode when its second character is a digit, else the first two.
REGION_AREAS = {
    "East Anglia": ("CB", "CO", "IP", "NR", "PE"),
    "East Midlands": ("DE", "LE", "LN", "NG", "NN", "SK"),
    "London": ("E", "EC", "N", "NW", "SE", "SW", "W", "WC"),
    "North": ("CA", "DH", "LA", "NE", "SR", "TS"),
    "North West": ("BB", "BL", "CW", "FY", "L", "M", "OL", "PR", "WA", "WN"),
    "Northern Ireland": ("BT",),
    "Other Islands": ("GY", "IM", "JE"),
    "Outer London": ("BR", "CR", "DA", "EN", "HA", "IG", "KT", "RM", "SL", "SM", "TW", "UB"),
    "Scotland": ("AB", "DD", "DG", "EH", "FK", "G", "HS", "IV", "KA", "KW", "KY", "ML", "PA",
                 "PH", "TD", "ZE"),
    "South East": ("AL", "BN", "CM", "CT", "GU", "HP", "LU", "ME", "MK", "OX", "PO", "RG", "RH",
                   "SG", "SO", "SS", "TN", "WD"),
    "South West": ("BA", "BH", "BS", "DT", "EX", "GL", "PL", "SN", "SP", "TA", "TQ", "TR"),
    "Wales": ("CF", "CH", "LD", "LL", "NP", "SA", "SY"),
    "West Midlands": ("B", "CV", "DY", "HR", "ST", "TF", "WR", "WS", "WV"),
    "Yorkshire": ("BD", "DL", "DN", "HD", "HG", "HU", "HX", "LS", "S", "WF", "YO"),
}


def postcode_area(postcode: Column) -> Column:
    second_is_digit = F.substring(postcode, 2, 1).rlike("[0-9]")
    return F.upper(F.when(second_is_digit, F.substring(postcode, 1, 1))
                   .otherwise(F.substring(postcode, 1, 2)))


def postcode_region(postcode: Column) -> Column:
    """Region of a postcode's area; NULL for an unknown area."""
    pairs = [x for region, areas in REGION_AREAS.items() for a in areas
             for x in (F.lit(a), F.lit(region))]
    return F.create_map(*pairs)[postcode_area(postcode)]


# Codes of the feature table for class of use and cover.
USE_DESCRIPTIONS = {"01": "Social, Domestic, Pleasure and Commuting",
                    "04": "Social, Domestic and Pleasure Only",
                    "09": "Business Use - Haulage", "10": "Business Use - Own Goods"}
COVER_DESCRIPTIONS = {"01": "comprehensive", "02": "tpft", "03": "thirdparty"}
UNDEFINED = "Not Yet Defined"

# Occupations the vulnerability rule names.
VULNERABLE_OCCUPATIONS = ("42D", "43D")


def vulnerable_flag(age: Column, occupation: Column, credit_match: Column, score: Column,
                    payment_type: Column, resident_years: Column) -> Column:
    """1 when any of the five rules holds, else 0."""
    return (F.when(age >= 70, 1)
             .when(occupation.isin(*VULNERABLE_OCCUPATIONS), 1)
             .when((credit_match == "L") & (score < 100) & (payment_type == 3), 1)
             .when((credit_match != "L") & (age >= 25), 1)
             .when((resident_years < 6) & (score < 150), 1)
             .otherwise(0))


def _lookup(c: Column, table: dict[str, str], default: str) -> Column:
    m = F.create_map(*[x for k, v in table.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(m[c], F.lit(default))


def quote_features(entities: DataFrame, panel=PANEL_SCHEMES) -> DataFrame:
    """The wide feature table, one row per chosen quote.

    A quote must have offer results, a vehicle and a driver known to both logs.
    Missing claim and conviction counts are 0 and missing months-since 999.
    All but the driver features are computed inside the quote's row.
    """
    key = [*QUOTE_KEY, "submissionnumber"]
    q = entities.filter((F.size(F.coalesce("offer_results", F.array())) > 0) & F.col("vehicle").isNotNull())
    q = list_slots(_with_offers(q, panel), "offer_results", _commission_slots(panel),
                   dict.fromkeys(_commission_slots(panel), COMMISSION_FIELDS))
    slots = [c for c in q.columns if c not in entities.columns]
    q = q.withColumns({"__selected": F.array_distinct(_selected())} | {
        name: F.array_max(F.transform(F.filter("enrichment", lambda e: _is_score(e, score)), _score))
        for name, score in (("credit_score", "Score"), ("id_score", "IDScore"))})
    selected = F.when(F.size("__selected") == 1, F.get("__selected", 0))
    veh = [*[f"vehicle.{f}" for f in VEHICLE_FIELDS], *[f"vehicle_details.{f}" for f in VEHICLE_DETAILS],
           "postcodefull",
           _lookup(F.col("vehicle.classofuse"), USE_DESCRIPTIONS, UNDEFINED).alias("classofuse_mod"),
           _lookup(F.col("vehicle.covercode"), COVER_DESCRIPTIONS, UNDEFINED).alias("cover_code_mod"),
           postcode_region(F.col("postcodefull")).alias("risk_area")]
    crd = ["credit_score", "id_score", "credit_match"]
    q = q.select(*key, "request_id", "rating_id", "response_id", "pncd",
                 *POLICY_FIELDS, *[f"policy_details.{f}" for f in POLICY_DETAILS],
                 "dateofbirth", *claim_feature_columns(), *conviction_feature_columns(), *slots,
                 F.when(F.size("__selected") > 1, 1).otherwise(0).alias("more_selected"),
                 *[selected[f].alias(name) for name, f in (
                     ("selected_scheme", "scheme"), ("selected_incumbent", "is_incumbent"),
                     ("selected_commission", "commission"),
                     ("selected_commission_pncd", "commission_pncd"))],
                 *veh, *crd[:2], _credit_match(F.col("credit_score"), F.col("id_score")).alias(crd[2]))
    drv = driver_features(quote_drivers(entities))
    f = shuffle_join(q, drv, key)
    f = f.select(*[c for c in f.columns if c not in crd], *crd)
    return f.withColumn("vulnerable", vulnerable_flag(
        F.col("age"), F.col("occupationcode"), F.col("credit_match"), F.col("credit_score"),
        F.col("insurancepaymenttype"), F.col("ukresidentyears")))
