"""Re-quote requests: rebuild each invite's risk as one nested document.

The matched rating request of every cohort invite gives the vehicle, no-claims,
drivers, occupations, claims, convictions and modifications; the pricing log
gives channel and household counts; the code lists give descriptions.  Child
records are grouped per (invite, driver) and then per invite with
``collect_list`` over small, bounded groups (one quote's drivers or claims),
so the nesting is a pair of ordinary aggregations.  Rendering uses Spark's
``to_xml``; nothing is built row by row in Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewscope.functions.dates import parse_day_first
from renewscope.functions.text import clean_conviction_code
from renewscope.operators.nested import prune_column
from renewscope.operators.joins import shuffle_join
from renewscope.operators.top1 import top1
from renewscope.plans import risk
from renewscope.plans.code_names import KEEPER_CODES, LICENCE_TYPES, MARITAL_STATUSES, OWNER_CODES, \
    OWNERS, RELATIONSHIPS, TITLES, recode
from renewscope.plans.request_fields import is_yes, main_user_numbers, medical_code
from renewscope.session import materialize
from renewscope.sources.codes import code_lookup, load_code_table

# Licence type every request declares.
REQUEST_LICENCE_TYPE = "F_FM"
# Days a request's timestamp lies ahead of the run.
REQUEST_TIMESTAMP_DAYS = 30
# Constant claim and conviction attributes of a prior-loss record.
PRIOR_LOSS_SOURCE = "Priorloss"

# Address parts kept even when empty.
MANDATORY_ADDRESS = ("line2", "line3", "town", "county")


def _flag(c: Column, value: str) -> Column:
    return F.when(c == value, "true").otherwise("false")


def _by_driver(df: DataFrame, name: str, record: Column) -> DataFrame:
    """Per (invite, driver): a list of child records in a fixed order."""
    return (df.groupBy("invite_submission", "driver_no")
              .agg(F.sort_array(F.collect_list(record)).alias(name)))


def nest_risk(matched: DataFrame, rating_message: DataFrame, pricing_match: DataFrame,
              pricing_detail: DataFrame, excess: DataFrame, cohort: DataFrame, codes: DataFrame,
              as_of: Column) -> DataFrame:
    """One nested risk row per invite with a proposer.

    Vehicle with equipment, cover, no-claims and modifications; the proposer
    with address, household, licence, employments, claims and convictions;
    additional drivers the same without address and household.  Children
    attach by driver number.
    """
    conv_desc = code_lookup(codes, "conviction").withColumnRenamed("code", "__cc")
    biz_desc = code_lookup(codes, "business").withColumnRenamed("code", "__bc")
    mod_desc = code_lookup(codes, "modification").withColumnRenamed("code", "__mc")

    veh = risk.matched_details(matched, rating_message, "vehicle", "ncd", "use_code",
                               "security_code", "cover_code", "instalments_requested",
                               "household_vehicles", "hazardous_goods", "modifications",
                               "homeowner", "children", "years_at_address")
    mods = (veh.select("invite_submission", F.posexplode("modifications").alias("pos", "code"))
            .join(mod_desc, F.col("code") == F.col("__mc"), "left")
            .groupBy("invite_submission")
            .agg(F.sort_array(F.collect_list(F.struct("pos", "code", "description"))).alias("__m")))
    veh = veh.join(mods, "invite_submission", "left").join(
        excess.select("invite_submission", "voluntary_excess"), "invite_submission", "left")
    v = F.col("vehicle")
    mod_list = F.transform(F.col("__m"), lambda m: F.struct(m["code"].alias("code"),
                                                            m["description"].alias("codeDesc")))
    owner, keeper = recode(v["ownership"], OWNER_CODES), recode(v["keeper"], KEEPER_CODES)
    van = F.struct(
        v["model_code"].alias("abiCode"), v["registration"].alias("registration"),
        v["first_reg_year"].alias("yearOfManufacture"), v["value"].alias("value"),
        v["purchase_date"].alias("purchaseDate"), v["engine_cc"].alias("engineSize"),
        v["seats"].alias("seats"), v["fuel"].alias("fuel"), v["body_type"].alias("bodyType"),
        v["transmission"].alias("transmission"),
        F.when(v["personal_import"] == "N", "false").otherwise("true").alias("imported"),
        _flag(v["drive_side"], "R").alias("rightHandDrive"), _flag(v["tracker"], "Y").alias("tracker"),
        _flag(v["trailer"], "Y").alias("towing"), _flag(F.col("hazardous_goods"), "Y").alias("hazardous"),
        v["kept_overnight"].alias("parkedOvernight"), v["kept_daytime"].alias("parkedDaytime"),
        owner.alias("owner"), recode(owner, OWNERS).alias("ownerDesc"),
        keeper.alias("registeredKeeper"), recode(keeper, OWNERS).alias("registeredKeeperDesc"),
        v["annual_mileage"].alias("annualMileage"),
        F.when(v["gross_weight"].isNull() | F.isnan(v["gross_weight"]), F.lit(10.0))
         .otherwise(v["gross_weight"]).alias("grossWeight"),
        F.struct(
            F.when(F.col("cover_code") == "01", "comprehensive").when(F.col("cover_code") == "02", "tpft")
             .when(F.col("cover_code") == "03", "thirdParty").alias("coverLevel"),
            F.col("use_code").alias("classOfUse"),
            F.coalesce(F.col("voluntary_excess"), F.lit(0)).alias("voluntaryExcess"),
            F.when(F.col("instalments_requested") == "Y", "3").otherwise("1").alias("paymentType"),
        ).alias("cover"),
        F.struct(F.col("ncd.claimed_years").alias("years"),
                 F.col("ncd.entitlement_reason").alias("howEarned"),
                 _flag(F.col("ncd.protection_required"), "Y").alias("protected"),
                 _flag(F.col("ncd.country_earned"), "GB").alias("earnedInUk"),
                 F.col("ncd.years_earned").isNotNull().cast("string").alias("namedDriver"),
                 F.coalesce("ncd.years_earned", F.lit(0)).alias("namedDriverYears")).alias("ncd"),
        F.col("security_code").alias("security"),
        mod_list.alias("modification"),
    )
    household = F.struct(_flag(F.col("homeowner"), "Y").alias("homeOwner"),
                         is_yes(F.col("children"), 1).cast("string").alias("anyChildren"),
                         F.coalesce("years_at_address", F.lit(0)).alias("yearsAtAddress"))
    vehicles = veh.select("invite_submission", F.col("household_vehicles"), van.alias("van"),
                          household.alias("household"))

    # Drivers: first element per number; children attach by number.
    d = risk.matched_details(matched, rating_message, "drivers", "driven_by")
    d = d.select("invite_submission", main_user_numbers(F.col("driven_by")).alias("main_users"),
                 F.posexplode("drivers").alias("pos", "e")) \
         .select("invite_submission", "pos", F.col("e.driver_no").alias("driver_no"), "e",
                 F.array_contains("main_users", F.col("e.driver_no")).alias("main_user"))
    d = top1(d, ["invite_submission", "driver_no"], [F.col("pos")], payload=["e", "main_user"])
    occ = risk.driver_occupations(matched, rating_message) \
        .join(biz_desc, F.col("business_code") == F.col("__bc"), "left")
    occ = _by_driver(occ, "employment", F.struct(
        (~F.col("is_primary")).alias("__secondary"), F.col("employment_type").alias("status"),
        F.col("occupation_code").alias("occupation"), F.col("business_code").alias("business"),
        F.col("description").alias("businessDesc")))
    claims = _by_driver(risk.recent_claims(matched, rating_message, as_of), "claim", F.struct(
        F.col("claim_date").alias("date"), F.col("claim_type").alias("type"),
        F.col("cost").alias("cost"), F.when(F.col("at_fault"), "true").otherwise("false").alias("fault"),
        F.when(F.col("ncd_lost"), "true").otherwise("false").alias("ncdLost"),
        F.lit(PRIOR_LOSS_SOURCE).alias("source"), F.lit("true").alias("settled")))
    conv = risk.driver_convictions(matched, rating_message) \
        .withColumn("code_clean", clean_conviction_code(F.col("code"))) \
        .join(conv_desc, F.col("code_clean") == F.col("__cc"), "left")
    conv = _by_driver(conv, "conviction", F.struct(
        parse_day_first(F.col("conviction_date")).alias("date"), F.col("code_clean").alias("code"),
        F.col("description").alias("codeDesc"), F.col("points").alias("points"),
        F.col("ban_length").alias("banMonths"), F.lit(PRIOR_LOSS_SOURCE).alias("source")))
    people = (d.join(occ, ["invite_submission", "driver_no"], "left")
               .join(claims, ["invite_submission", "driver_no"], "left")
               .join(conv, ["invite_submission", "driver_no"], "left"))
    e = F.col("e")
    person = F.struct(
        F.col("driver_no").alias("driverNumber"),
        F.struct(e["title"].alias("title"), recode(e["title"], TITLES).alias("titleDesc"),
                 e["first_name"].alias("forename"),
                 e["last_name"].alias("surname")).alias("fullName"),
        F.date_format(parse_day_first(e["birth_date"]), "yyyy-MM-dd").alias("dateOfBirth"),
        F.date_format(parse_day_first(e["residency_date"]), "yyyy-MM-dd").alias("ukResidentSince"),
        e["marital_status"].alias("maritalStatus"),
        recode(e["marital_status"], MARITAL_STATUSES).alias("maritalStatusDesc"),
        e["relationship"].alias("relationship"),
        recode(e["relationship"], RELATIONSHIPS).alias("relationshipDesc"),
        F.when(F.col("main_user"), "true").otherwise("false").alias("mainUser"),
        medical_code(e["medical"]).alias("medicalConditions"),
        _flag(e["policy_cancelled"], "Y").alias("policyDeclined"),
        _flag(e["non_motoring_conviction"], "Y").alias("nonMotoringConvictions"),
        F.struct(F.lit(REQUEST_LICENCE_TYPE).alias("type"),
                 F.lit(LICENCE_TYPES[REQUEST_LICENCE_TYPE]).alias("typeDesc"),
                 F.coalesce(e["licence_number"], F.lit("?")).alias("number"),
                 F.date_format(parse_day_first(e["licence_date"]), "yyyy-MM-dd").alias("date"))
         .alias("licence"),
        F.transform(F.col("employment"), lambda x: x.dropFields("__secondary")).alias("employment"),
        F.struct(F.col("claim").alias("claim")).alias("claims"),
        F.struct(F.col("conviction").alias("conviction")).alias("convictions"),
    )
    people = people.select("invite_submission", "driver_no", person.alias("p"))
    grouped = people.groupBy("invite_submission").agg(
        F.max(F.when(F.col("driver_no") == 1, F.col("p"))).alias("policyholder"),
        F.sort_array(F.collect_list(F.when(F.col("driver_no") != 1, F.col("p"))))
         .alias("additionalDriver"))
    grouped = grouped.filter(F.col("policyholder").isNotNull())

    addr = cohort.select("invite_submission", "renewal_date", "policy_number", F.struct(
        F.col("addressline1").alias("line1"), F.col("addressline2").alias("line2"),
        F.col("addressline3").alias("line3"), F.col("city").alias("town"),
        F.col("county").alias("county"), F.col("postcode").alias("postcode")).alias("address"))
    equipment = pricing_detail.select(F.col("message_id").alias("pricing_message_id"),
                                      F.col("vehicle").alias("equipment"))
    pm = shuffle_join(pricing_match.select("invite_submission", "noofdriversinfamily",
                                           "originalchannelcode", "pricing_message_id"),
                      equipment, "pricing_message_id", "left")
    out = (grouped.join(vehicles, "invite_submission").join(addr, "invite_submission", "left")
           .join(pm, "invite_submission", "left"))
    holder = (F.col("policyholder").withField("address", F.col("address"))
              .withField("household", F.col("household")))
    van = F.col("van").withField("equipment", F.struct(
        _flag(F.col("equipment.internalrackingshelving"), "Y").alias("internalRacking"),
        _flag(F.col("equipment.refrigerated"), "Y").alias("refrigerated"),
        _flag(F.col("equipment.signwritten"), "Y").alias("signWritten")))
    return out.select("invite_submission", "policy_number", "renewal_date", "household_vehicles",
                      "noofdriversinfamily", "originalchannelcode", van.alias("van"),
                      F.struct(holder.alias("policyholder"),
                               F.col("additionalDriver").alias("additionalDriver")).alias("drivers"))


def request_id(run_ts: Column, submission: Column) -> Column:
    """Deterministic request id in UUID layout from the run and the submission.

    A retried task or a rerun of the day sends the same id, so the quoting
    side can recognise a repeat.
    """
    h = F.sha2(F.concat_ws("|", F.date_format(run_ts, "yyyy-MM-dd'T'HH:mm:ss"), submission), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def stamp_requests(nested: DataFrame, run_ts: dt.datetime | Column) -> DataFrame:
    """Add request id, timestamp (run + 30 days), inception date and household counts."""
    ts = (run_ts if isinstance(run_ts, Column) else F.lit(run_ts)).cast("timestamp")
    return nested.select(
        "invite_submission", "policy_number",
        F.struct(
            request_id(ts, F.col("invite_submission")).alias("requestId"),
            F.date_format(F.timestamp_add("DAY", F.lit(REQUEST_TIMESTAMP_DAYS), ts),
                          "yyyy-MM-dd'T'HH:mm:ss").alias("timestamp"),
            F.date_format("renewal_date", "yyyy-MM-dd").alias("inceptionDate"),
            F.col("household_vehicles").alias("noOfVehiclesHousehold"),
            F.coalesce(F.col("noofdriversinfamily").cast("string"), F.lit("?"))
             .alias("noOfDriversHousehold"),
            F.col("originalchannelcode").alias("source"),
            "van", "drivers").alias("request"))


def prune_empty(stamped: DataFrame) -> DataFrame:
    """Remove empty, ``?`` and ``nan`` leaves, unused repeats and emptied parents.

    Mandatory address parts stay even when empty.
    """
    dtype = stamped.schema["request"].dataType
    return stamped.select("invite_submission", "policy_number",
                          prune_column(F.col("request"), dtype, MANDATORY_ADDRESS).alias("request"))


def render_requests(pruned: DataFrame) -> DataFrame:
    """One XML request document per invite, named ``final.<submission>.<policy>.xml``."""
    return pruned.select(
        "invite_submission", "policy_number",
        F.concat_ws(".", F.lit("final"), "invite_submission", "policy_number", F.lit("xml"))
         .alias("file_name"),
        F.col("request.requestId").alias("request_id"),
        F.to_xml(F.col("request"), {"rowTag": "request"}).alias("body"))


def request_documents(built: DataFrame) -> DataFrame:
    """Rendered requests as documents to store."""
    return built.select(F.lit("request").alias("kind"), F.col("invite_submission").alias("submission"),
                        "policy_number", "file_name", "request_id", "body")


def nested_requests(t, as_of: Column, cohort: DataFrame | None = None) -> DataFrame:
    """Nested risk of every cohort invite (default cohort: all renewal dates)."""
    from renewscope.plans import cohort as cohort_plan

    cohort = cohort if cohort is not None else cohort_plan.invite_base(t)
    # The cohort's own invites: a policy invited in earlier years has several.
    invites = cohort.select("policy_number", F.col("invite_reference").alias("invite_submission"),
                            "invite_timestamp", "brand")
    matched = materialize(risk.match_request(invites, t.rating_message))
    cohort = cohort.select(
        F.col("invite_reference").alias("invite_submission"), "policy_number", "renewal_date",
        "addressline1", "addressline2", "addressline3", "city", "county", "postcode")
    codes = load_code_table(t.code_list)
    # Every child list comes from the matched messages, so these leave the log once.
    messages = materialize(t.rating_message.join(
        matched.select("message_id", "date_created").distinct(), ["message_id", "date_created"], "left_semi"))
    return nest_risk(matched, messages,
                     risk.match_pricing_request(matched, t.pricing_message, "originalchannelcode"),
                     t.pricing_detail, risk.granted_excess(matched, t.rating_message), cohort, codes, as_of)


def build_requests(t, run_ts: dt.datetime | Column, as_of: Column,
                   cohort: DataFrame | None = None) -> DataFrame:
    """Every cohort invite with a matched rating request and a proposer, as XML."""
    return render_requests(prune_empty(stamp_requests(nested_requests(t, as_of, cohort), run_ts)))
