"""Invited, cheapest and new-business prices on hand-made quotes."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from renewscope import jobs
from renewscope.plans import audit

SLOTS = [scheme.lower() for pair in audit.PANEL_INSURERS for scheme in pair]
DAY = dt.date(2024, 6, 3)


def renewal(spark, **values):
    """A feature row of renewal R1; prices not given are NULL."""
    text = ["submissionnumber", "pncd", "incumbent_brand", "incumbent_scheme", "selected_incumbent", "selected_scheme"]
    money = ["incumbent_net", "incumbent_net_pncd", "inc_commission", "inc_commission_pncd",
             "selected_commission", "selected_commission_pncd",
             *[f"{s}_{x}" for s in SLOTS for x in ("net", "net_pncd", "commission", "commission_pncd")]]
    row = {"submissionnumber": "R1", "pncd": "N", "incumbent_brand": "HD", "incumbent_scheme": "VAN99"} | values
    schema = ", ".join([f"{c} string" for c in text] + [f"{c} decimal(12,2)" for c in money] + ["instalments int"])
    cells = [row.get(c) for c in text] + [None if row.get(c) is None else Decimal(row[c]) for c in money]
    return spark.createDataFrame([(*cells, row.get("instalments"))], schema)


@pytest.fixture(scope="module")
def pairs(spark):
    return spark.createDataFrame([("R1", "N1", DAY, DAY)], "rn_submission string, nb_submission string, rn_date_created date, nb_date_created date")


def test_invited_price_of_incumbent_and_panel(spark, pairs):
    prices = {"incumbent_net": 300, "inc_commission": 30, "van21_net": 250, "selected_commission": 20}
    own = audit.invited_price(pairs, renewal(spark, selected_incumbent="Y", instalments=12, **prices)).first()
    assert (own.invited_net, own.invited_gross, own.incumbent_gross, own.dd_duq) == (300, 320, 330, "Y")
    panel = audit.invited_price(pairs, renewal(spark, selected_incumbent="N", selected_scheme="VAN21", **prices)).first()
    assert (panel.invited_net, panel.invited_gross, panel.dd_duq) == (250, 270, "N")


def test_protected_price_of_an_hp_incumbent_is_the_hd_one(spark, pairs):
    got = audit.invited_price(pairs, renewal(spark, incumbent_scheme="VAN12", van11_net_pncd=111, van12_net_pncd=222)).first()
    assert got.invited_netpncd == 111


@pytest.mark.parametrize("values,scheme,net,gross", [
    ({"incumbent_net": 300, "inc_commission": 30, "van11_net": 200, "van11_commission": 25}, "VAN11", 200, 225),
    ({"incumbent_net": 150, "inc_commission": 30, "van11_net": 200, "van11_commission": 25}, "VAN99", 150, 180),
    ({"incumbent_net": 300, "inc_commission": 30, "van12_net": 100, "van12_commission": 5}, "VAN99", 300, 330),  # the other brand
    ({"incumbent_net": 300, "inc_commission": 99999, "van31_net": 12000, "van31_commission": 25}, "VAN31", 12000, 12025),
    ({"incumbent_net": 300, "inc_commission": 99999}, None, None, None),
    ({}, None, None, None),
])
def test_cheapest_offer(spark, pairs, values, scheme, net, gross):
    got = audit.cheapest_offer(pairs, renewal(spark, **values)).first()
    assert (got.cheapest_scheme, got.cheapest_net, got.cheapest_gross) == (scheme, net, gross)


def test_best_new_business_offer(spark, pairs):
    offer = "struct<scheme:string,brand:string,new_details:string,net:decimal(12,2),net_pncd:decimal(12,2),referral:string>"
    result = "struct<scheme:string,brand:string,new_details:string,commission:decimal(12,2),commission_pncd:decimal(12,2)>"
    net = {"VAN11": 90, "VAN21": 80, "VAN31": 70}
    offers = [(s, "HD", "Y", Decimal(n), None, None) for s, n in net.items()] + [
        ("VAN21", "HD", "N", Decimal(1), None, None), ("VAN12", "HP", "Y", Decimal(2), None, None)]
    results = [(s, "HD", "Y", Decimal(99999 if s == "VAN31" else 10), None) for s in net] + [("VAN12", "HP", "Y", Decimal(1), None)]
    log = spark.createDataFrame(
        [("a", "N1", DAY, "request", offers, None), ("b", "N1", DAY - dt.timedelta(1), "response", None, results),
         ("c", "other", DAY, "request", offers, None)],
        f"message_id string, quote_reference string, date_created date, message_kind string, offers array<{offer}>, offer_results array<{result}>")
    got = audit.best_nb_offer(pairs, log, renewal(spark)).collect()
    assert [(r.nb_submission, r.nb_brand, r.nb_scheme, r.nb_net, r.nb_gross) for r in got] == [("N1", "HD", "VAN21", 80, 90)]
    assert audit.best_nb_offer(pairs.limit(0), log, renewal(spark)).isEmpty()


def test_price_features_are_built_for_renewals_only(spark, sf_small):
    _, pairs, feats = jobs._audit_inputs(spark, sf_small)
    renewals = {r.rn_submission for r in pairs.select("rn_submission").collect()}
    priced = {r.submissionnumber for r in feats.select("submissionnumber").collect()}
    assert priced and priced <= renewals


def test_joins_carry_only_the_offer_fields_that_prices_need(spark):
    offer = "struct<scheme: string, brand: string, new_details: string, is_incumbent: string, net: int, net_pncd: int, commission: int, variant: string>"
    log = spark.createDataFrame([([("VAN11", "HD", "Y", "N", 5, 6, 7, "wide"), None],), (None,)], f"offers array<{offer}>")
    narrow = audit.priced_log(log)
    assert narrow.schema["offers"].dataType.simpleString() == log.schema["offers"].dataType.simpleString()
    assert [r.offers and [o and tuple(o) for o in r.offers] for r in narrow.collect()] == [
        [("VAN11", "HD", "Y", "N", 5, 6, 7, None), None], None]
