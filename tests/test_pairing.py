"""Reply parsing and pairing, checked against a plain-Python reading of the files."""

from __future__ import annotations

import xml.etree.ElementTree as ET
from pathlib import Path

import duckdb
import pytest

from renewscope import jobs
from renewscope.plans import sql
from tests.oracle import assert_same_rows, duckdb_rows


def _responses(base):
    con = duckdb.connect()
    return con.execute(
        f"SELECT file_name, body FROM read_parquet('{Path(base) / 'quote_response.parquet'}')"
    ).fetchall()


def _pad(s, n):
    return s.rjust(n, "0") if len(s) < n else s


def expected_parse(base):
    out = {}
    for name, body in _responses(base):
        rn = _pad(name.split(".")[1], 10)
        try:
            root = ET.fromstring(body.encode())
        except ET.ParseError:
            out[name] = (rn, None, False, None)
            continue
        valid = root.find(".//pncdIndicator") is not None or root.tag == "pncdIndicator"
        refs = [e for e in root.iter("quoteReference")]
        nb = None
        if valid and refs:
            nb = _pad("".join(refs[0].itertext()).strip(), 11)[1:]
        out[name] = (rn, nb, valid, len(list(root.iter("quote"))))
    return out


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_parse_responses(spark, which, request):
    base = request.getfixturevalue(which)
    got = {r.file_name: (r.rn_submission, r.nb_submission, r.valid, r.n_quotes)
           for r in jobs.parse_responses(spark, base).collect()}
    assert got == expected_parse(base)


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_normalize_ids(spark, which, request):
    base = request.getfixturevalue(which)
    assert_same_rows(jobs.normalize_ids(spark, base), sql.load("normalize_ids"), base)


def _invites(base):
    _, rows = duckdb_rows(
        "SELECT DISTINCT submission_number FROM fact_quote f JOIN dim_context c USING (context_key) "
        "WHERE c.context_type = 'Renewal' AND c.business_subtype IN "
        "('Renewal Invite (Rebroke)', 'Renewal Invite (Non Rebroke)')", base)
    return {r[0] for r in rows}


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_pairs_and_rejects(spark, which, request):
    base = request.getfixturevalue(which)
    import datetime as dt
    day = dt.date(2024, 6, 1)
    pairs, rejects = jobs.pairs_and_rejects(spark, base, run_date=day)
    parsed = expected_parse(base)
    invites = _invites(base)
    want_pairs = sorted((rn, nb, day, day) for rn, nb, valid, _ in parsed.values()
                        if valid and rn in invites)
    got = sorted(tuple(r) for r in pairs.collect())
    assert got == want_pairs
    want_rej = {n: ("invalid" if not v else "not an invite")
                for n, (rn, _, v, _) in parsed.items() if not v or rn not in invites}
    assert {r.file_name: r.reason for r in rejects.collect()} == want_rej
    assert len(got) > 0


def test_brand_quote(spark, sf_mid):
    base = sf_mid
    _, rows = duckdb_rows(
        "SELECT f.submission_number, count(DISTINCT d.brand), min(d.brand), "
        "count(*) FILTER (WHERE d.brand IS NULL) FROM fact_quote f "
        "JOIN dim_context c USING (context_key) JOIN dim_product d USING (product_key) "
        "WHERE c.context_type = 'Renewal' AND c.business_subtype IN "
        "('Renewal Invite (Rebroke)', 'Renewal Invite (Non Rebroke)') GROUP BY 1", base)
    brand = {s: b for s, n, b, nulls in rows if n == 1 and nulls == 0}
    want = {}
    for name, body in _responses(base):
        b = brand.get(_pad(name.split(".")[1], 10))
        if b is None:
            continue
        try:
            root = ET.fromstring(body.encode())
        except ET.ParseError:
            continue
        for i, q in enumerate(root.iter("quote"), start=1):
            bid = q.find("brandID")
            if bid is not None and (bid.text or "") == b:
                ref = q.find("details/quoteReference")
                ind = q.find("pncdIndicator")
                want[name] = (b, i, None if ref is None else (ref.text or "").strip(),
                              None if ind is None else (ind.text or ""))
                break
    got = {r.file_name: (r.brand, r.position, r.quote_reference, r.pncd_indicator)
           for r in jobs.brand_quote(spark, base).collect()}
    assert got == want and len(got) > 0
