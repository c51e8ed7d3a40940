"""Plan shape: no Cartesian or nested-loop joins and no Python evaluation."""

from __future__ import annotations

import pytest

from renewscope import jobs

LAZY_JOBS = [
    "renewal_invites", "bound_transactions", "first_invite", "last_bound_transaction",
    "live_policies", "next_term_invite", "address_asof", "price_components", "quote_star",
    "invite_base", "renewal_breakdown", "match_request", "match_pricing_request",
    "granted_excess", "vehicle_risk", "main_user", "driver_risk", "driver_convictions",
    "driver_occupations", "vehicle_modifications", "recent_claims", "match_pricing_driver",
    "parse_driver_dates", "recode_vehicle", "clean_conviction_codes", "describe_convictions",
    "split_drivers", "load_code_table", "parse_responses", "normalize_ids", "pair_submissions",
    "brand_quote", "quote_offers", "commission_pivot", "selected_offer", "credit_features",
    "completed_years", "postcode_region", "readiness_check", "late_messages",
    "render_requests", "correlate_messages", "quote_features", "case_breakdown",
    "data_issues",
]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_plan_has_no_forbidden_operators(spark, sf_small, name):
    plan = _plan(getattr(jobs, name)(spark, sf_small))
    bad = [op for op in FORBIDDEN if op in plan]
    assert not bad, (name, bad)


def test_scans_are_pruned(spark, sf_small):
    import re
    plan = _plan(jobs.first_invite(spark, sf_small))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    fact = [s for s in schemas if "quote_timestamp" in s]
    assert fact and all("amount" not in s and "sale_flag" not in s for s in fact)
