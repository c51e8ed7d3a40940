"""First-seen dates, stacking and message correlation against oracle SQL.

The pairs come from the Spark pairing job and are handed to DuckDB as a view.
"""

from __future__ import annotations

import duckdb
import pytest

from renewscope import jobs
from renewscope.plans import pairing, sql
from renewscope.sources.tables import TABLE_NAMES
from tests.oracle import _norm


def _duck(base, pairs_path, statement):
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
    con.execute(f"CREATE VIEW pairs AS SELECT * FROM read_parquet('{pairs_path}/*.parquet')")
    return con.execute(statement).fetchall()


def _same(df, rows):
    from collections import Counter
    a = Counter(tuple(_norm(v) for v in r) for r in df.collect())
    b = Counter(tuple(_norm(v) for v in r) for r in rows)
    assert a == b, (list((a - b).elements())[:5], list((b - a).elements())[:5])
    return sum(a.values())


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_first_seen_and_correlation(spark, which, request, tmp_path):
    base = request.getfixturevalue(which)
    pairs = jobs.pair_submissions(spark, base)
    pairs.write.parquet(str(tmp_path / "pairs"))
    pairs = spark.read.parquet(str(tmp_path / "pairs"))
    t = jobs._t(spark, base)
    seen = pairing.first_seen_dates(pairs, t.pricing_message)
    n = _same(seen, _duck(base, tmp_path / "pairs", sql.load("first_seen_dates")))
    assert n == pairs.count()
    seen.write.parquet(str(tmp_path / "seen"))
    seen = spark.read.parquet(str(tmp_path / "seen"))
    stacked = pairing.stack_sides(seen)
    assert stacked.count() == 2 * n
    corr = pairing.correlate_messages(stacked, t.pricing_message, t.rating_message)
    assert _same(corr, _duck(base, tmp_path / "seen", sql.load("correlate_messages"))) > 0
