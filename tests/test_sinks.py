"""Published tables: a run date is replaced as a whole, also by nothing."""

import datetime as dt

from renewscope.sources import sinks

MONDAY, TUESDAY = dt.date(2024, 6, 3), dt.date(2024, 6, 4)


def test_rerun_replaces_its_date_only(spark, tmp_path):
    rows = spark.range(3)
    for day in (MONDAY, TUESDAY):
        sinks.publish_table(rows, str(tmp_path), "t", day)
    sinks.publish_table(rows.limit(0), str(tmp_path), "t", MONDAY)
    read = [sinks.read_published(spark, str(tmp_path), "t", d).count() for d in (MONDAY, TUESDAY)]
    assert read == [0, 3]


def test_first_run_without_rows(spark, tmp_path):
    sinks.publish_table(spark.range(0), str(tmp_path), "t", MONDAY)
    assert sinks.read_published(spark, str(tmp_path), "t", MONDAY).count() == 0
