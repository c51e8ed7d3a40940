"""renewscope: a Spark-native audit of van-insurance renewal prices.

The library answers two questions for every renewing customer:

1. Was the renewal price worse than the price the same customer would get as
   new business?  (``plans.audit.case_breakdown``)
2. Was that comparison like for like?  (``plans.reconcile.data_issues``)

Everything is a function from DataFrames to a DataFrame, so Catalyst plans
each report as one job.  ``sources`` reads and writes tables and documents,
``functions`` holds column expressions, ``operators`` holds general table
operators (top-1 per key, nearest-in-time match, slot pivot, keyed diff),
``plans`` holds the domain steps and pipelines, and ``streaming`` watches the
message logs as they load.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
