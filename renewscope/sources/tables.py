"""Access to the warehouse and log tables.

Every table is one Parquet dataset named after the table under a base folder
(or any folder layout a caller maps with ``paths``).  Reads are lazy, so
Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables of the policy warehouse, the two message logs, the re-quote
# responses and the raw code lists.
TABLE_NAMES = (
    "dim_product", "dim_context", "dim_cost_type", "dim_policy",
    "fact_quote", "fact_transaction", "address_history",
    "rating_message", "pricing_message", "pricing_detail", "quote_response", "code_list",
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table stored as ``<base>/<name>.parquet``."""
    return spark.read.parquet(table_path(base, name))


class Tables:
    """Lazy handles on the input tables under one folder.

    ``Tables(spark, "/data/day").fact_quote`` is a DataFrame; nothing is read
    until an action runs.  Each table is resolved once per instance (file
    listing and schema), and every use in a job shares that one relation.
    """

    def __init__(self, spark: SparkSession, base: str, paths: dict | None = None):
        self.spark = spark
        self.base = base
        self.paths = dict(paths or {})
        self._frames: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return self.paths.get(name) or table_path(self.base, name)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self.spark.read.parquet(self.path(name))
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return self.table(name)
        raise AttributeError(name)
