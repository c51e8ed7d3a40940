"""Tables supplied as headed CSV files, with declared column types.

Every field is read as text and then cast, so a value that doesn't fit sets its
record apart instead of failing the job or turning into NULL.  Quotes are
doubled inside quoted fields; an empty field is NULL, a quoted empty one is
empty text.  Since fields may hold line breaks, one file is one task: supply a
large table as several files, all with the same header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FORMAT = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False,
          "ignoreTrailingWhiteSpace": False}
# A field without text reads as this value, which no supplied text has, and that as NULL;
# so a quoted empty field stays empty text.
READ = FORMAT | {"nullValue": "\x00none\x00", "emptyValue": "", "multiLine": True}
WRITE = FORMAT | {"nullValue": "", "emptyValue": '""'}
WHOLE = r"^[+-]?\d+$"
DAY = r"^\d{4}-\d\d-\d\d$"
TIME = r"^\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?"
OFFSET = r"(Z|[+-]\d\d:\d\d)?$"
RECORD = "unreadable record"


def _shape(kind: T.DataType) -> str | None:
    """What the text of a value of this type looks like; None for text and types that cast strictly."""
    if isinstance(kind, T.IntegralType):
        return WHOLE
    if isinstance(kind, T.DecimalType):
        return rf"^[+-]?\d+(\.\d{{1,{kind.scale}}}0*)?$" if kind.scale else WHOLE
    if isinstance(kind, T.DateType):
        return DAY
    if isinstance(kind, T.TimestampNTZType):
        return TIME + "$"
    if isinstance(kind, T.TimestampType):
        return TIME + OFFSET
    return None


def _value(field: T.StructField) -> Column:
    """The field's text as its declared type; NULL if it doesn't fit."""
    text, shape = F.col(f"`{field.name}`"), _shape(field.dataType)
    value = text if isinstance(field.dataType, T.StringType) else text.try_cast(field.dataType)
    return F.when(text.rlike(shape), value) if shape else value


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """(rows, rejects) of a headed CSV file or folder; its columns may be in any order.

    Rejects hold the fields as text and, in ``problems``, the names of the
    columns whose value doesn't fit, or ``unreadable record`` for a record with
    too few or too many fields.  A file that lacks a declared column is an error.
    """
    header = spark.read.options(**READ).csv(path).columns
    missing = [f.name for f in schema if f.name not in header]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    broken = "_broken"
    while broken in header:
        broken += "_"
    as_text = T.StructType([T.StructField(name, T.StringType()) for name in [*header, broken]])
    raw = (spark.read.options(**READ).option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", broken).schema(as_text).csv(path))
    unfit = [F.when(F.col(f"`{f.name}`").isNotNull() & _value(f).isNull(), F.lit(f.name)) for f in schema]
    problems = F.when(F.col(broken).isNotNull(), F.array(F.lit(RECORD))).otherwise(
        F.array_compact(F.array(*unfit)))
    marked = raw.withColumn("problems", problems)
    rows = marked.where(F.size("problems") == 0).select(*[_value(f).alias(f.name) for f in schema])
    return rows, marked.where(F.size("problems") > 0).select("problems", *[f"`{f.name}`" for f in schema])


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write ``df`` so that ``read_csv_table`` returns the same rows in any session."""
    formats = {"timestamp": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX", "timestamp_ntz": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    columns = [F.date_format(f"`{name}`", formats[kind]).alias(name) if kind in formats else F.col(f"`{name}`")
               for name, kind in df.dtypes]
    df.select(*columns).write.options(**WRITE).csv(path)
