"""Landing delivered feeds into the raw layer.

A delivery is read in its own format (CSV as text, Parquet or JSON natively)
and every declared column is converted with ``try_cast``. A row whose value
cannot be read as its declared type goes to a quarantine with the reason;
nothing is trimmed or corrected. Accepted rows get ``loaded_at`` stamped where
it is missing and are appended to the raw layer.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bankspark.functions.columns import ts_lit
from bankspark.sources.schemas import BANK_TRANSACTIONS, CUSTOMER_PROFILES

# The thirteen delivered customer fields, in file order (loaded_at is stamped on landing).
CUSTOMER_FILE_FIELDS = [f.name for f in CUSTOMER_PROFILES.fields if f.name != "loaded_at"]
# The nine delivered transaction fields, in file order.
TRANSACTION_FILE_FIELDS = [f.name for f in BANK_TRANSACTIONS.fields if f.name != "loaded_at"]


def read_customers_csv(spark: SparkSession, path: str) -> DataFrame:
    """A customer CSV delivery read by position: thirteen fields after a header
    line, text except the two dates. A field that is not a date reads as null
    (use ``land_feed`` to quarantine such rows instead)."""
    text = T.StructType([T.StructField(f"_c{i}", T.StringType(), True)
                         for i in range(len(CUSTOMER_FILE_FIELDS))])
    raw = spark.read.schema(text).option("header", True).option("enforceSchema", True).csv(path)
    types = {f.name: f.dataType for f in CUSTOMER_PROFILES.fields}
    return raw.select(*[F.col(f"_c{i}").try_cast(types[name]).alias(name)
                        for i, name in enumerate(CUSTOMER_FILE_FIELDS)])


def read_transactions_csv(spark: SparkSession, path: str) -> DataFrame:
    """A transaction CSV delivery with its nine declared fields; a malformed
    row fails the read (bulk loads are all or nothing)."""
    schema = T.StructType([f for f in BANK_TRANSACTIONS.fields if f.name != "loaded_at"])
    return spark.read.schema(schema).option("header", True).option("mode", "FAILFAST").csv(path)


def land_raw(df: DataFrame, path: str, load_time) -> int:
    """Append rows to a raw layer, stamping ``loaded_at`` (kept where present);
    returns the number of rows appended."""
    stamped = df.withColumn("loaded_at", F.coalesce(F.col("loaded_at"), ts_lit(load_time))) \
        if "loaded_at" in df.columns else df.withColumn("loaded_at", ts_lit(load_time))
    obs = Observation("landed")
    stamped.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("append").parquet(path)
    return int(obs.get["n"])


def read_delivery(spark: SparkSession, path: str, fmt: str, schema: T.StructType,
                  multi_line: bool = False) -> DataFrame:
    """The delivered file with every declared column present; CSV and JSON values
    stay text so that conversion errors can be caught per row.

    ``_broken`` holds a row that has not the declared number of fields or cannot
    be parsed. ``multi_line`` is for feeds whose values hold line breaks; such
    files cannot be split over tasks.
    """
    names = [f.name for f in schema.fields]
    if fmt in ("csv", "json"):
        text = T.StructType([T.StructField(n, T.StringType(), True) for n in (*names, "_broken")])
        reader = spark.read.schema(text).option("mode", "PERMISSIVE").option("multiLine", multi_line) \
            .option("columnNameOfCorruptRecord", "_broken")
        return reader.option("header", True).option("escape", '"').csv(path) if fmt == "csv" else reader.json(path)
    df = spark.read.format(fmt).load(path)
    for name in names:
        if name not in df.columns:
            df = df.withColumn(name, F.lit(None).cast("string"))
    return df.select(*names, F.lit(None).cast("string").alias("_broken"))


def _converted(raw: Column, target: T.DataType) -> tuple[Column, Column]:
    """(typed value, failure condition) of one column."""
    if isinstance(target, T.DecimalType):
        wide = raw.try_cast(T.DecimalType(38, 10))
        fits = (wide == F.round(wide, target.scale)) & \
            (F.abs(wide) < F.lit(10 ** (target.precision - target.scale)))
        # Digits past the tenth place are lost above, so plain numbers are also judged by their text.
        text = raw.cast("string")
        longer = text.rlike(rf"^[^eE]*\.\d{{{target.scale}}}\d*[1-9][^eE]*$")
        bad = raw.isNotNull() & (wide.isNull() | ~fits | longer)
        return wide.cast(target), bad
    typed = raw.try_cast(target)
    return typed, raw.isNotNull() & typed.isNull()


def validate(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Typed columns plus ``_reason``: null for a good row, else a broken row or
    the first column that failed."""
    typed, reasons = [], []
    for f in schema.fields:
        value, bad = _converted(F.col(f.name), f.dataType)
        typed.append(value.alias(f.name))
        reasons.append((bad, f"{f.name}: not a valid {f.dataType.simpleString()}"))
    reason = None
    for bad, text in reversed(reasons):
        reason = F.when(bad, F.lit(text)) if reason is None else F.when(bad, F.lit(text)).otherwise(reason)
    reason = F.when(F.col("_broken").isNotNull(), F.lit("record: not the declared fields")).otherwise(reason)
    raw_text = F.coalesce("_broken", F.to_json(F.struct(*[F.col(f.name).cast("string") for f in schema.fields])))
    return df.select(*typed, reason.alias("_reason"), raw_text.alias("_raw"))


@dataclass
class LandingReport:
    rows_loaded: int
    rows_quarantined: int


def store_report(spark: SparkSession, report: LandingReport, feed: str, load_time, path: str) -> None:
    """Append what a load did to the table of load reports."""
    spark.range(1).select(F.lit(feed).alias("feed"), ts_lit(load_time).alias("load_time"),
                          F.lit(report.rows_loaded).cast("long").alias("rows_loaded"),
                          F.lit(report.rows_quarantined).cast("long").alias("rows_quarantined")) \
        .write.mode("append").parquet(path)


def land_feed(spark: SparkSession, path: str, fmt: str, schema: T.StructType, load_time,
              raw_layer: str, quarantine: str) -> tuple[DataFrame, LandingReport]:
    """Append the well-typed rows of a delivery to ``raw_layer`` and the rest,
    with reasons, to ``quarantine``.

    The delivery is read once per sink; an ``Observation`` counts each side
    while it is written. Returns the appended rows (recomputed lazily from the
    delivery, which is immutable) and the counts.
    """
    checked = validate(read_delivery(spark, path, fmt, schema), schema)
    good = checked.filter(F.col("_reason").isNull()).select(
        *[F.coalesce(F.col(f.name), ts_lit(load_time)).alias(f.name) if f.name == "loaded_at"
          else F.col(f.name) for f in schema.fields])
    bad = checked.filter(F.col("_reason").isNotNull()).select(
        F.col("_raw").alias("record"), F.col("_reason").alias("reason"),
        ts_lit(load_time).alias("quarantined_at"))
    ok_obs, bad_obs = Observation("loaded"), Observation("quarantined")
    good.observe(ok_obs, F.count(F.lit(1)).alias("n")).write.mode("append").parquet(raw_layer)
    bad.observe(bad_obs, F.count(F.lit(1)).alias("n")).write.mode("append").parquet(quarantine)
    report = LandingReport(int(ok_obs.get["n"]), int(bad_obs.get["n"]))
    return good, report
