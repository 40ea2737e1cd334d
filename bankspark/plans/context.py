"""Shared inputs of the jobs: the raw feeds of one directory and the marts
derived from them, each built lazily once per job.

Every frame here is a lazy plan over the raw Parquet feeds, or a table stored
when it is first needed; nothing is collected. A job that writes a table reads
it back, so later steps start from the written files rather than from a long
lineage.
"""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from bankspark.functions.columns import as_timestamp
from bankspark.operators import dimensions as dims
from bankspark.operators import facts as fct
from bankspark.operators import fraud, risk, staging
from bankspark.operators.dedupe import analysis_transactions
from bankspark.sources.tables import RawTables, workspace

DEFAULT_AS_OF = _dt.datetime(2025, 12, 31, 23, 59, 59)
DEFAULT_DAY = DEFAULT_AS_OF.date()


def write_and_read(df: DataFrame, path: str, partition_by: list[str] | None = None,
                   mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet and return the written table, columns in the
    frame's order and types as declared."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return read_table(df.sparkSession, path, df)


def read_table(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def store_counts(spark: SparkSession, job: str, as_of, counts: dict[str, int], folder: str) -> None:
    """Append what a load did to the table of reports in ``folder``: one row per count."""
    rows = [(job, as_timestamp(as_of), name, int(n or 0)) for name, n in counts.items()]
    spark.createDataFrame(rows, "job string, as_of timestamp_ntz, measure string, row_count long") \
        .coalesce(1).write.mode("append").parquet(f"{folder.rstrip('/')}/load_report")


class Marts:
    """The feeds of ``tables_dir`` and the marts built from them at ``as_of``.

    ``marts_dir`` may name a folder with marts of earlier loads, which are then
    read instead of being built again.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, marts_dir: str | None = None):
        self.marts_dir = marts_dir.rstrip("/") if marts_dir else None
        self.spark = spark
        self.tables_dir = tables_dir
        self.as_of = as_timestamp(as_of)
        self.raw = RawTables(spark, tables_dir)

    def scratch(self, label: str) -> str:
        return workspace(self.spark, label)

    # ---------------------------------------------------------- customers
    @cached_property
    def staged(self) -> DataFrame:
        return staging.stage_customers(self.raw.customer_profiles, self.as_of)

    @cached_property
    def scores(self) -> DataFrame:
        return self.raw.credit_scores

    @cached_property
    def snapshot(self) -> DataFrame:
        return dims.customer_attributes(self.staged, self.scores, self.as_of)

    @cached_property
    def customer_dim(self) -> DataFrame:
        """The dimension merged from empty at as_of."""
        return dims.scd2_merge(dims.empty_customer_dimension(self.spark), self.snapshot,
                               self.as_of).dimension

    # ------------------------------------------------------------ lookups
    @cached_property
    def merchants(self) -> DataFrame:
        return dims.merchant_dimension(self.spark)

    @cached_property
    def channels(self) -> DataFrame:
        return dims.channel_dimension(self.spark)

    @cached_property
    def calendar(self) -> DataFrame:
        return dims.calendar_dimension(self.spark)

    @cached_property
    def account_dim(self) -> DataFrame:
        return dims.account_dimension(self.raw.bank_transactions, self.raw.accounts)

    # ------------------------------------------------------- transactions
    @cached_property
    def txns(self) -> DataFrame:
        """All transactions, one row per id."""
        return analysis_transactions(self.raw.bank_transactions)

    @cached_property
    def fraud_txns(self) -> DataFrame:
        """The transactions that fraud scores look back on. Scores use them many times over, so they are stored."""
        return write_and_read(fraud.fraud_window(self.raw.bank_transactions, self.as_of), self.scratch("fraud_txns"))

    @cached_property
    def anomalies(self) -> DataFrame:
        """Unordered anomalies without free texts, for joins and aggregates; stored, so that jobs score once."""
        return write_and_read(fraud.scored_transactions(self.fraud_txns, self.as_of), self.scratch("anomalies"))

    def facts_for(self, start=None, end=None) -> DataFrame:
        txns = fct.transactions_in_range(self.raw.bank_transactions, start, end)
        return fct.transaction_facts(txns, self.customer_dim, self.account_dim, self.merchants,
                                     self.channels, self.anomalies)

    @cached_property
    def facts(self) -> DataFrame:
        """Facts over all dates, as a first load from an empty fact table."""
        return self.facts_for()

    # --------------------------------------------------------------- risk
    @cached_property
    def base(self) -> DataFrame:
        return risk.customer_base(self.staged, self.scores, self.as_of)

    @cached_property
    def behavior(self) -> DataFrame:
        return risk.transaction_behavior(risk.risk_window(self.raw.bank_transactions, self.as_of),
                                         self.as_of)

    @cached_property
    def profile(self) -> DataFrame:
        last = risk.last_transaction_dates(self.raw.bank_transactions, self.as_of)
        return risk.customer_risk_profile(self.base, self.behavior, last, self.as_of)

    @cached_property
    def live_risk(self) -> DataFrame:
        act = risk.recent_activity(risk.live_window(self.raw.bank_transactions, self.as_of), self.as_of)
        return risk.customer_risk_live(self.staged, self.scores, act, self.as_of)
