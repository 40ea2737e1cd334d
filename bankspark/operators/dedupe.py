"""Reducing re-delivered records to one per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankspark.functions.columns import as_date, date_lit, ts_lit


def latest_per_key(df: DataFrame, key: str, order_first: str = "loaded_at") -> DataFrame:
    """One row per ``key``: the latest ``order_first``, ties to the greatest row
    comparing the other columns in table order, nulls lowest.

    Struct ordering in Spark compares field by field with nulls first, so one
    ``max`` over a struct implements the whole tie-break, with a map-side partial
    aggregate before the shuffle on ``key``.
    """
    others = [c for c in df.columns if c not in (key, order_first)]
    ordered = [order_first] + others
    best = F.max(F.struct(*[F.col(c) for c in ordered])).alias("_best")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"_best.{c}").alias(c) for c in ordered]) \
        .select(*df.columns)


def analysis_transactions(raw: DataFrame) -> DataFrame:
    """Raw transactions reduced to one row per transaction_id, shaped for analysis.

    ``transaction_timestamp`` keeps the raw timestamp; ``transaction_date`` is
    its calendar date.
    """
    return analysis_shape(latest_per_key(raw, "transaction_id"))


def in_window_latest(raw: DataFrame, cond: Column, key: str = "transaction_id") -> DataFrame:
    """Raw rows reduced to the latest copy per ``key``, kept when that copy
    satisfies ``cond`` (a condition on raw columns).

    The answer is exact, as if the whole feed were deduplicated first, but only
    the window is compared in full. A copy outside it can win only if it was
    loaded no earlier than the copy inside, so other rows are read only if loaded
    since the window's first row; on a feed in arrival order the scan skips most
    of history. Of these, only copies of keys inside the window are compared with
    it, so each row of the window is shuffled whole just once. A feed stored in
    folders by ``loaded_month`` opens only the months since then.
    """
    inside = raw.filter(cond)
    since = inside.agg(F.min("loaded_at")).first()[0]
    if since is None:
        return inside
    outside = raw.filter(~F.coalesce(cond, F.lit(False)) & (F.col("loaded_at") >= ts_lit(since)))
    if "loaded_month" in raw.columns:
        outside = outside.filter(F.col("loaded_month") >= F.trunc(date_lit(since.date()), "month"))
    crossing = outside.select(key).join(inside.select(key), key, "left_semi")
    rivals = outside.join(crossing, key, "left_semi").select(*raw.columns)
    # A fixed number of partitions keeps each task's share small; by their compressed size they would be merged into a few.
    partitions = int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return latest_per_key(inside.unionByName(rivals).repartition(partitions, key), key).filter(cond)


def latest_columns(raw: DataFrame, columns: list[str], key: str = "transaction_id") -> DataFrame:
    """``key`` and ``columns`` of the latest copy of every key, moving only
    those columns for keys delivered once: only keys with several copies are
    compared in full."""
    counts = raw.select(key).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    once = raw.select(key, *columns).join(counts.filter(F.col("_n") == 1).select(key), key, "left_semi")
    many = raw.join(counts.filter(F.col("_n") > 1).select(key), key, "left_semi")
    return once.unionByName(latest_per_key(many, key).select(key, *columns))


def _window_condition(first_day=None, as_of=None, since_ts=None) -> Column | None:
    cond: Column | None = None
    if first_day is not None:
        cond = F.col("transaction_date") >= date_lit(as_date(first_day)).cast("timestamp_ntz")
    if since_ts is not None:
        c = F.col("transaction_date") >= ts_lit(since_ts)
        cond = c if cond is None else cond & c
    if as_of is not None:
        c = F.col("transaction_date") <= ts_lit(as_of)
        cond = c if cond is None else cond & c
    return cond


def transactions_in_window(raw: DataFrame, first_day=None, as_of=None,
                           since_ts=None, only: Column | None = None) -> DataFrame:
    """Deduplicated transactions whose surviving row lies in a time window:
    calendar date >= ``first_day`` (or timestamp >= ``since_ts``) and
    timestamp <= ``as_of``, shaped for analysis (see ``in_window_latest``).
    ``only`` is one more condition that the surviving row must meet."""
    cond = _window_condition(first_day, as_of, since_ts)
    if only is not None:
        cond = only if cond is None else cond & only
    if cond is None:
        return analysis_transactions(raw)
    return analysis_shape(in_window_latest(raw, cond))


def analysis_shape(latest: DataFrame) -> DataFrame:
    return latest.select(
        "transaction_id", "customer_id", "account_id",
        F.to_date("transaction_date").alias("transaction_date"),
        F.col("transaction_date").alias("transaction_timestamp"),
        "transaction_type", "amount", "merchant_category", "description", "channel", "loaded_at",
    )
