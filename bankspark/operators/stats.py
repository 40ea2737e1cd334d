"""Skew-proof statistics: exact percentiles and trailing-window activity.

One customer may hold a third of all rows, so nothing here gathers a whole
group into one task or one in-memory buffer. Both helpers split a group into
ordered buckets, work per bucket, and stitch buckets together through a small
table of bucket totals (one row per group and bucket).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankspark.functions.columns import MICROS_PER_HOUR, epoch_micros

# Buckets per natural-log unit of |value| in the percentile search. A bucket
# spans about 3% of its magnitude, which bounds the distinct values per bucket.
_LOG_BUCKETS = 32


def _value_bucket(v: Column) -> Column:
    """Monotone bucket of a double: equal values share a bucket and buckets
    follow the value order."""
    return (F.signum(v) * F.floor(F.log1p(F.abs(v)) * _LOG_BUCKETS)).cast("long")


def exact_percentile(df: DataFrame, group_cols: Sequence[str], value_col: str, p: float,
                     out_col: str) -> DataFrame:
    """Continuous percentile per group, equal to Spark's exact ``percentile``.

    Position (n - 1) * p over the sorted non-null values, interpolated between
    the values at its floor and ceiling ranks. Instead of buffering every value
    of a group, it counts values per (group, value bucket), finds the one or two
    buckets holding the target ranks, and ranks only those buckets' distinct
    values. Every shuffle is keyed by something finer than the group, so one
    hot group is spread over many tasks.
    """
    g = list(group_cols)
    vals = df.select(*g, F.col(value_col).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    vals = vals.withColumn("_b", _value_bucket(F.col("_v")))
    # Distinct values with multiplicities: the only per-value data that moves.
    per_value = vals.groupBy(*g, "_b", "_v").agg(F.count(F.lit(1)).alias("_c"))
    per_bucket = per_value.groupBy(*g, "_b").agg(F.sum("_c").alias("_bc"))
    w_bucket = Window.partitionBy(*g).orderBy("_b")
    buckets = per_bucket.select(
        *g, "_b", "_bc",
        (F.sum("_bc").over(w_bucket) - F.col("_bc")).alias("_before"),
        F.sum("_bc").over(Window.partitionBy(*g)).alias("_n"),
    )
    pos = (F.col("_n") - 1) * F.lit(p)
    buckets = buckets.withColumns({"_lo": F.floor(pos).cast("long"), "_hi": F.ceil(pos).cast("long"),
                                   "_frac": pos - F.floor(pos)})
    def in_bucket(rank: str) -> Column:
        return (F.col(rank) >= F.col("_before")) & (F.col(rank) < F.col("_before") + F.col("_bc"))

    targets = buckets.filter(in_bucket("_lo") | in_bucket("_hi")) \
        .select(*g, "_b", "_before", "_lo", "_hi", "_frac")
    # Group keys may be null (a null category is a group of its own), so the
    # join matches them null-safely.
    pv, tg = per_value.alias("pv"), targets.alias("tg")
    cond = [F.col(f"pv.{c}").eqNullSafe(F.col(f"tg.{c}")) for c in [*g, "_b"]]
    ranked = pv.join(tg, cond, "inner").select(
        *[F.col(f"pv.{c}").alias(c) for c in [*g, "_b", "_v", "_c"]],
        "tg._before", "tg._lo", "tg._hi", "tg._frac")
    w_val = Window.partitionBy(*g, "_b").orderBy("_v")
    ranked = ranked.withColumn("_end", F.col("_before") + F.sum("_c").over(w_val))
    ranked = ranked.withColumn("_start", F.col("_end") - F.col("_c"))
    def hit(rank: str) -> Column:
        return (F.col(rank) >= F.col("_start")) & (F.col(rank) < F.col("_end"))

    picked = ranked.groupBy(*g).agg(
        F.max(F.when(hit("_lo"), F.col("_v"))).alias("_vlo"),
        F.max(F.when(hit("_hi"), F.col("_v"))).alias("_vhi"),
        F.max("_frac").alias("_frac"),
    )
    return picked.select(
        *g, (F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * F.col("_frac")).alias(out_col))


def _dealt(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` in as many partitions as the session has for shuffles."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def _bucket_of(micros: Column, width: int) -> Column:
    return F.floor(micros / width).cast("long")


def trailing_activity(rows: DataFrame, key: str, ts: str, amount: str, category: str,
                      short_hours: int = 1, long_hours: int = 24,
                      payload: Sequence[str] = (), bucket_hours: int = 1) -> DataFrame:
    """Per row, the key's activity in trailing time frames ending at the row.

    For a row at time t: rows of the same key with time in [t - short, t] and
    in [t - long, t] (both ends and tied times included, the row itself too),
    the sum of ``amount`` over the long frame (nulls skipped, null when none)
    and the number of distinct non-null ``category`` values in the long frame.
    ``rows`` must be keyed by ``row_id``; the ``payload`` columns are carried
    through to the output.

    Counts are differences of running counts, N(<= t) - N(< t - frame), read
    off one event stream holding the rows and a probe at t - short and
    t - long for each. Running counts are computed per (key, day) partition
    and offset by the key's totals of earlier days from a small per-(key, day)
    table, so a very busy key never sits in one task and no frame is
    re-aggregated per row. A category counts at t when one of its merged
    coverage runs [s, s + long] holds t: the runs started at or before t
    minus the runs whose last occurrence lies before t - long. Run starts and
    ends need each row's previous and next occurrence of its category: within
    the bucket from a window, across buckets from the per-(key, bucket) table.

    The whole rows cross two shuffles, by (key, bucket) and by row_id; the
    rest moves per-(key, bucket) summaries. (Below, "day" names the bucket.)
    """
    short_us, long_us = short_hours * MICROS_PER_HOUR, long_hours * MICROS_PER_HOUR
    width = bucket_hours * MICROS_PER_HOUR
    base = rows.select(
        "row_id", F.col(key).alias("_k"), epoch_micros(F.col(ts)).alias("_t"),
        F.col(amount).alias("_a"), F.col(category).alias("_m"),
        F.struct(*[F.col(c) for c in payload]).alias("_p"),
    ).withColumn("_d", _bucket_of(F.col("_t"), width))

    # Per (key, bucket): totals of the bucket and the category bounds of the
    # buckets around it. Buckets that only hold probes get a zero-total
    # entry, so every event finds its carry row.
    totals = base.groupBy("_k", "_d").agg(
        F.count(F.lit(1)).alias("_tn"), F.sum("_a").alias("_tsa"), F.count("_a").alias("_tna"))
    probe_days = base.select("_k", F.explode(F.array(
        *(_bucket_of(F.col("_t") - offset, width) for offset in (short_us, long_us)))).alias("_d")).distinct()
    days = totals.unionByName(
        probe_days.select("_k", "_d", F.lit(0).cast("long").alias("_tn"),
                          F.lit(None).cast(totals.schema["_tsa"].dataType).alias("_tsa"),
                          F.lit(0).cast("long").alias("_tna"))) \
        .groupBy("_k", "_d").agg(F.sum("_tn").alias("_tn"), F.sum("_tsa").alias("_tsa"),
                                 F.sum("_tna").alias("_tna"))
    before = Window.partitionBy("_k").orderBy("_d").rowsBetween(Window.unboundedPreceding, -1)
    carry = days.select(
        "_k", "_d",
        F.coalesce(F.sum("_tn").over(before), F.lit(0)).alias("_cn"),
        F.coalesce(F.sum("_tsa").over(before), F.lit(0)).alias("_csa"),
        F.coalesce(F.sum("_tna").over(before), F.lit(0)).alias("_cna"),
    )
    cat_days = base.filter(F.col("_m").isNotNull()).groupBy("_k", "_m", "_d").agg(
        F.min("_t").alias("_tmin"), F.max("_t").alias("_tmax"))
    w_days = Window.partitionBy("_k", "_m").orderBy("_d")
    cat_days = cat_days.select(
        "_k", "_d", F.struct(
            F.col("_m").alias("m"),
            F.lag("_tmax").over(w_days).alias("prev"),
            F.lead("_tmin").over(w_days).alias("next")).alias("_b"))
    bounds = cat_days.groupBy("_k", "_d").agg(F.collect_list("_b").alias("_bounds"))
    carry = carry.join(bounds, ["_k", "_d"], "left")

    # Event stream: each row and its two probes, from one pass over the rows. kind
    # orders events at one instant: probes for "< x" (0) before the rows themselves (1).
    def event(offset: int, tag: str, kind: int) -> Column:
        return F.struct((F.col("_t") - offset).alias("_t"), F.lit(kind).alias("_kind"), F.lit(tag).alias("_tag"))

    def of_row(c: str) -> Column:
        return F.when(F.col("_kind") == 1, F.col(c)).alias(c)

    events = base.select("row_id", "_k", "_a", "_m", "_p", F.inline(F.array(
        event(0, "row", 1), event(short_us, "short", 0), event(long_us, "long", 0)))) \
        .select("row_id", "_k", _bucket_of(F.col("_t"), width).alias("_d"), "_t", "_kind", "_tag",
                F.col("_kind").alias("_n"), of_row("_a"), of_row("_m"), of_row("_p"))
    # Several sorts follow in the same tasks. With a fixed number of partitions Spark does not merge
    # them into a few by their compressed size, and a task's memory stays small.
    ev = _dealt(events, "_k", "_d").join(carry, ["_k", "_d"], "left")

    # Previous and next occurrence of the row's category (rows only).
    w_cat = Window.partitionBy("_k", "_d", "_kind", "_m").orderBy("_t")
    mine = F.filter(F.col("_bounds"), lambda b: b["m"] == F.col("_m"))
    mine = F.try_element_at(mine, F.lit(1))
    prev = F.coalesce(F.lag("_t").over(w_cat), mine["prev"])
    nxt = F.coalesce(F.lead("_t").over(w_cat), mine["next"])
    is_row = (F.col("_kind") == 1) & F.col("_m").isNotNull()
    ev = ev.withColumns({
        "_start": F.when(is_row & (prev.isNull() | (F.col("_t") - prev > long_us)), 1).otherwise(0),
        "_end": F.when(is_row & (nxt.isNull() | (nxt - F.col("_t") > long_us)), 1).otherwise(0),
    })
    # Run starts and ends of earlier days for this key.
    day_flags = ev.groupBy("_k", "_d").agg(F.sum("_start").alias("_ts"), F.sum("_end").alias("_te"))
    return _finish(ev, day_flags, payload)


def _finish(ev: DataFrame, day_flags: DataFrame, payload: Sequence[str]) -> DataFrame:
    """Running sums per (key, day) plus carries, read at each row and its probes."""
    before = Window.partitionBy("_k").orderBy("_d").rowsBetween(Window.unboundedPreceding, -1)
    flag_carry = day_flags.select(
        "_k", "_d",
        F.coalesce(F.sum("_ts").over(before), F.lit(0)).alias("_cs"),
        F.coalesce(F.sum("_te").over(before), F.lit(0)).alias("_ce"))
    ev = ev.join(flag_carry, ["_k", "_d"], "left")
    w_run = Window.partitionBy("_k", "_d").orderBy("_t", "_kind") \
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    pre = ev.select(
        "row_id", "_tag", "_p",
        (F.col("_cn") + F.sum("_n").over(w_run)).alias("_pn"),
        (F.col("_csa") + F.coalesce(F.sum("_a").over(w_run), F.lit(0))).alias("_psa"),
        (F.col("_cna") + F.count("_a").over(w_run)).alias("_pna"),
        (F.col("_cs") + F.sum("_start").over(w_run)).alias("_ps"),
        (F.col("_ce") + F.sum("_end").over(w_run)).alias("_pe"),
    )

    def at(tag: str, c: str) -> Column:
        return F.max(F.when(F.col("_tag") == tag, F.col(c)))

    piv = _dealt(pre, "row_id").groupBy("row_id").agg(
        at("row", "_p").alias("_p"),
        at("row", "_pn").alias("n_t"), at("short", "_pn").alias("n_s"), at("long", "_pn").alias("n_l"),
        at("row", "_psa").alias("s_t"), at("long", "_psa").alias("s_l"),
        at("row", "_pna").alias("k_t"), at("long", "_pna").alias("k_l"),
        at("row", "_ps").alias("starts"), at("long", "_pe").alias("ended"),
    )
    return piv.select(
        "row_id", *[F.col(f"_p.{c}").alias(c) for c in payload],
        (F.col("n_t") - F.col("n_s")).cast("long").alias("count_short"),
        (F.col("n_t") - F.col("n_l")).cast("long").alias("count_long"),
        F.when(F.col("k_t") - F.col("k_l") > 0, F.col("s_t") - F.col("s_l")).alias("sum_long"),
        (F.col("starts") - F.col("ended")).cast("long").alias("distinct_long"),
    )
