"""Joins and window operations that stay parallel under key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    get,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sqrt,
    struct,
    xxhash64,
)

from askedbefore.execution import is_broadcastable, materialize

ROWS_PER_SLICE = 100_000
MAX_SALT_BUCKETS = 10_000
MAX_HOT_KEYS = 10_000


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread_by: str | Sequence[str],
    keys_like: DataFrame | None = None,
    key_counts: DataFrame | None = None,
    fan_out: int = 1,
    may_broadcast: bool = True,
) -> DataFrame:
    """Run ``rows.join(lookup, on, how)``, salting the hot keys of ``rows``. ``how`` is inner, left, semi or anti.

    If either side is small, a plain join is safe. Otherwise the join keys of ``rows`` are counted, each hot key is
    split into salt buckets by a hash of the ``spread_by`` columns, and its ``lookup`` rows are replicated to every
    bucket. Other keys are not salted.

    ``keys_like`` is a cheaper DataFrame with a similar key distribution to count instead of ``rows``. Pass
    ``key_counts`` if each key's ``count`` is already available. ``fan_out`` is the expected number of matches per
    row and reduces the bucket size by that factor. ``may_broadcast=False`` forces a sort-merge join, which is useful
    because Spark estimates a table from its compressed size, which can be far below its size in memory.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"A salted join cannot be {how!r}.")
    join_keys = _as_column_list(on)
    key_source = rows if keys_like is None else keys_like

    def apply_join_hint(df: DataFrame) -> DataFrame:
        return df if may_broadcast else df.hint("merge")

    if (may_broadcast and is_broadcastable(lookup)) or is_broadcastable(key_source):
        return rows.join(apply_join_hint(lookup), join_keys, how)

    # Struct equality is null-safe, so frequent null keys are salted like any other hot key.
    key_struct = struct(*join_keys)
    counts = (
        key_source.groupBy(*join_keys).count() if key_counts is None else key_counts
    )
    hot_keys = _find_hot_keys(
        counts, join_keys, max(1, ROWS_PER_SLICE // fan_out)
    ).select(key_struct.alias("_hot_key"), "_slices")
    num_buckets = coalesce("_slices", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        annotated = df.join(broadcast(hot_keys), key_struct == col("_hot_key"), "left")
        return annotated.select(*df.columns, salt.alias("_slice"))

    salted = add_salt(rows, pmod(xxhash64(*_as_column_list(spread_by)), num_buckets))
    replicated = add_salt(lookup, explode(sequence(lit(0), num_buckets - 1)))
    return salted.join(apply_join_hint(replicated), [*join_keys, "_slice"], how).drop(
        "_slice"
    )


def grid_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    left_salt_col: str,
    right_salt_col: str,
) -> DataFrame:
    """Run a many-to-many inner join, salting hot keys on both sides.

    A key's cost is the product of its row counts on the two sides. When that is large, each side is split into
    buckets by a hash of its salt column, in proportion to its count, and each pair of buckets is joined in a
    separate task.
    """
    join_keys = _as_column_list(on)
    if is_broadcastable(right):
        return left.join(right, join_keys)

    def count_by_key(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(*join_keys).agg(count("*").cast("double").alias(name))

    counts = count_by_key(left, "_lefts").join(
        count_by_key(right, "_rights"), join_keys
    )
    num_tasks = least(
        ceil(col("_lefts") * col("_rights") / ROWS_PER_SLICE), lit(MAX_SALT_BUCKETS)
    )
    num_left_buckets = least(
        ceil(sqrt(num_tasks * col("_lefts") / col("_rights"))), num_tasks
    )
    grid_shape = array(num_left_buckets, ceil(num_tasks / num_left_buckets)).alias(
        "_grid"
    )
    hot_keys = materialize(
        counts.filter(num_tasks > 1)
        .orderBy(num_tasks.desc(), *join_keys)
        .limit(MAX_HOT_KEYS)
        .select(*join_keys, grid_shape)
    )

    def salt_and_replicate(df: DataFrame, salt_col: str, salt_axis: int) -> DataFrame:
        num_buckets, num_replicas = (
            coalesce(get("_grid", axis), lit(1)) for axis in (salt_axis, 1 - salt_axis)
        )
        salted = df.join(broadcast(hot_keys), join_keys, "left").withColumn(
            f"_axis{salt_axis}", pmod(xxhash64(salt_col), num_buckets)
        )
        return salted.withColumn(
            f"_axis{1 - salt_axis}", explode(sequence(lit(0), num_replicas - 1))
        ).drop("_grid")

    axis_cols = ["_axis0", "_axis1"]
    return (
        salt_and_replicate(left, left_salt_col, 0)
        .join(salt_and_replicate(right, right_salt_col, 1), [*join_keys, *axis_cols])
        .drop(*axis_cols)
    )


def has_hot_keys(df: DataFrame, on: str | Sequence[str]) -> bool:
    """Eagerly check whether :func:`lookup_join` would salt any key. If not, a plain join preserves bucketing."""
    return (
        not is_broadcastable(df)
        and not _find_hot_keys(
            df.groupBy(on).count(), _as_column_list(on), ROWS_PER_SLICE
        ).isEmpty()
    )


def _find_hot_keys(
    counts: DataFrame, join_keys: list[str], rows_per_bucket: int
) -> DataFrame:
    """Return the hottest keys with their salt bucket count, ``_slices``.

    The result is capped at :data:`MAX_HOT_KEYS` rows so that it can be broadcast.
    """
    num_buckets = least(ceil(col("count") / rows_per_bucket), lit(MAX_SALT_BUCKETS))
    return (
        counts.filter(col("count") > rows_per_bucket)
        .orderBy(desc("count"), *join_keys)
        .limit(MAX_HOT_KEYS)
        .select(*join_keys, num_buckets.alias("_slices"))
    )


def _as_column_list(columns: str | Sequence[str]) -> list[str]:
    return [columns] if isinstance(columns, str) else list(columns)


def with_running_total(
    df: DataFrame,
    name: str,
    value: Column,
    group_cols: Sequence[str],
    range_bucket: Column,
    order: Sequence[Column | str],
    size_like: DataFrame | None = None,
) -> DataFrame:
    """Add the column ``name``: the cumulative sum of ``value`` within each group, including the current row.

    Each group is ordered by ``range_bucket`` and then by ``order``. Each bucket is summed in a separate task and
    offset by the totals of the preceding buckets, so no task holds an entire large group. Small inputs use a single
    window instead. The planner cannot estimate the size of a join, so pass its larger side as ``size_like``.
    """
    if is_broadcastable(df if size_like is None else size_like):
        return df.withColumn(
            name,
            F.sum(value).over(_cumulative_window(group_cols, [range_bucket, *order])),
        )

    bucketed = materialize(df.withColumns({"_section": range_bucket, "_value": value}))
    bucket_keys = [*group_cols, "_section"]
    offsets = (
        bucketed.groupBy(*bucket_keys)
        .agg(F.sum("_value").alias("_total"))
        .select(
            *bucket_keys,
            (
                F.sum("_total").over(_cumulative_window(group_cols, ["_section"]))
                - col("_total")
            ).alias(name),
        )
    )
    bucket_running_total = F.sum("_value").over(_cumulative_window(bucket_keys, order))
    return bucketed.join(offsets, bucket_keys).select(
        *df.columns, (col(name) + bucket_running_total).alias(name)
    )


def _cumulative_window(
    group_cols: Sequence[str], order: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*group_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), Spark applies the limit in every map
    task before the shuffle, so a skewed group shuffles at most ``k`` rows per task.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    )
    return ranked.filter(col(rank_col) <= k)


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_k_per_group(df, group_cols, order, 1, "_place").drop("_place")
