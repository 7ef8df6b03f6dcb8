"""Exact quantiles and box-plot statistics for groups of any size.

Small groups are sorted in memory. For larger groups, an approximate quantile sketch brackets each
quantile and only the values within the brackets are ranked, across the cluster. Both paths
interpolate linearly and return identical results.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    greatest,
    least,
    lit,
    percentile_approx,
    size,
    sort_array,
    when,
)

from cohortwise.functions.arrays import sorted_quantile
from cohortwise.functions.numeric import is_outlier
from cohortwise.operators.ordering import with_running_total
from cohortwise.operators.skew import (
    MAX_COLLECTED_ROWS,
    join_summary,
    apply_by_group_size,
)
from cohortwise.runtime.scratch import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
BOX_EDGES = {"q1": 0.25, "q3": 0.75}

# The sketch's rank error is at most n / _ACCURACY. The margin is ten times that, so in a group of
# at least _ACCURACY values a bracket always contains both values adjacent to its quantile.
_ACCURACY = 10_000
_BRACKET_MARGIN = 10 / _ACCURACY


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    probabilities: Mapping[str, float],
    max_gathered: int = MAX_COLLECTED_ROWS,
) -> DataFrame:
    """Return one row per group that has a non-null value, with a column for each named quantile."""
    return apply_by_group_size(
        _non_null_values(df, keys, value),
        keys,
        small=lambda group: _small_group_quantiles(group, keys, probabilities).drop(
            "values"
        ),
        large=lambda group: ranked_quantiles(group, keys, probabilities),
        max_rows=max_gathered,
    )


def box_stats(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    max_gathered: int = MAX_COLLECTED_ROWS,
) -> DataFrame:
    """Compute box-plot statistics for each group: n, quartiles, whiskers and outlier count.

    A whisker ends at the furthest value within the IQR fences, but never inside the box.
    """
    q1, q3 = col("q1"), col("q3")

    def summarize_small_groups(values: DataFrame) -> DataFrame:
        inliers = F.filter("values", lambda x: ~is_outlier(x, q1, q3))
        return (
            _small_group_quantiles(values, keys, QUARTILES)
            .withColumn("inside", inliers)
            .select(
                *keys,
                *QUARTILES,
                size("values").cast("bigint").alias("n"),
                size("inside").cast("bigint").alias("n_inside"),
                array_min("inside").alias("lowest"),
                array_max("inside").alias("highest"),
            )
        )

    def summarize_large_groups(values: DataFrame) -> DataFrame:
        inlier = when(~is_outlier(col("value"), q1, q3), col("value"))
        return (
            join_summary(values, ranked_quantiles(values, keys, QUARTILES), keys)
            .groupBy(*keys, *QUARTILES)
            .agg(
                count("*").alias("n"),
                count(inlier).alias("n_inside"),
                F.min(inlier).alias("lowest"),
                F.max(inlier).alias("highest"),
            )
        )

    values = _non_null_values(df, keys, value)
    stats = apply_by_group_size(
        values, keys, summarize_small_groups, summarize_large_groups, max_gathered
    )
    return stats.select(
        *keys,
        "n",
        *QUARTILES,
        least(q1, "lowest").alias("whisker_low"),
        greatest(q3, "highest").alias("whisker_high"),
        (col("n") - col("n_inside")).alias("n_outliers"),
    )


def flag_outliers(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    flag_col: str,
    max_gathered: int = MAX_COLLECTED_ROWS,
) -> DataFrame:
    """Add `flag_col`, marking values outside their group's IQR fences. Nulls are not outliers."""
    quartiles = exact_quantiles(df, keys, col(value_col), BOX_EDGES, max_gathered)
    outlier_flag = coalesce(
        is_outlier(col(value_col), col("q1"), col("q3")), lit(False)
    )
    return join_summary(df, materialize(quartiles), keys, "left").select(
        *df.columns, outlier_flag.alias(flag_col)
    )


def ranked_quantiles(
    values: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute quantiles of a non-null `value` column for large groups, without collecting them."""
    value_counts = (
        _clamp_to_brackets(values, keys, probabilities)
        .groupBy(*keys, "n", "value")
        .count()
    )
    ranked = with_running_total(value_counts, keys, ["value"], col("count"), "n_up_to")

    def interpolate_quantile(p: float) -> Column:
        position = (col("n") - 1) * p
        low = F.min(when(col("n_up_to") > floor(position), col("value")))
        high = F.min(when(col("n_up_to") > ceil(position), col("value")))
        return low + (high - low) * F.max(position - floor(position))

    quantiles = (
        interpolate_quantile(p).alias(name) for name, p in probabilities.items()
    )
    return materialize(ranked.groupBy(*keys).agg(*quantiles))


def _clamp_to_brackets(
    values: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Add the group size `n` and clamp every value outside the brackets to a bracket edge.

    Sort order and the values around each quantile are preserved, so the quantiles do not change,
    while all but a few thousandths of the values can be combined map-side before the shuffle.
    """
    edge_probabilities = (
        p + sign * _BRACKET_MARGIN for p in probabilities.values() for sign in (-1, 1)
    )
    approx_edges = percentile_approx(
        "value", [min(max(p, 0.0), 1.0) for p in edge_probabilities], _ACCURACY
    )
    group_stats = materialize(
        values.groupBy(*keys).agg(count("*").alias("n"), approx_edges.alias("edges"))
    )
    value, edges = col("value"), col("edges")
    capped = (
        when(value >= edges[i], least(value, edges[i + 1]))
        for i in range(0, 2 * len(probabilities), 2)
    )
    clamped = when(col("n") >= _ACCURACY, greatest(array_min(edges), *capped))
    return join_summary(values, group_stats, keys).withColumn(
        "value", clamped.otherwise(value)
    )


def _non_null_values(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    return df.select(*keys, value.alias("value")).where(col("value").isNotNull())


def _small_group_quantiles(
    values: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    groups = values.groupBy(*keys).agg(
        sort_array(collect_list("value")).alias("values")
    )
    return groups.withColumns(
        {name: sorted_quantile(col("values"), p) for name, p in probabilities.items()}
    )
