"""Per-group minimum covariance determinant (MCD) estimation using only DataFrame operations.

A group's MCD is the mean and covariance of the fixed-size subset of its points with the smallest
covariance determinant. It is computed with concentration steps (Rousseeuw and Van Driessen, 1999):
each step refits on the points closest to the previous fit, which never increases the determinant.
The identity matrix is added to every covariance, as in the regularized MCD of Boudt et al. (2020),
so a feature that is constant in most of a group can't make it singular. Features should therefore
be scaled so that a difference of one is negligible.

Each step pre-aggregates points into moments per group and narrow distance bin before the shuffle,
so every point contributes and no task has to hold an entire group in memory.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeline.operators.joins import broadcast_if_small, skew_join
from storeline.session import materialize

ESTIMATE_BYTES = 1024
_SHELLS_PER_E_FOLD = 64
_CONVERGENCE_TOLERANCE = 0.01


def compute_mcd_estimates(
    points: DataFrame, feature_cols: Sequence[str], support: float, max_steps: int = 20
) -> DataFrame:
    """Return the point count (``members``), ``center`` and ``precision`` matrix per ``cell``.

    ``support`` is the fraction of each group used for the estimate. The search is initialized from
    both the untrimmed moments and a ball around the median, and the fit with the smaller
    determinant is returned. Features must be quantized to a grid, which bounds the median's
    aggregation state and keeps sums exact.
    """
    num_features = len(feature_cols)
    consistency_factor = support / chi_square_cdf(
        chi_square_quantile(support, num_features), num_features + 2
    )
    estimates = materialize(_starts(points, feature_cols))
    size_bytes = estimates.count() * ESTIMATE_BYTES
    for _ in range(max_steps):
        joined_df = skew_join(
            points, broadcast_if_small(estimates, size_bytes), ["cell"]
        )
        moments = _compute_trimmed_moments(joined_df, feature_cols, support)
        estimates = materialize(
            _fit_from_moments(
                moments,
                num_features,
                consistency_factor,
                "start",
                "members",
                "previous",
            )
        )
        if estimates.filter(
            f"previous IS NULL OR previous - log_det > {_CONVERGENCE_TOLERANCE}"
        ).isEmpty():
            break
    best_fit = F.expr(
        "min_by(struct(members, center, precision), struct(log_det, start)) AS best"
    )
    return materialize(estimates.groupBy("cell").agg(best_fit).select("cell", "best.*"))


def squared_distance(feature_cols: Sequence[str]) -> Column:
    """Return the squared Mahalanobis distance between each row and its joined estimate."""
    deviations = [f"({name} - center[{i}])" for i, name in enumerate(feature_cols)]
    terms = [
        f"{1 if i == j else 2} * precision[{i}][{j}] * {deviations[i]} * {deviations[j]}"
        for i, j in _upper_triangle_indices(len(feature_cols))
    ]
    return F.abs(F.expr(" + ".join(terms)))


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    shape, x = dof / 2, value / 2
    return sum(
        math.exp((shape + k) * math.log(x) - x - math.lgamma(shape + k + 1))
        for k in range(100 + int(value))
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square quantile (inverse CDF) by bisection."""
    low, high = 0.0, 200.0 + 2 * dof
    while high - low > 1e-9:
        mid = (low + high) / 2
        too_low = chi_square_cdf(mid, dof) < probability
        low, high = (mid, high) if too_low else (low, mid)
    return high


def _upper_triangle_indices(num_features: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(num_features), 2))


def _moment_terms(feature_cols: Sequence[str]) -> dict[str, str]:
    """Map each moment's column name to the SQL expression summed over the points."""
    first_order = {f"sum_{i}": name for i, name in enumerate(feature_cols)}
    second_order = {
        f"sum_{i}_{j}": f"{feature_cols[i]} * {feature_cols[j]}"
        for i, j in _upper_triangle_indices(len(feature_cols))
    }
    return {"n": "1", **first_order, **second_order}


def _moment_aggregates(feature_cols: Sequence[str]) -> list[Column]:
    return [
        F.expr(f"sum({term}) AS {name}")
        for name, term in _moment_terms(feature_cols).items()
    ]


def _starts(points: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    median = F.array(*map(F.median, feature_cols)).alias("median")
    moments = points.groupBy("cell").agg(
        *_moment_aggregates(feature_cols), median, F.expr("count(*) AS members")
    )
    identity = "transform(median, (a, i) -> transform(median, (b, j) -> double(i = j)))"
    untrimmed_fit = _fit_from_moments(
        moments, len(feature_cols), 1.0, "members", "median"
    )
    return untrimmed_fit.withColumn(
        "start", F.explode(F.lit(["moments", "median"]))
    ).selectExpr(
        "cell",
        "start",
        "members",
        "if(start = 'median', median, center) AS center",
        f"if(start = 'median', {identity}, precision) AS precision",
        "double(NULL) AS log_det",
    )


def _compute_trimmed_moments(
    joined_df: DataFrame, feature_cols: Sequence[str], support: float
) -> DataFrame:
    """Compute moments of the points closest to each fit. The boundary bin gets partial weight."""
    distance_bin = F.floor(
        F.log1p(squared_distance(feature_cols)) * _SHELLS_PER_E_FOLD
    ).alias("shell")
    prev_log_det = F.col("log_det").alias("previous")
    binned_df = joined_df.groupBy(
        "cell", "start", "members", prev_log_det, distance_bin
    ).agg(*_moment_aggregates(feature_cols))
    preceding_count = F.sum("n").over(
        Window.partitionBy("cell", "start").orderBy("shell")
    ) - F.col("n")
    remaining_count = F.ceil(F.col("members") * support) - preceding_count
    return (
        binned_df.withColumn("share", F.least(remaining_count / F.col("n"), F.lit(1.0)))
        .filter("share > 0")
        .groupBy("cell", "start", "members", "previous")
        .agg(
            *[
                F.expr(f"sum(share * {name}) AS {name}")
                for name in _moment_terms(feature_cols)
            ]
        )
    )


# In-place Gauss-Jordan inversion. Adding the identity to the covariance keeps every pivot >= 1.
_MATRIX_INVERSION_SQL = """
    aggregate(
        sequence(0, size(covariance) - 1),
        named_struct('m', covariance, 'log_det', 0D),
        (s, k) -> named_struct(
            'm', transform(s.m, (line, i) -> transform(line, (x, j) -> CASE
                WHEN i = k AND j = k THEN 1 / x
                WHEN i = k THEN x / s.m[k][k]
                WHEN j = k THEN -x / s.m[k][k]
                ELSE x - line[k] * s.m[k][j] / s.m[k][k] END)),
            'log_det', s.log_det + ln(s.m[k][k])))
"""


def _fit_from_moments(
    moments: DataFrame,
    num_features: int,
    consistency_factor: float,
    *passthrough_cols: str,
) -> DataFrame:
    """Compute the center, precision matrix and covariance log-determinant from moments.

    ``consistency_factor`` corrects for the variance lost by trimming a normal distribution.
    """

    def build_entry_sql(i: int, j: int) -> str:
        covariance = f"sum_{min(i, j)}_{max(i, j)} / n - sum_{i} / n * sum_{j} / n"
        return f"{consistency_factor}D * ({covariance}) + {int(i == j)}"

    indices = range(num_features)
    rows = [
        f"array({', '.join(build_entry_sql(i, j) for j in indices)})" for i in indices
    ]
    center = f"array({', '.join(f'sum_{i} / n' for i in indices)}) AS center"
    return (
        moments.selectExpr(
            "cell", *passthrough_cols, center, f"array({', '.join(rows)}) AS covariance"
        )
        .withColumn("inverse", F.expr(_MATRIX_INVERSION_SQL))
        .selectExpr(
            "cell",
            *passthrough_cols,
            "center",
            "inverse.m AS precision",
            "inverse.log_det",
        )
    )
