"""Multivariate anomaly detection on per-symbol minute bars, using price, volume and liquidity.

A symbol's profile holds the robust centre and scale of each feature and the correlations between
them. A minute's score is its Mahalanobis distance from that profile, so a large price move on low
volume can be flagged even when neither the move nor the volume is anomalous on its own.
"""

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.functions.numbers import all_finite, all_positive
from barwright.operators.history import join_trade_and_book_bars
from barwright.operators.summaries import SymbolSummary

FEATURES = ("move", "range", "volume", "liquidity", "imbalance")

# The interquartile range of a standard normal variable.
_NORMAL_IQR = 1.349
_CLIP = 4.0
# Shrink correlations towards 0 by this fraction to keep every correlation matrix invertible.
_SHRINKAGE = 0.1


def minute_features(trade_bars: DataFrame, book_bars: DataFrame) -> DataFrame:
    """Compute features for each symbol and minute in either table. Undefined features are null."""

    def log_ratio(numerator: str, denominator: str) -> Column:
        return F.when(
            all_positive(numerator, denominator), F.log(numerator) - F.log(denominator)
        )

    def log_amount(name: str) -> Column:
        return F.when(all_positive(name), F.log(name))

    has_valid_imbalance = all_finite("imbalance") & (
        F.col("bid_liquidity") + F.col("ask_liquidity") > 0
    )
    feature_exprs = (
        log_ratio("close_price", "open_price"),
        log_ratio("high_price", "low_price"),
        log_amount("total_qty"),
        log_amount("total_liquidity"),
        F.when(has_valid_imbalance, F.col("imbalance")),
    )
    return join_trade_and_book_bars(trade_bars, book_bars).select(
        "symbol",
        "window_start",
        *[expr.alias(name) for name, expr in zip(FEATURES, feature_exprs)],
    )


def _standardized_deviations() -> list[Column]:
    return [
        F.try_divide(F.col(name) - F.col("centres")[index], F.col("scales")[index])
        for index, name in enumerate(FEATURES)
    ]


def fit_profiles(features: DataFrame, min_minutes: int = 30) -> DataFrame:
    """Fit `centres`, `scales` and `correlations` for each symbol.

    A feature with fewer than `min_minutes` non-null values gets a null scale.
    """

    def quartile(name: str, index: int) -> Column:
        return F.percentile_approx(name, [0.25, 0.5, 0.75], 1_000)[index]

    def estimate_scale(name: str) -> Column:
        iqr_scale = (quartile(name, 2) - quartile(name, 0)) / _NORMAL_IQR
        scale = F.when(iqr_scale > 0, iqr_scale).otherwise(F.stddev_pop(name))
        return F.when(F.count(name) >= min_minutes, scale)

    centres = F.array(*[quartile(name, 1) for name in FEATURES]).alias("centres")
    scales = F.array(*map(estimate_scale, FEATURES)).alias("scales")
    scaling_stats = SymbolSummary(features.groupBy("symbol").agg(centres, scales))
    # Impute missing values as 0 to keep the Gram matrix positive semi-definite.
    clipped = [
        F.least(F.greatest(F.coalesce(z, F.lit(0.0)), F.lit(-_CLIP)), F.lit(_CLIP))
        for z in _standardized_deviations()
    ]
    standardized_df = scaling_stats.add_to(features, F.to_date("window_start")).select(
        "symbol", *[z.alias(name) for name, z in zip(FEATURES, clipped)]
    )

    def dot(left: str, right: str) -> Column:
        return F.sum(F.col(left) * F.col(right))

    correlations = [
        F.coalesce(F.try_divide(dot(a, b), F.sqrt(dot(a, a) * dot(b, b))), F.lit(0.0))
        for a, b in combinations(FEATURES, 2)
    ]
    correlations_df = standardized_df.groupBy("symbol").agg(
        F.array(*correlations).alias("correlations")
    )
    return scaling_stats.rows.join(correlations_df, "symbol")


def _mahalanobis_distance(
    deviations: pd.DataFrame, correlations: pd.DataFrame
) -> pd.Series:
    """Compute the Mahalanobis distance over non-missing features, normalized by their count."""
    z = deviations.to_numpy(float)
    num_features = len(FEATURES)
    observed = ~np.isnan(z)
    matrix = np.zeros((len(z), num_features, num_features))
    matrix[:, *np.triu_indices(num_features, 1)] = np.nan_to_num(
        correlations.to_numpy(float)
    )
    matrix = (
        (1 - _SHRINKAGE)
        * (matrix + matrix.mT)
        * (observed[:, :, None] & observed[:, None, :])
    )
    z = np.where(observed, z, 0)
    inv_corr_z = np.linalg.solve(matrix + np.eye(num_features), z[:, :, None])[:, :, 0]
    num_observed = observed.sum(axis=1)
    return pd.Series(
        np.sqrt(
            (z * inv_corr_z).sum(axis=1) / np.where(num_observed, num_observed, np.nan)
        )
    )


def score_minutes(
    features: DataFrame, profiles: DataFrame, threshold: float = 4.0
) -> DataFrame:
    """Return each minute's anomaly `score` (near 1 when typical) and its most deviant feature.

    The `features` output column counts the features used. The score is null if there are none.
    """
    z_score_cols = [
        z.alias(name) for name, z in zip(FEATURES, _standardized_deviations())
    ]
    correlation_cols = [
        F.col("correlations")[index].alias(f"{a}_{b}")
        for index, (a, b) in enumerate(combinations(FEATURES, 2))
    ]
    standardized_df = (
        SymbolSummary(profiles)
        .add_to(features, F.to_date("window_start"), "left")
        .select(
            "symbol",
            "window_start",
            F.struct(*z_score_cols).alias("z"),
            F.struct(*correlation_cols).alias("pairs"),
        )
    )
    z = F.col("z")
    abs_deviations = [
        F.when(z[name].isNotNull(), F.struct(F.abs(z[name]), F.lit(name).alias("name")))
        for name in FEATURES
    ]
    scored_df = standardized_df.select(
        "symbol",
        "window_start",
        F.pandas_udf(_mahalanobis_distance, "double")("z", "pairs").alias("score"),
        sum(z[name].isNotNull().cast("int") for name in FEATURES).alias("features"),
        F.greatest(*abs_deviations)["name"].alias("main_feature"),
    )
    return scored_df.withColumn(
        "unusual", (F.col("score") > threshold).eqNullSafe(True)
    )
