"""A single classifier, trained on all symbols, that predicts whether the next minute closes higher."""

import math
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.functions.numbers import all_finite, all_positive
from barwright.operators.history import with_minute
from barwright.operators.returns import compute_next_minute_moves
from barwright.schemas import BAR_KEY

# Candidate feature sets, simplest first. All are known by the end of the example's minute.
_FEATURE_SETS = (["imbalance"], ["imbalance", "net_buying", "close_in_range"])
_PROBABILITY_EPSILON = 1e-9


class ClassificationMetrics(NamedTuple):
    """Evaluation metrics for predicted probabilities. Metrics are None if there are no examples."""

    examples: int
    log_loss: float | None
    accuracy: float | None


def _zero_if_out_of_range(value: Column) -> Column:
    return F.coalesce(F.when(value.between(-1, 1), value), F.lit(0.0))


def features(trade_bars: DataFrame, book_bars: DataFrame) -> DataFrame:
    """Compute the model features for each symbol and minute with a valid close and book imbalance."""
    high, low, close = map(F.col, ("high_price", "low_price", "close_price"))
    net_buying = F.try_divide(F.col("buy_qty") - F.col("sell_qty"), "total_qty")
    close_in_range = F.when(
        all_finite(high, low), F.try_divide(2 * close - high - low, high - low)
    )
    trade_features = trade_bars.filter(all_positive(close)).select(
        "symbol",
        "window_start",
        _zero_if_out_of_range(net_buying).alias("net_buying"),
        _zero_if_out_of_range(close_in_range).alias("close_in_range"),
    )
    valid_book_bars = book_bars.filter(F.col("imbalance").between(-1, 1))
    return with_minute(
        trade_features.join(
            valid_book_bars.select(*BAR_KEY, "imbalance"), list(BAR_KEY)
        )
    )


def labelled_examples(trade_bars: DataFrame, book_bars: DataFrame) -> DataFrame:
    """Return the `features` rows that have a next close, with `label` 1 if it is strictly higher."""
    labels = compute_next_minute_moves(trade_bars).select(
        "symbol", "minute", (F.col("direction") > 0).cast("int").alias("label")
    )
    return features(trade_bars, book_bars).join(labels, ["symbol", "minute"])


def chronological_split(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split examples into a training set (the earliest 80% of distinct minutes) and a test set."""
    minutes = examples.select("minute").distinct()
    first_test_row = minutes.orderBy("minute").offset(4 * minutes.count() // 5).first()
    is_test = F.col("minute") >= (first_test_row["minute"] if first_test_row else 0)
    return examples.filter(~is_test), examples.filter(is_test)


def train(examples: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression, or return None unless both classes are present.

    The feature set is selected by the Bayesian information criterion (BIC), so a short
    history falls back to the simpler model instead of overfitting.
    """
    num_examples, num_positives = examples.agg(F.count("*"), F.sum("label")).first()
    if not num_positives or num_positives == num_examples:
        return None

    def fit_candidate(feature_cols: list[str]) -> tuple[float, PipelineModel]:
        assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
        regression = LogisticRegression(probabilityCol="chances").fit(
            assembler.transform(examples)
        )
        mean_loss = regression.summary.objectiveHistory[-1]
        bic = 2 * num_examples * mean_loss + len(feature_cols) * math.log(num_examples)
        return bic, PipelineModel([assembler, regression])

    return min(map(fit_candidate, _FEATURE_SETS), key=lambda candidate: candidate[0])[1]


def with_probability(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    """Add the predicted `probability` of a higher close, clipped to exclude exactly 0 and 1."""
    probability = vector_to_array("chances")[1]
    clipped = F.least(
        F.greatest(probability, F.lit(_PROBABILITY_EPSILON)),
        F.lit(1 - _PROBABILITY_EPSILON),
    )
    return model.transform(features_df).select(
        *features_df.columns, clipped.alias("probability")
    )


def evaluate(predictions: DataFrame) -> ClassificationMetrics:
    """Compute log loss and accuracy from the `label` and `probability` columns."""
    is_positive = F.col("label") == 1
    probability = F.col("probability")
    loss = -F.log(F.when(is_positive, probability).otherwise(1 - probability))
    is_correct = ((probability > 0.5) == is_positive).cast("double")
    return ClassificationMetrics(
        *predictions.agg(F.count("*"), F.avg(loss), F.avg(is_correct)).first()
    )
