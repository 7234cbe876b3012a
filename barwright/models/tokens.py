"""A token-based forecasting model, trained once across all symbols and applicable to any series.

The tokenizer standardizes each bar over its context and maps it to the nearest token in a small
vocabulary. The sequence model scores each candidate next token by summing lag-specific weights
from the preceding tokens. Models are saved in two Parquet tables, `bar_tokens` and
`token_weights`. If the tables hold several models, the latest is used.
"""

import time
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from barwright.functions.clock import floor_div
from barwright.models.forecasting import LOOKBACK
from barwright.models.predictors import bars_from_returns
from barwright.models.token_arrays import SparseWeights, nearest
from barwright.operators.history import to_calendar_series, with_minute
from barwright.schemas import (
    BAR_TOKEN_SCHEMA,
    DOUBLE,
    INT,
    LONG,
    OHLCV_COLUMNS,
    TEXT,
    TIMESTAMP_NTZ,
    TOKEN_WEIGHT_SCHEMA,
    build_schema,
)
from barwright.session import materialize
from barwright.sources.parquet import read_parquet

TOKENIZED_BAR_SCHEMA = build_schema(
    build_schema(symbol=TEXT, window_start=TIMESTAMP_NTZ, run=INT, token=LONG),
    **dict.fromkeys(OHLCV_COLUMNS, DOUBLE),
    predicted_token=LONG,
)

_NUM_LAGS = 4
# Weight of each lag relative to the previous one. Training keeps the most accurate candidate.
_DECAY_CANDIDATES = (0.0, 0.25, 0.5)
_WEIGHT_SCALE = 10**9


@dataclass(frozen=True)
class TokenModel:
    """An in-memory model: sorted `tokens`, their standardized centroid `bars`, and `weights`.

    Use `token_forecast` to apply a saved model that may not fit in memory.
    """

    model_id: int
    tokens: np.ndarray
    bars: np.ndarray
    weights: SparseWeights

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model as two new tables in `folder`."""
        lags, sources = np.divmod(self.weights.keys, len(self.tokens))
        weights = (
            self.tokens[sources],
            lags,
            self.tokens[self.weights.voted],
            self.weights.values,
        )
        tokens = self.tokens, np.full(len(self.tokens), self.model_id), *self.bars.T
        for name, columns, schema in (
            ("token_weights", weights, TOKEN_WEIGHT_SCHEMA),
            ("bar_tokens", tokens, BAR_TOKEN_SCHEMA),
        ):
            table = spark.createDataFrame(pa.table(list(columns), schema.names), schema)
            table.coalesce(1).write.parquet(f"{folder}/{name}.parquet")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TokenModel":
        """Load the latest model in `folder`."""
        return cls.of(*read_model(spark, folder))

    @classmethod
    def of(cls, tokens: DataFrame, weights: DataFrame) -> "TokenModel":
        """Collect one model's token and weight tables to the driver."""
        tokens, weights = tokens.toArrow().sort_by("token"), weights.toArrow()
        token_ids = tokens["token"].to_numpy()
        sources, targets = (
            np.searchsorted(token_ids, weights[n]) for n in ("earlier_token", "token")
        )
        sparse = SparseWeights.of(
            len(token_ids), sources, weights["lag"], targets, weights["weight"]
        )
        model_id = tokens["model_id"][0].as_py() if len(token_ids) else 0
        return cls(
            model_id,
            token_ids,
            np.column_stack([tokens[name] for name in OHLCV_COLUMNS]),
            sparse,
        )

    def encode(self, standardized_bars: np.ndarray) -> np.ndarray:
        """Return the index of the nearest token for each bar. Ties resolve to the lowest index."""
        return nearest(standardized_bars, self.bars)[0]

    def likeliest(self, token_indices: np.ndarray, extra_steps: int = 0) -> np.ndarray:
        """Predict the token index at each position using only the preceding tokens.

        Ties resolve to the lowest index. Another `extra_steps` tokens are generated
        autoregressively and appended.
        """
        width = min(self.weights.reach, len(token_indices))
        padded = np.pad(token_indices[:-1], (width, 0), constant_values=-1)
        predicted = self.weights.following(
            np.lib.stride_tricks.sliding_window_view(padded, width)
        )
        return np.append(
            predicted, self.weights.continued(token_indices[None], extra_steps)
        )

    def predict(
        self,
        df: pd.DataFrame,
        x_timestamp: pd.Series,
        y_timestamp: pd.Series,
        pred_len: int,
    ) -> pd.DataFrame:
        """Forecast the most likely `pred_len` bars as valid OHLCV continuing from the last close."""
        continuation = self.likeliest(self.encode_context(df), pred_len)[-pred_len:]
        return self.decode(df, continuation)

    def encode_context(self, context: pd.DataFrame) -> np.ndarray:
        """Standardize the bars in `context` by its own statistics and return their token indices."""
        if not len(self.tokens):
            raise ValueError("the model has no tokens")
        bars, mean, std = _compute_feature_stats(context)
        return self.encode(np.divide(bars - mean, std, 0 * bars, where=std > 0))

    def decode(self, context: pd.DataFrame, token_indices: np.ndarray) -> pd.DataFrame:
        """Decode `token_indices` into the bars that follow `context`."""
        _, mean, std = _compute_feature_stats(context)
        path = np.append(self.encode_context(context)[-1], token_indices)
        last_close = context["close"].iloc[-1]
        *prices, volume = (self.bars[path] * std + mean).T
        # Tokenization is lossy, so anchor prices to the actual last close, not the decoded one.
        prices = np.array(prices)[:, 1:] + last_close - prices[3][0]
        open_, high, low, close = np.log(np.maximum(prices, last_close / 1_000))
        upper_wick = high - np.maximum(open_, close)
        lower_wick = np.minimum(open_, close) - low
        returns = np.diff(close, prepend=np.log(last_close))
        return bars_from_returns(
            last_close, returns, upper_wick, lower_wick, volume[1:]
        )


def read_model(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read the tokens of the latest model in `folder` and the weights between those tokens."""
    tokens = read_parquet(spark, f"{folder}/bar_tokens.parquet", BAR_TOKEN_SCHEMA)
    tokens = tokens.where(
        F.col("model_id") == F.lit(tokens.agg(F.max("model_id")).first()[0])
    )
    weights = read_parquet(
        spark, f"{folder}/token_weights.parquet", TOKEN_WEIGHT_SCHEMA
    )
    for join_key in ("token", "earlier_token"):
        weights = weights.join(
            tokens.select(F.col("token").alias(join_key)), join_key, "left_semi"
        )
    return tokens, weights


def _compute_feature_stats(
    context: pd.DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the OHLCV matrix, its column means and standard deviations (0 if constant)."""
    bars = context[list(OHLCV_COLUMNS)].to_numpy()
    return bars, bars.mean(axis=0), bars.std(axis=0) * (np.ptp(bars, axis=0) > 0)


def z_score(name: str, window: WindowSpec) -> Column:
    """Return the z-score of column `name` over `window`, or 0 if it is constant in the window."""
    scaled = F.try_divide(
        F.col(name) - F.avg(name).over(window), F.stddev_pop(name).over(window)
    )
    return F.coalesce(scaled, F.lit(0.0)).alias(name)


def standardize_sequences(series: DataFrame, length: int = LOOKBACK) -> DataFrame:
    """Split each symbol's series into sequences (`run`) of `length` bars and standardize each."""
    numbered = (
        to_calendar_series(with_minute(series, "timestamp")).numbered("position").rows
    )
    sequences = numbered.withColumn(
        "run", (floor_div(F.col("position") - 1, length) + 1).cast("int")
    )
    sequence_window = Window.partitionBy("symbol", "run")
    features = (z_score(name, sequence_window) for name in OHLCV_COLUMNS)
    return materialize(sequences.select("symbol", "timestamp", "run", *features))


def train(sequences: DataFrame, vocabulary: int = 64) -> TokenModel:
    """Fit tokens by k-means and weights by transition counts on `standardize_sequences` output."""
    model_id = int(time.time())
    if sequences.isEmpty():
        empty_bars = np.empty((0, len(OHLCV_COLUMNS)))
        return TokenModel(model_id, np.empty(0, int), empty_bars, SparseWeights.of(0))
    points = sequences.withColumn("features", array_to_vector(F.array(*OHLCV_COLUMNS)))
    kmeans_model = KMeans(k=vocabulary, maxIter=40, initSteps=5, tol=1e-3, seed=0).fit(
        points
    )
    centroids = np.array(kmeans_model.clusterCenters())

    sequence_window = Window.partitionBy("symbol", "run").orderBy("timestamp")
    lagged_tokens = F.array(
        *[
            F.lag("prediction", lag).over(sequence_window)
            for lag in range(1, _NUM_LAGS + 1)
        ]
    )
    transitions = (
        kmeans_model.transform(points)
        .select(F.col("prediction").alias("token"), lagged_tokens.alias("earlier"))
        .select("token", F.posexplode("earlier").alias("index", "earlier_token"))
        .dropna()
        .groupBy("earlier_token", (F.col("index") + 1).alias("lag"), "token")
        .count()
    )
    # Safe to collect: at most vocabulary**2 rows per lag.
    counts = (
        transitions.toArrow().to_pandas().sort_values(["earlier_token", "lag", "token"])
    )
    probabilities = counts["count"] / counts.groupby(["earlier_token", "lag"])[
        "count"
    ].transform("sum")

    def build_candidate(decay: float) -> TokenModel:
        weight = (
            (_WEIGHT_SCALE * probabilities * decay ** (counts["lag"] - 1))
            .round()
            .astype(int)
        )
        weights = (
            counts.assign(weight=weight)[weight > 0][TOKEN_WEIGHT_SCHEMA.names]
            .to_numpy()
            .T
        )
        sparse = SparseWeights.of(len(centroids), *weights)
        return TokenModel(model_id, np.arange(len(centroids)), centroids, sparse)

    candidates = list(map(build_candidate, _DECAY_CANDIDATES))
    return candidates[int(np.argmax(_count_correct_predictions(sequences, candidates)))]


def tokenize(sequences: DataFrame, model: TokenModel) -> DataFrame:
    """Return each bar's `token`, that token's centroid bar, and the model's `predicted_token`."""

    def tokenize_sequence(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("timestamp").rename(columns={"timestamp": "window_start"})
        token_indices = model.encode(pdf[list(OHLCV_COLUMNS)].to_numpy())
        predicted = pd.array(model.tokens[model.likeliest(token_indices)], "Int64")
        predicted[0] = pd.NA
        pdf[list(OHLCV_COLUMNS)] = model.bars[token_indices]
        return pdf.assign(token=model.tokens[token_indices], predicted_token=predicted)

    return sequences.groupBy("symbol", "run").applyInPandas(
        tokenize_sequence, TOKENIZED_BAR_SCHEMA
    )


def _count_correct_predictions(
    sequences: DataFrame, models: list[TokenModel]
) -> list[int]:
    """Count each model's correct next-token predictions. All models must share the same tokens."""

    def count_hits(pdf: pd.DataFrame) -> pd.DataFrame:
        token_indices = models[0].encode(
            pdf.sort_values("timestamp")[list(OHLCV_COLUMNS)].to_numpy()
        )
        hits = [
            (model.likeliest(token_indices) == token_indices)[1:].sum()
            for model in models
        ]
        return pd.DataFrame({"model": range(len(models)), "hits": hits})

    hit_counts = sequences.groupBy("symbol", "run").applyInPandas(
        count_hits, "model long, hits long"
    )
    return [
        hits for _, hits in sorted(hit_counts.groupBy("model").sum("hits").collect())
    ]
