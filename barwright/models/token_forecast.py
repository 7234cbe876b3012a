"""Distributed forecasting with a saved token model of any size.

A model within the size limit is broadcast as flat arrays, which each worker loads once and applies
to batches of symbols. A larger model stays in DataFrames: the nearest-token search is sharded, and
each forecast step is one join with the weights for all symbols. Both strategies give the same bars.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions import clock
from barwright.models import forecasting
from barwright.models.forecasting import HORIZON, LOOKBACK, MAX_CONTEXT
from barwright.models.token_arrays import nearest
from barwright.models.tokens import TokenModel, read_model, z_score
from barwright.operators.series import Series
from barwright.schemas import OHLCV_COLUMNS
from barwright.session import materialize

MAX_MODEL_BYTES = 256 * 1024**2

# Bytes per token and per weight in the arrays of a `TokenModel`.
_TOKEN_BYTES, _WEIGHT_BYTES = 48, 20
_SYMBOLS_AT_ONCE = 256
_SHARD_TOKENS = 2**18


def forecast(
    series: DataFrame,
    model_folder: str,
    lookback: int = LOOKBACK,
    horizon: int = HORIZON,
    *,
    hold_out: bool = True,
    max_model_bytes: int = MAX_MODEL_BYTES,
) -> DataFrame:
    """Forecast `horizon` bars per symbol with the latest saved model.

    Returns `symbol`, `step`, `timestamp` and the OHLCV columns. With `hold_out`, the context is the
    symbol's first `lookback` bars and the forecast uses the timestamps of the held-out bars.
    Otherwise the context is its last `lookback` bars and the forecast bars are one minute apart.
    The context is truncated to its last 512 bars and standardized. Each step is the bar of the most
    likely token, converted back to the original scale, with the high and low widened to cover all
    four prices and the volume clipped at 0.

    Symbols with too few bars are omitted, and the result is empty if the folder has no model.
    Models of up to `max_model_bytes` are broadcast.
    """
    if min(lookback, horizon) < 1:
        raise ValueError("lookback and horizon must be positive")
    context_length = min(lookback, MAX_CONTEXT)
    tokens, weights = read_model(series.sparkSession, model_folder)
    # Longer lags never apply because they exceed the span of the context and its forecast.
    weights = weights.filter(F.col("lag") < context_length + horizon)
    vocabulary = tokens.count()
    contexts = _build_contexts(
        series if vocabulary else series.limit(0), lookback, horizon, hold_out
    )
    if _TOKEN_BYTES * vocabulary + _WEIGHT_BYTES * weights.count() <= max_model_bytes:
        return _destandardize_paths(
            _forecast_in_workers(contexts, TokenModel.of(tokens, weights), horizon)
        )
    return _destandardize_paths(
        _forecast_with_joins(
            materialize(contexts), tokens, weights, vocabulary, horizon
        )
    )


def _build_contexts(
    series: DataFrame, lookback: int, horizon: int, hold_out: bool
) -> DataFrame:
    """Return each symbol's standardized `context`, `mean`, `deviation` and forecast `times`."""
    required_bars = lookback + horizon * hold_out
    bars = (forecasting.first_bars if hold_out else forecasting.latest_bars)(
        series, required_bars
    )
    symbol_window = Window.partitionBy("symbol")
    position = F.col("position")
    bars = bars.withColumn(
        "position", F.row_number().over(symbol_window.orderBy("timestamp"))
    )
    in_context = position.between(lookback - MAX_CONTEXT + 1, lookback)
    bars = bars.withColumns(
        {name: F.when(in_context, F.col(name)) for name in OHLCV_COLUMNS}
    )
    bars = bars.withColumn(
        "point", F.array(*(z_score(name, symbol_window) for name in OHLCV_COLUMNS))
    )

    def collect_ordered(name: str, condition: Column) -> Column:
        return F.sort_array(
            F.collect_list(F.when(condition, F.struct(position, name)))
        )[name]

    last_minute = clock.timestamp_to_epoch_minute(F.max("timestamp"))
    steps = F.sequence(F.lit(1), F.lit(horizon))
    future_times = F.transform(
        steps, lambda step: clock.epoch_minute_to_timestamp(last_minute + step)
    )
    contexts = bars.groupBy("symbol").agg(
        F.flatten(collect_ordered("point", in_context)).alias("context"),
        F.array(*map(F.avg, OHLCV_COLUMNS)).alias("mean"),
        F.array(*map(F.stddev_pop, OHLCV_COLUMNS)).alias("deviation"),
        (
            collect_ordered("timestamp", position > lookback)
            if hold_out
            else future_times
        ).alias("times"),
        F.count("*").alias("bars"),
    )
    return contexts.filter(F.col("bars") == required_bars).drop("bars")


def _forecast_in_workers(
    contexts: DataFrame, model: TokenModel, horizon: int
) -> DataFrame:
    """Broadcast the model and replace each `context` with a `path` of standardized forecast bars."""
    broadcast_model = contexts.sparkSession.sparkContext.broadcast(model)

    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            starts = range(0, len(batch), _SYMBOLS_AT_ONCE)
            blocks = (batch.slice(start, _SYMBOLS_AT_ONCE) for start in starts)
            yield pa.concat_arrays(
                [
                    _generate_paths(broadcast_model.value, block, horizon)
                    for block in blocks
                ]
            )

    path = F.arrow_udf(predict_batches, "array<double>")("context")
    return contexts.withColumn("path", path).drop("context")


def _generate_paths(
    model: TokenModel, contexts: pa.ListArray, horizon: int
) -> pa.ListArray:
    token_indices = model.encode(_contexts_to_matrix(contexts)).reshape(
        len(contexts), -1
    )
    bars = model.bars[model.weights.continued(token_indices, horizon)]
    return pa.ListArray.from_arrays(range(0, bars.size + 1, bars[0].size), bars.ravel())


def _contexts_to_matrix(contexts: pa.ListArray) -> np.ndarray:
    return contexts.flatten().to_numpy().reshape(-1, len(OHLCV_COLUMNS))


def _forecast_with_joins(
    contexts: DataFrame,
    tokens: DataFrame,
    weights: DataFrame,
    vocabulary: int,
    horizon: int,
) -> DataFrame:
    """Compute the same result as `_forecast_in_workers` without collecting the model."""
    tokens = materialize(Series.by_number(tokens, [], "token").numbered("place").rows)
    token_indices = tokens.select("token", "place")
    earlier_indices = token_indices.toDF("earlier_token", "earlier")
    weights = weights.join(token_indices, "token").join(
        earlier_indices, "earlier_token"
    )
    weights = materialize(weights.select("earlier", "lag", "place", "weight"))
    predictions = _predict_tokens(
        _encode_contexts(contexts, tokens, vocabulary), weights, vocabulary, horizon
    )
    steps = F.sort_array(
        F.collect_list(F.struct("step", F.array(*OHLCV_COLUMNS).alias("bar")))
    )
    paths = (
        predictions.join(tokens, "place").groupBy("symbol").agg(F.flatten(steps["bar"]))
    )
    return contexts.drop("context").join(paths.toDF("symbol", "path"), "symbol")


def _encode_contexts(
    contexts: DataFrame, tokens: DataFrame, vocabulary: int
) -> DataFrame:
    """Return the nearest token's index (`place`) for each `symbol` and context `step`.

    Context steps end at 0. Each cogroup pairs one block of symbols with one shard of tokens.
    """

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        shard, points = shard.sort_by("place"), _contexts_to_matrix(
            block["context"].combine_chunks()
        )
        indices, distances = nearest(
            points, np.column_stack([shard[name] for name in OHLCV_COLUMNS])
        )
        context_length = len(points) // max(len(block), 1)
        columns = {
            "symbol": block["symbol"].take(
                np.arange(len(block)).repeat(context_length)
            ),
            "step": np.tile(np.arange(1 - context_length, 1), len(block)),
            "place": shard["place"].take(indices),
            "away": distances,
        }
        return pa.table(columns)

    def explode_range(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1)))

    num_blocks = math.ceil(contexts.count() / _SYMBOLS_AT_ONCE) or 1
    num_shards = math.ceil(vocabulary / _SHARD_TOKENS)
    context_blocks = contexts.select(
        "symbol", "context", explode_range(num_shards).alias("shard")
    )
    context_blocks = context_blocks.withColumn(
        "block", F.pmod(F.xxhash64("symbol"), F.lit(num_blocks))
    )
    token_shards = tokens.select(
        "place", *OHLCV_COLUMNS, explode_range(num_blocks).alias("block")
    )
    token_shards = token_shards.withColumn("shard", F.col("place") % num_shards)
    cogrouped = context_blocks.groupBy("block", "shard").cogroup(
        token_shards.groupBy("block", "shard")
    )
    candidates = cogrouped.applyInArrow(
        search_shard, "symbol string, step long, place long, away double"
    )
    nearest_index = F.min(F.struct("away", "place"))["place"].alias("place")
    return materialize(candidates.groupBy("symbol", "step").agg(nearest_index))


def _predict_tokens(
    contexts: DataFrame, weights: DataFrame, vocabulary: int, horizon: int
) -> DataFrame:
    """Return the most likely token's index (`place`) for each symbol and step, starting at 1.

    A token only contributes to later steps, so a step's scores are final once the loop reaches it.
    """
    # Seed every step with a zero score so that it has a row even if no weight applies.
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon)))
    scores = contexts.filter(F.col("step") == 0).select(
        "symbol", steps, "place", F.lit(0)
    )
    scores = scores.toDF("symbol", "step", "place", "weight")
    new_tokens = contexts
    for step in range(1, horizon + 1):
        contributions = new_tokens.withColumnRenamed("place", "earlier").join(
            weights, "earlier"
        )
        contributions = contributions.withColumn(
            "step", F.col("step") + F.col("lag")
        ).select(*scores.columns)
        scores = scores.union(
            contributions.filter(F.col("step").between(step, horizon))
        )
        totals = scores.groupBy("symbol", "step", "place").agg(
            F.sum("weight").alias("weight")
        )
        scores = materialize(totals)
        weights = weights.filter(F.col("lag") <= horizon - step)
        new_tokens = _winners(scores.filter(F.col("step") == step), vocabulary)
    return _winners(scores, vocabulary)


def _winners(scores: DataFrame, vocabulary: int) -> DataFrame:
    """Return the highest-scoring token index (`place`) for each symbol and step.

    Tokens without a row score 0, and ties resolve to the lowest index.
    """
    rank = F.row_number().over(Window.partitionBy("symbol", "step").orderBy("place"))
    first_unscored = F.count_if("unbroken") + 1
    best_unscored = F.struct(
        F.lit(0).cast("long").alias("loss"), first_unscored.alias("place")
    )
    best_scored = F.min(F.struct((-F.col("weight")).alias("loss"), "place"))
    best = F.least(best_scored, F.when(first_unscored <= vocabulary, best_unscored))[
        "place"
    ].alias("place")
    return (
        scores.withColumn("unbroken", rank == F.col("place"))
        .groupBy("symbol", "step")
        .agg(best)
    )


def _destandardize_paths(paths: DataFrame) -> DataFrame:
    def destandardize(feature_idx: int) -> Column:
        value = F.col("path")[F.col("pos") * len(OHLCV_COLUMNS) + feature_idx]
        return F.col("mean")[feature_idx] + F.col("deviation")[feature_idx] * value

    *prices, volume = map(destandardize, range(len(OHLCV_COLUMNS)))
    high, low = F.greatest(*prices), F.least(*prices)
    bar = prices[0], high, low, prices[3], F.greatest(volume, F.lit(0.0))
    return paths.select("*", F.posexplode("times").alias("pos", "timestamp")).select(
        "symbol",
        (F.col("pos") + 1).alias("step"),
        "timestamp",
        *(value.alias(name) for value, name in zip(bar, OHLCV_COLUMNS)),
    )
