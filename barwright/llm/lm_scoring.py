"""Score documents by cross-entropy difference (Moore and Lewis, 2010).

Two n-gram models are trained with the same tokenizer, order and smoothing: one on a target
corpus and one on all documents. A document is similar to the target if its cross-entropy is
lower under the target model than under the background model.

The models grow with the corpus, so they remain distributed tables. As in Brants et al. (2007),
lookups are batched by block of documents: each block requests each of its distinct n-grams once.
"""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwright.llm.arrays import (
    Ragged,
    slice_batches_by_bytes,
    factorize,
    split_row_ranges,
)
from barwright.llm.plumbing import stored, select_texts
from barwright.llm.tokenizer import SharedTokenizer
from barwright.llm.word_cache import BLOCK_BYTES
from barwright.session import materialize

_MODELS = ("target", "background")
_BLOCK_TOKENS = 6_000_000
_TOKENS_AT_ONCE = 1_000_000
_LOSSES = "doc_id long, n_tokens long, target_entropy double, background_entropy double"


def cross_entropy_difference(
    docs: DataFrame,
    target: DataFrame,
    tokenizer_path: str,
    order: int = 2,
    discount: float = 0.75,
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, both entropies and their difference, `score`, per document.

    `target_entropy` and `background_entropy` are in bits per token. A lower `score` means more
    similar to `target`, which only needs a `text` column. Both models use the tokenizer's
    vocabulary, so there are no out-of-vocabulary tokens. Each order is smoothed with absolute
    discounting (`discount`) and interpolated with the next lower order, down to a uniform
    distribution. An empty target yields the uniform model.

    A null or empty text has no tokens and null entropies. Every row is counted and scored,
    including rows with a null or duplicate id. Texts are never truncated, and empty input returns
    no rows. A text that also appears in `target` is part of that model's training data, so it
    scores slightly lower than a similar text that does not.
    """
    tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_path)
    ngrams = _Grams(order, tokenizer.size, tokenizer.dtype)
    if not 0 < discount < 1 or not 0 < order * ngrams.token_bits < 64:
        raise ValueError(
            f"discount must be in (0, 1), and order from 1 to {63 // ngrams.token_bits}"
        )

    encoded = stored(
        _tokenize_into_blocks(select_texts(docs), tokenizer), "scored-tokens"
    )
    block_counts = stored(ngrams.counts_by_block(encoded), "requests")
    target_texts = select_texts(target.select(F.lit(None).alias("doc_id"), "text"))
    target_counts = ngrams.counts_by_block(
        materialize(_tokenize_into_blocks(target_texts, tokenizer))
    )

    counts = target_counts.select(
        "gram", F.col("count").alias("target"), F.lit(0).alias("background")
    )
    counts = counts.union(block_counts.select("gram", F.lit(0), "count"))
    counts = materialize(
        counts.groupBy("gram").agg(*(F.sum(m).alias(m) for m in _MODELS))
    )
    loss_cols = [
        (-F.log2(f"p_{model}")).cast("float").alias(model) for model in _MODELS
    ]
    ngram_losses = materialize(
        _compute_ngram_probabilities(counts, ngrams, discount).select(
            "gram", *loss_cols
        )
    )
    block_losses = block_counts.join(ngram_losses, "gram").select(
        "block", "gram", *_MODELS
    )

    cogrouped = encoded.groupBy("block").cogroup(block_losses.groupBy("block"))
    scored = cogrouped.applyInArrow(
        lambda block_docs, losses: ngrams.entropies(block_docs, losses), _LOSSES
    )
    return scored.withColumn(
        "score", F.col("target_entropy") - F.col("background_entropy")
    )


def _tokenize_into_blocks(texts: DataFrame, tokenizer: SharedTokenizer) -> DataFrame:
    """Tokenize documents into `ids` and assign each to a `block` of a few million tokens."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block = TaskContext.get().partitionId() << 32
        running_size = 0
        for batch in slice_batches_by_bytes(batches, "text", BLOCK_BYTES):
            ids = tokenizer.encode(batch["text"])
            # Add a fixed per-document overhead to bound the rows per block, even for empty texts.
            cumulative_sizes = running_size + np.cumsum(ids.lengths + 16)
            columns = [
                first_block + cumulative_sizes // _BLOCK_TOKENS,
                batch["doc_id"],
                ids.binary(),
            ]
            yield pa.record_batch(columns, ["block", "doc_id", "ids"])
            running_size = cumulative_sizes[-1]

    return texts.mapInArrow(encode_batches, "block long, doc_id long, ids binary")


def _compute_ngram_probabilities(
    counts: DataFrame, ngrams: "_Grams", discount: float
) -> DataFrame:
    """Return each `gram` with its smoothed probability under both models.

    There are no hot keys: each context, and each lower-order suffix used as a join key, has at
    most one row per vocabulary token.
    """
    lower_order = None
    for n in range(1, ngrams.order + 1):
        suffix = ngrams.last(F.col("gram"), n).alias("gram")
        order_counts = counts.groupBy(suffix).agg(
            *(F.sum(model).alias(model) for model in _MODELS)
        )
        order_counts = order_counts.withColumn(
            "shorter", ngrams.last(F.col("gram"), n - 1)
        )
        if lower_order is None:
            order_counts = order_counts.withColumns(
                {f"p_{m}": F.lit(1 / ngrams.vocabulary) for m in _MODELS}
            )
        else:
            order_counts = order_counts.join(
                lower_order.withColumnRenamed("gram", "shorter"), "shorter"
            )
        context_window = Window.partitionBy(F.shiftright("gram", ngrams.token_bits))

        def interpolate(model: str, window=context_window) -> Column:
            count = F.col(model)
            backoff_prob = F.col(f"p_{model}")
            total = F.sum(count).over(window)
            num_continuations = F.count_if(count > 0).over(window)
            mass = (
                F.greatest(count - discount, F.lit(0))
                + discount * num_continuations * backoff_prob
            )
            return F.coalesce(F.try_divide(mass, total), backoff_prob).alias(
                f"p_{model}"
            )

        lower_order = order_counts.select("gram", *map(interpolate, _MODELS))
    return lower_order


class _Grams:
    """Encodes n-grams as bit-packed integers, with the last token in the lowest bits.

    The start of each text is padded with an id just outside the vocabulary.
    """

    def __init__(self, order: int, vocabulary: int, dtype):
        self.order = order
        self.vocabulary = vocabulary
        self.dtype = dtype
        self.token_bits = vocabulary.bit_length()

    def last(self, ngram: Column, tokens: int) -> Column:
        return ngram.bitwiseAND((1 << tokens * self.token_bits) - 1)

    def of(self, ids: Ragged) -> np.ndarray:
        """Return the packed n-gram ending at each token."""
        keys = ids.values.astype(np.int64)
        lagged_ids = keys.copy()
        for lag in range(1, self.order):
            lagged_ids = np.roll(lagged_ids, 1)
            lagged_ids[ids.offsets[:-1][ids.lengths > 0]] = self.vocabulary
            keys |= lagged_ids << lag * self.token_bits
        return keys

    def counts_by_block(self, encoded: DataFrame) -> DataFrame:
        """Count n-grams per block, returning `block`, `gram` and `count`.

        A block that spans multiple tasks may have more than one row for the same n-gram.
        """

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block, partials in groupby(
                self._partial_counts(batches), lambda partial: partial[0]
            ):
                _, keys, counts = zip(*partials, strict=True)
                unique_keys, codes = factorize(np.concatenate(keys))
                totals = np.bincount(codes, np.concatenate(counts)).astype(np.int64)
                columns = [np.full(len(unique_keys), block), unique_keys, totals]
                yield pa.record_batch(columns, ["block", "gram", "count"])

        return encoded.select("block", "ids").mapInArrow(
            count_ngrams, "block long, gram long, count long"
        )

    def _partial_counts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in slice_batches_by_bytes(
            batches, "ids", _TOKENS_AT_ONCE * self.dtype.itemsize
        ):
            ids = Ragged.of_binary(batch["ids"], self.dtype)
            blocks = batch["block"].to_numpy()
            for block in dict.fromkeys(blocks.tolist()):
                keys = self.of(ids.take(np.flatnonzero(blocks == block)))
                yield block, *np.unique(keys, return_counts=True)

    def entropies(self, docs: pa.Table, ngram_losses: pa.Table) -> pa.Table:
        """Compute the mean loss of each document in a block from the block's n-gram losses."""
        ids = Ragged.of_binary(docs["ids"].combine_chunks(), self.dtype)
        ngram_keys = ngram_losses["gram"].combine_chunks()
        losses = [ngram_losses[m].to_numpy() for m in _MODELS]
        totals = np.zeros((len(_MODELS), len(ids)))
        for start, end in split_row_ranges(ids.offsets, _TOKENS_AT_ONCE):
            chunk = ids.take(np.arange(start, end))
            indices = pc.index_in(
                pa.array(self.of(chunk)), value_set=ngram_keys
            ).to_numpy()
            totals[:, start:end] = [
                Ragged(loss[indices], chunk.offsets).sums() for loss in losses
            ]
        means = {
            f"{model}_entropy": pa.array(
                total / np.maximum(ids.lengths, 1), mask=ids.lengths == 0
            )
            for model, total in zip(_MODELS, totals, strict=True)
        }
        return pa.table({"doc_id": docs["doc_id"], "n_tokens": ids.lengths, **means})
