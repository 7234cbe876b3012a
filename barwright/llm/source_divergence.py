"""Measure how each source's term distribution diverges from the others in its language.

A group is a (language, source) pair. The divergence of two groups is the triangular discrimination
of their smoothed term shares, a sum over terms. The work is partitioned as a cube, where each cell
covers two group blocks and one term block. Slices of counts are replicated to the cells that need
them, and the cells' partial sums are aggregated along the term axis. Large sources and frequent
terms therefore do not skew cell sizes. All arithmetic uses integers, so results are exact.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwright.llm.arrays import (
    Ragged,
    slice_batches_by_bytes,
    factorize,
    lengths_to_offsets,
)
from barwright.llm.plumbing import store_and_release_shuffles, get_shuffle_partitions

SHARE_UNIT = 10**9
BLOCK_BYTES = 8 * 1024**2

_GROUP_KEYS = ["lang", "source"]
_CELL_KEYS = ["lang", "low_block", "high_block", "term_block"]
_COUNTS_SCHEMA = "lang string, source string, term string, count long, documents long"
_PARTIAL_SCHEMA = "lang string, source string, item string, value long"

# DuckDB SQL equivalent of `audit_sources` with its default arguments.
SOURCE_DIVERGENCES_SQL = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS text
    FROM documents),
uses AS (
    SELECT doc, lang, source,
           unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM docs),
kept AS (
    SELECT lang, term, count(*)::HUGEINT + 2 AS smoothed FROM uses
    GROUP BY lang, term HAVING count(DISTINCT doc) >= 10),
overall AS (
    SELECT lang, term, 1 + 1000000000 * smoothed // sum(smoothed) OVER (PARTITION BY lang) AS q
    FROM kept),
sources AS (SELECT DISTINCT lang, source FROM docs),
shares AS (
    SELECT lang, source, term, q, coalesce(n, 0)::HUGEINT + 2 AS smoothed,
           1 + 1000000000 * smoothed // sum(smoothed) OVER (PARTITION BY lang, source) AS p
    FROM sources JOIN overall USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM uses GROUP BY ALL)
        USING (lang, source, term)),
sums AS (
    SELECT a.lang, a.source, b.source AS item,
           sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
    FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL),
items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM sources JOIN (SELECT lang, source AS item FROM sources) USING (lang)
    LEFT JOIN sums USING (lang, source, item) WHERE item <> source
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q)
    FROM shares WHERE smoothed > 2 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER
           AS rank
FROM items QUALIFY part = 'pair' OR rank <= 10
"""


def audit_sources(
    docs: DataFrame,
    min_documents: int = 10,
    smoothing: int = 2,
    top_terms: int = 10,
    block_groups: int = 128,
    block_terms: int = 8_192,
) -> DataFrame:
    """Rank pairwise source divergences and each source's most distinctive terms.

    Reads `text`, `lang` and `source`; returns `lang`, `source`, `part`, `item`, `value` and `rank`.

    Terms are runs of lowercased ASCII letters and non-ASCII characters. A language's vocabulary is
    the terms that occur in at least `min_documents` of its rows. A term's share of a group or
    language is measured in parts per billion after adding `smoothing` to every vocabulary term's
    count, and is at least 1. The divergence of shares p and q is (p - q) ** 2 // (p + q).

    Rows with part `pair` sum this over the vocabulary, for each other source in the language. Rows
    with part `term` list the `top_terms` terms used by a group whose share most exceeds the
    language's. Ranks are by descending value, with ties broken by the item's byte order.

    A null text, language or source is treated as an empty string, and duplicate rows all count.
    Groups without terms still get `pair` rows, with value 0 if the vocabulary is empty. Texts are
    never truncated, and empty input returns no rows. The block sizes do not affect the result.
    """
    if min(min_documents, smoothing, block_groups, block_terms) < 1:
        raise ValueError(
            "min_documents, smoothing and the block sizes must be positive"
        )
    counts = store_and_release_shuffles(_term_counts(docs), "term-counts")
    vocab = store_and_release_shuffles(
        _filter_frequent_terms(counts, min_documents), "kept-terms"
    )
    vocab_counts = store_and_release_shuffles(
        counts.drop("documents").join(vocab, ["lang", "term"]), "used-terms"
    )
    group_stats = _compute_group_stats(
        counts, vocab_counts, vocab, smoothing, block_groups, block_terms
    )
    slices = _build_term_slices(vocab_counts, group_stats, smoothing)

    ranked_terms = _rank_items(_score_distinctive_terms(slices), "term").filter(
        F.col("rank") <= top_terms
    )
    return _rank_items(_pair_divergences(slices), "pair").union(ranked_terms)


def _term_counts(docs: DataFrame) -> DataFrame:
    """Compute `count` and `documents` per group and term, plus a null-term sentinel per group."""
    input_cols = [*_GROUP_KEYS, "text"]
    input_df = docs.select(
        *(F.coalesce(F.col(n).cast("string"), F.lit("")).alias(n) for n in input_cols)
    )
    aggs = (F.sum(name).alias(name) for name in ("count", "documents"))
    return (
        input_df.mapInArrow(_count_terms_in_batches, _COUNTS_SCHEMA)
        .groupBy(*_GROUP_KEYS, "term")
        .agg(*aggs)
    )


def _count_terms_in_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in slice_batches_by_bytes(batches, "text", BLOCK_BYTES):
        lang_ids, source_ids = (
            block[n].dictionary_encode().indices.to_numpy() for n in _GROUP_KEYS
        )
        _, group_ids = factorize(lang_ids.astype(np.int64) * len(block) + source_ids)
        _, first_rows = np.unique(group_ids, return_index=True)

        row_idx, terms = _extract_terms(Ragged.of_binary(block["text"]))
        vocab = pa.concat_arrays([terms.dictionary, pa.nulls(1, pa.binary())]).cast(
            pa.string()
        )
        vocab_size = len(vocab)
        occurrences = np.append(
            row_idx * vocab_size + terms.indices.to_numpy(),
            first_rows * vocab_size + vocab_size - 1,
        )
        doc_term_keys, term_freqs = np.unique(occurrences, return_counts=True)
        row_idx, term_ids = np.divmod(doc_term_keys, vocab_size)
        group_term_keys, key_idx = factorize(
            group_ids[row_idx].astype(np.int64) * vocab_size + term_ids
        )
        yield pa.record_batch(
            {
                **{
                    name: block[name].take(first_rows[group_term_keys // vocab_size])
                    for name in _GROUP_KEYS
                },
                "term": vocab.take(group_term_keys % vocab_size),
                "count": np.bincount(key_idx, term_freqs).astype(np.int64),
                "documents": np.bincount(key_idx),
            }
        )


def _extract_terms(texts: Ragged) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Tokenize UTF-8 `texts`, returning each term's row index and the dictionary-encoded terms."""
    texts = texts.each_ending_in(0)
    lowered = np.frombuffer(texts.values.tobytes().lower(), np.uint8)
    is_term_byte = (lowered >= 0x80) | (lowered >= ord("a")) & (lowered <= ord("z"))
    starts, ends = np.flatnonzero(np.diff(is_term_byte, prepend=False)).reshape(-1, 2).T
    terms = Ragged(lowered[is_term_byte], lengths_to_offsets(ends - starts)).binary()
    terms_per_row = np.diff(np.searchsorted(starts, texts.offsets))
    return np.repeat(np.arange(len(texts)), terms_per_row), terms.dictionary_encode()


def _filter_frequent_terms(counts: DataFrame, min_documents: int) -> DataFrame:
    aggs = F.sum("count").alias("lang_count"), F.sum("documents").alias("documents")
    terms = counts.filter(F.col("term").isNotNull()).groupBy("lang", "term").agg(*aggs)
    return terms.filter(F.col("documents") >= min_documents).drop("documents")


def _compute_group_stats(
    counts: DataFrame,
    vocab_counts: DataFrame,
    vocab: DataFrame,
    smoothing: int,
    block_groups: int,
    block_terms: int,
) -> DataFrame:
    """Return each group's smoothed `mass` and its language's mass, `vocabulary` and block counts."""
    all_groups = counts.filter(F.col("term").isNull()).select(
        *_GROUP_KEYS, F.lit(0).alias("count")
    )
    totals = (
        all_groups.union(vocab_counts.select(*all_groups.columns))
        .groupBy(*_GROUP_KEYS)
        .sum("count")
    )
    vocab_aggs = F.count("*").alias("vocabulary"), F.sum("lang_count").alias(
        "lang_total"
    )
    lang_stats = (
        all_groups.groupBy("lang")
        .count()
        .join(vocab.groupBy("lang").agg(*vocab_aggs), "lang", "left")
    )
    smoothing_mass = F.col("vocabulary") * smoothing
    groups = totals.toDF(*_GROUP_KEYS, "total").join(lang_stats.fillna(0), "lang")
    group_stats = groups.select(
        *_GROUP_KEYS,
        "vocabulary",
        (F.col("total") + smoothing_mass).alias("mass"),
        (F.col("lang_total") + smoothing_mass).alias("lang_mass"),
        F.ceil(F.col("count") / block_groups).alias("group_blocks"),
        F.greatest(F.ceil(F.col("vocabulary") / block_terms), F.lit(1)).alias(
            "term_blocks"
        ),
    )
    return store_and_release_shuffles(group_stats, "groups")


def _build_term_slices(
    vocab_counts: DataFrame, group_stats: DataFrame, smoothing: int
) -> DataFrame:
    """Return the observed `terms` and the default (`unused`) share per group and term block."""

    def smoothed_share(count: Column, mass_col: str) -> Column:
        scaled = (count + smoothing).cast("decimal(20,0)") * SHARE_UNIT
        return 1 + _int_div(scaled, F.greatest(mass_col, F.lit(1)))

    slice_keys = [*_GROUP_KEYS, "term_block"]
    p = smoothed_share(F.col("count"), "mass")
    q = smoothed_share(F.col("lang_count"), "lang_mass")
    non_empty_slices = (
        vocab_counts.join(group_stats, _GROUP_KEYS)
        .withColumn("term_block", F.pmod(F.xxhash64("term"), "term_blocks"))
        .groupBy(*slice_keys)
        .agg(
            F.collect_list(F.struct("term", p.alias("p"), q.alias("q"))).alias("terms")
        )
    )
    all_slices = group_stats.withColumn("term_block", _explode_range("term_blocks"))
    slices = all_slices.join(non_empty_slices, slice_keys, "left").select(
        *slice_keys,
        "vocabulary",
        "group_blocks",
        F.pmod(F.xxhash64("source"), "group_blocks").alias("block"),
        smoothed_share(F.lit(0), "mass").alias("unused"),
        F.coalesce("terms", F.array()).alias("terms"),
    )
    return store_and_release_shuffles(slices, "slices")


def _score_distinctive_terms(slices: DataFrame) -> DataFrame:
    p, q = F.col("p"), F.col("q")
    overrepresented = slices.select(*_GROUP_KEYS, F.inline("terms")).filter(p > q)
    score = _int_div((p - q) * (p - q), p + q)
    return overrepresented.select(
        *_GROUP_KEYS, F.col("term").alias("item"), score.alias("value")
    )


def _pair_divergences(slices: DataFrame) -> DataFrame:
    """Replicate each slice to the cells in its row and column of the cube, and sum the results."""
    replicated = slices.withColumn("other", _explode_range("group_blocks")).select(
        *(name for name in slices.columns if name != "terms"),
        F.least("block", "other").alias("low_block"),
        F.greatest("block", "other").alias("high_block"),
        F.col("terms.term").alias("terms"),
        F.col("terms.p").alias("shares"),
    )
    cells = replicated.repartition(
        get_shuffle_partitions(slices.sparkSession), *_CELL_KEYS
    ).groupBy(*_CELL_KEYS)
    partial_sums = cells.applyInArrow(_cell_divergences, _PARTIAL_SCHEMA)
    totals = partial_sums.groupBy(*_GROUP_KEYS, "item").agg(
        F.sum("value").alias("value")
    )
    symmetric_pairs = F.stack(F.lit(2), "source", "item", "item", "source").alias(
        "source", "item"
    )
    return totals.select("lang", symmetric_pairs, "value")


def _cell_divergences(cell: tuple, slices: pa.Table) -> pa.Table:
    """Compute a cell's partial divergence for each unordered pair of its groups.

    A cell does not receive terms that none of its groups use. To account for them, term block 0
    adds a baseline with the whole vocabulary unused, and every block adds its own terms' delta.
    """
    lang, low_block, high_block, term_block = (key.as_py() for key in cell)
    slices = slices.sort_by([("block", "ascending"), ("source", "ascending")])
    default_shares = slices["unused"].to_numpy()
    term_lists = slices["terms"].combine_chunks()
    terms = term_lists.flatten().dictionary_encode()
    shares = np.repeat(default_shares[:, None], len(terms.dictionary), axis=1)
    row_idx = np.repeat(np.arange(len(slices)), term_lists.value_lengths().to_numpy())
    shares[row_idx, terms.indices.to_numpy()] = (
        slices["shares"].combine_chunks().flatten().to_numpy()
    )

    block_ids = slices["block"].to_numpy()
    left, right = np.nonzero(
        np.triu(np.outer(block_ids == low_block, block_ids == high_block), 1)
    )
    baseline_weight = (
        slices["vocabulary"][0].as_py() if term_block == 0 else 0
    ) - shares.shape[1]
    values = baseline_weight * _triangular_discrimination(
        default_shares[left], default_shares[right]
    )
    for group in np.unique(left):
        pair_mask = left == group
        values[pair_mask] += _triangular_discrimination(
            shares[group], shares[right[pair_mask]]
        ).sum(axis=1)
    return pa.table(
        {
            "lang": pa.repeat(lang, len(left)),
            "source": slices["source"].take(left),
            "item": slices["source"].take(right),
            "value": values,
        }
    )


def _triangular_discrimination(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _rank_items(items: DataFrame, part: str) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*_GROUP_KEYS).orderBy(F.desc("value"), "item")
    )
    return items.select(
        *_GROUP_KEYS, F.lit(part).alias("part"), "item", "value", rank.alias("rank")
    )


def _explode_range(count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))


def _int_div(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
