"""Language identification by interpolated Kneser-Ney character models, one per language.

Each text is assigned the language whose model gives the lowest cross-entropy per character. The
prediction is rejected if that value exceeds a threshold calibrated on the language's held-out texts.
"""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwright.llm.arrays import Ragged, factorize, lengths_to_offsets
from barwright.llm.plumbing import WorkerLocal, stored, make_batched_text_udf

UNDETERMINED = "und"
_LETTER = r"\p{L}"
_SPACE = ord(" ")
_MIXER = np.uint64(0x9E3779B97F4A7C15)
# The lowest order backs off to a uniform distribution over an alphabet of this size.
_ALPHABET = 2**16
_MAX_LABELS = 10_000
# Each language is fitted in a single task, so cap it at 1 / _LEAST_SHARES of the sample.
_LEAST_SHARES = 4
_CALIBRATION_SHARE = 4
# Minimum rejection threshold in standard deviations, even if the held-out texts barely vary.
_LEAST_LIMIT = 4.0
_BLOCK_BYTES = 2 * 1024**2
_POSITIONS_AT_ONCE = 2**21
_PREDICTION = "lang_pred string, score double, cross_entropy double, rejected boolean"


@dataclass(frozen=True)
class SortedLookupTable:
    """A map from sorted hash keys to numeric values, queried by binary search."""

    keys: np.ndarray
    values: np.ndarray

    def lookup(self, keys: np.ndarray, default: float) -> np.ndarray:
        indices = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[indices] == keys, self.values[indices], default)


@dataclass(frozen=True)
class CharacterModel:
    """Discounted n-gram probabilities and back-off weights for each order, lowest first."""

    grams: tuple[SortedLookupTable, ...]
    contexts: tuple[SortedLookupTable, ...]

    @classmethod
    def fit(cls, letters: "Letters") -> "CharacterModel":
        """Fit with raw counts for the highest order and continuation counts for lower orders."""
        windows, inverse = letters.distinct_windows(letters.positions)
        counts, grams, contexts = np.bincount(inverse), [], []
        for _ in range(letters.order):
            n1, n2 = (np.count_nonzero(counts == n) for n in (1, 2))
            discount = n1 / (n1 + 2 * n2) if n1 and n2 else 0.75
            context_keys, context_ids = np.unique(
                _hash_windows(windows[:, :-1]), return_inverse=True
            )
            totals = np.bincount(context_ids, counts)
            weights = discount * np.bincount(context_ids) / totals
            contexts.append(SortedLookupTable(context_keys, weights.astype(np.float32)))
            keys = _hash_windows(windows)
            probs = (counts - discount) / totals[context_ids]
            sort_idx = np.argsort(keys)
            grams.append(
                SortedLookupTable(keys[sort_idx], probs[sort_idx].astype(np.float32))
            )
            _, first_idx, counts = np.unique(
                _hash_windows(windows[:, 1:]), True, return_counts=True
            )
            windows = windows[first_idx, 1:]
        return cls(tuple(reversed(grams)), tuple(reversed(contexts)))

    def losses(self, windows: np.ndarray) -> np.ndarray:
        """Return the log loss, in bits, of each window's last character given its context."""
        probability = np.full(len(windows), 1 / _ALPHABET)
        for size, (grams, contexts) in enumerate(
            zip(self.grams, self.contexts, strict=True), 1
        ):
            weight = contexts.lookup(_hash_windows(windows[:, -size:-1]), 1.0)
            probability = (
                grams.lookup(_hash_windows(windows[:, -size:]), 0.0)
                + weight * probability
            )
        return -np.log2(probability)


@dataclass(frozen=True)
class Letters:
    """A batch of texts normalized to lower-case words, each followed by one space.

    Each text is left-padded with `order - 1` spaces. `positions` holds the indices in `symbols` to
    predict, and `offsets` delimits each text within `positions`. A text without letters has no
    positions.
    """

    order: int
    symbols: np.ndarray
    positions: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: list[str | None], order: int) -> "Letters":
        padded = [f"{' ' * (order - 1)}{text or ''} " for text in texts]
        starts = lengths_to_offsets(list(map(len, padded)))
        codepoints = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
        char_map, is_letter = np.zeros((2, codepoints.max() + 1), np.uint32)
        for codepoint in np.flatnonzero(np.bincount(codepoints)).tolist():
            category = unicodedata.category(chr(codepoint))[0]
            char_map[codepoint] = (
                ord(chr(codepoint).lower()[0]) if category in "LM" else _SPACE
            )
            is_letter[codepoint] = category == "L"
        symbols = char_map[codepoints]
        in_word = symbols != _SPACE
        score_mask = in_word | np.roll(in_word, 1)
        score_mask &= np.repeat(
            Ragged(is_letter[codepoints], starts).sums(np.int64) > 0, np.diff(starts)
        )
        keep_mask = score_mask.copy()
        keep_mask[(starts[:-1, None] + np.arange(order - 1)).ravel()] = True
        offsets = lengths_to_offsets(Ragged(score_mask, starts).sums(np.int64))
        return cls(
            order, symbols[keep_mask], np.flatnonzero(score_mask[keep_mask]), offsets
        )

    def distinct_windows(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct n-grams ending at `positions` and each position's index into them."""
        start = positions[0] - self.order + 1
        span = self.symbols[start : positions[-1] + 1]
        windows = np.lib.stride_tricks.sliding_window_view(span, self.order)
        rows = positions - positions[0]
        keys, inverse = factorize(_hash_windows(windows)[rows])
        unique_rows = np.empty(len(keys), np.int64)
        unique_rows[inverse] = rows
        return windows[unique_rows], inverse

    def total_losses(self, models: list[CharacterModel]) -> np.ndarray:
        """Return the total loss in bits per text and model, scoring each n-gram once per chunk."""
        totals = np.zeros((len(self.offsets) - 1, len(models)))
        for start in range(0, len(self.positions), _POSITIONS_AT_ONCE):
            windows, inverse = self.distinct_windows(
                self.positions[start:][:_POSITIONS_AT_ONCE]
            )
            offsets = np.clip(self.offsets - start, 0, len(inverse))
            for i, model in enumerate(models):
                totals[:, i] += Ragged(model.losses(windows)[inverse], offsets).sums()
        return totals


@dataclass(frozen=True)
class Calibration:
    """The cross-entropy distribution and rejection threshold for one language.

    For a text of n characters, the variance is `between + within / n`. `limit` is a z-score.
    """

    mean: float
    between: float
    within: float
    limit: float

    @classmethod
    def fit(cls, model: CharacterModel, held_out: Letters, false_reject_rate: float):
        windows, inverse = held_out.distinct_windows(held_out.positions)
        losses = Ragged(model.losses(windows)[inverse], np.unique(held_out.offsets))
        entropies = losses.sums() / losses.lengths
        within_var = losses.values.var()
        mean = losses.values.mean()
        between_var = max(
            0.0, np.average((entropies - mean) ** 2 - within_var / losses.lengths)
        )
        z_scores = cls(mean, between_var, within_var, np.inf).deviations(
            entropies, losses.lengths
        )
        threshold = np.quantile(z_scores, 1 - false_reject_rate, method="higher")
        return cls(mean, between_var, within_var, max(threshold, _LEAST_LIMIT))

    def deviations(self, entropies: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return (entropies - self.mean) / np.sqrt(
            self.between + self.within / lengths + 1e-12
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """Fitted models and their calibrations, sorted alphabetically by language."""

    order: int
    languages: tuple[str, ...]
    models: tuple[CharacterModel, ...]
    calibrations: tuple[Calibration, ...]

    def predict(self, spark: SparkSession, text: Column) -> Column:
        """Return a struct of `lang_pred`, `score`, `cross_entropy` (bits/char) and `rejected`.

        `score` is the predicted language's likelihood, normalized over all languages. Ties go to
        the first language alphabetically. A text that is null or has no letters is labelled `und`
        with score 0 and is rejected. If no languages were fitted, all texts are `und` and those
        with letters are not rejected. Texts are never truncated, and empty input yields no rows.
        """
        identifier = WorkerLocal(spark, lambda: self)
        return make_batched_text_udf(
            lambda t: identifier.get().of(t), _PREDICTION, _BLOCK_BYTES
        )(text)

    def of(self, texts: pa.Array) -> pa.StructArray:
        letters = Letters.of(texts.to_pylist(), self.order)
        lengths = np.diff(letters.offsets)
        best_idx = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        entropy = np.full(len(texts), np.nan)
        rejected = lengths == 0
        if self.models:
            rows = np.flatnonzero(lengths)
            losses = letters.total_losses(self.models)[rows]
            min_loss = losses.min(axis=1)
            best_idx[rows], entropy[rows] = (
                losses.argmin(axis=1),
                min_loss / lengths[rows],
            )
            score[rows] = 1 / np.exp2(min_loss[:, None] - losses).sum(axis=1)
        for i, calibration in enumerate(self.calibrations):
            mask = best_idx == i
            rejected[mask] = (
                calibration.deviations(entropy[mask], lengths[mask]) > calibration.limit
            )
        columns = {
            "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(best_idx),
            "score": score,
            "cross_entropy": pa.array(entropy, from_pandas=True),
            "rejected": rejected,
        }
        return pa.record_batch(columns).to_struct_array()


def fit_identifier(
    labelled_df: DataFrame,
    order: int = 4,
    sample_characters: int = 16_000_000,
    false_reject_rate: float = 0.001,
) -> LanguageIdentifier:
    """Fit an identifier on the rows with a non-null `lang` and at least one letter in `text`.

    The models are fitted on a sample of distinct texts totalling at most `sample_characters`,
    which bounds the data collected and broadcast. Each language gets an equal quota of at most a
    quarter of the sample. Texts are truncated to a quarter of that quota, so every language is
    represented. Duplicate rows have no effect, and empty input yields no models.

    A quarter of each language's texts are held out to calibrate its rejection threshold, targeting
    `false_reject_rate`. A language with fewer than four texts rejects nothing.
    """
    if order < 2:
        raise ValueError("order must be at least 2")

    def fit_language(key: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
        texts = group.sort_by([("draw", "ascending"), ("text", "ascending")])[
            "text"
        ].to_pylist()
        n_held_out = len(texts) // _CALIBRATION_SHARE
        model = CharacterModel.fit(Letters.of(texts[n_held_out:], order))
        calibration = Calibration(0.0, 1.0, 1.0, np.inf)
        if n_held_out:
            calibration = Calibration.fit(
                model, Letters.of(texts[:n_held_out], order), false_reject_rate
            )
        return pa.table(
            {"lang": [key[0]], "fitted": [cloudpickle.dumps((model, calibration))]}
        )

    sample_df = _sample_per_language(labelled_df, sample_characters)
    models_df = sample_df.groupBy("lang").applyInArrow(
        fit_language, "lang string, fitted binary"
    )
    fitted = {row.lang: cloudpickle.loads(row.fitted) for row in models_df.collect()}
    languages = tuple(sorted(fitted))
    models, calibrations = (
        tuple(fitted[lang][i] for lang in languages) for i in (0, 1)
    )
    return LanguageIdentifier(order, languages, models, calibrations)


def _sample_per_language(labelled_df: DataFrame, max_chars: int) -> DataFrame:
    """Sample distinct texts in ascending hash order, up to each language's character quota.

    Texts longer than a quarter of the quota are truncated, starting from their first letter.
    """
    df = labelled_df.select(
        *(F.col(name).cast("string").alias(name) for name in ("lang", "text"))
    )
    df = df.where(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER))
    sample_key = F.pmod(F.xxhash64("text"), F.lit(2**52)) / 2**52
    df = df.withColumns({"length": F.length("text"), "draw": sample_key})
    distinct_df = stored(df.drop("text").distinct(), "labelled-texts")

    n_languages = distinct_df.select("lang").distinct().count()
    if n_languages > _MAX_LABELS:
        raise ValueError(
            f"lang has over {_MAX_LABELS} values, so it cannot name a language"
        )
    quota = max(max_chars // max(_LEAST_SHARES, n_languages), _CALIBRATION_SHARE)
    max_length = quota // _CALIBRATION_SHARE
    totals = distinct_df.groupBy("lang").agg(
        F.sum(F.least("length", F.lit(max_length))), F.min("draw")
    )
    # Downsample to about twice the quota first, so window partitions stay small at any scale.
    cutoffs = [
        (lang, max(2 * quota / total, min_key))
        for lang, total, min_key in totals.collect()
    ]
    cutoff_map = F.create_map(*(F.lit(value) for pair in cutoffs for value in pair))
    downsampled = df.where(
        F.col("draw") <= cutoff_map.cast("map<string, double>")[F.col("lang")]
    )

    truncated = F.substring(
        F.regexp_substr("text", F.lit(f"(?s){_LETTER}.*")), 1, max_length
    )
    excerpt = F.when(F.col("length") > max_length, truncated).otherwise(F.col("text"))
    excerpts = downsampled.select("lang", excerpt.alias("text"), "draw").distinct()
    window = Window.partitionBy("lang").orderBy("draw", "text")
    running_chars = F.sum(F.length("text")).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        excerpts.withColumn("used", running_chars)
        .where(F.col("used") <= quota)
        .drop("used")
    )


def _hash_windows(windows: np.ndarray) -> np.ndarray:
    keys = np.zeros(len(windows), np.uint64)
    for column in windows.T:
        keys += column
        keys *= _MIXER
    return keys
