"""Segment index for matching lines whose edit limit is a percentage of the longer line's length.

A line that allows k edits is indexed under k + 1 segments, half numbered from its start and half
from its end. In any line within k edits, some segment j (numbered from its end of the line) is
unchanged and shifted by at most j characters. Lines in the same length class share a segment
width, so each substring is probed about once per class, regardless of k.

There are more than ten probes per segment and almost all of them miss, so probes are checked
against a Bloom filter of the segments before the shuffle. Length classes are processed in waves,
each with its own filter, and a class too large for one wave is split across several. Only a wave's
shared keys are retained, so disk holds only the probes that passed one filter at any time.

Unrelated lines also share segments, increasingly so as the corpus grows. A count filter on common
letters removes almost all of these false positives before any text is shuffled.
"""

import math
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.functions.json_text import with_pushdown_barrier
from barwright.llm.edit_distance import passes_count_filter, char_counts
from barwright.llm.plumbing import Scratch, get_shuffle_partitions, sieve

# A Bloom filter uses about 3 bytes per key. Larger filters reduce the number of waves.
WAVE_KEYS_SETTING = "spark.barwright.lineFilterKeys"
DEFAULT_WAVE_KEYS = 10_000_000

_CLASS_BITS = 2
_BLOCK_WORDS, _BLOCK_KEYS = 8, 32
# The first 2 ** 3 segments from either end each get their own zone. Later zones double in size.
_ZONE_BITS = 3
_OWN_ZONES = 2**_ZONE_BITS


def edit_limit(length: Column, percent: int) -> Column:
    """Return the maximum edit distance: `percent` percent of `length`, rounded down."""
    return _int_div(length.cast("long") * percent, 100)


def shared_keys(
    lines: DataFrame, percent: int, min_limit: int, letters: str, scratch: Scratch
) -> DataFrame:
    """Return each line's `id`, each `key` it shares with another, and whether it is `indexed` there.

    For any two `lines` within an edit limit of at least `min_limit`, the longer is indexed under
    one of the other's keys. Keys shared by the same set of lines are merged, and `head` is the
    minimum id for the key. A line is dropped from a key if its length and its counts of `letters`
    rule out a match with every other line under that key.
    """
    wave_results = []
    for wave in _plan_waves(lines, percent, min_limit):
        with Scratch(lines.sparkSession) as wave_scratch:
            wave_lines = wave.reached(lines)
            shared = wave_scratch.table(
                _shared(wave.hits(wave_lines, wave_scratch), percent, wave_scratch),
                "shared",
            )
            counts = char_counts(F.col("line"), letters).alias("counts")
            line_counts = sieve(wave_lines, F.col("id"), shared.select("id")).select(
                "id", counts
            )
            shared = wave_scratch.table(
                shared.join(line_counts.distinct(), "id"), "counted"
            )
            wave_results.append(
                scratch.table(_filter_matchable_rows(shared, percent), "partnered")
            )
    return reduce(DataFrame.union, wave_results)


def _shared(hits: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """Keep the `hits` whose key is indexed for one line and also occurs in another."""
    id_bounds = (F.min("id"), F.max("id"))
    max_length = F.max("length")
    # Most keys have only two lines, so their length difference can rule out a match.
    lengths_compatible = (F.count("*") > 2) | (
        max_length - F.min("length") <= edit_limit(max_length, percent)
    )
    keys = hits.groupBy("key").agg(
        id_bounds[0].alias("head"),
        F.xxhash64(*id_bounds, F.sum(F.hash("id"))).alias("merged"),
        ((id_bounds[0] != id_bounds[1]) & F.max("indexed") & lengths_compatible).alias(
            "shared"
        ),
    )
    keys = scratch.table(keys.filter("shared").drop("shared"), "keys")
    shared_hits = sieve(hits, F.col("key"), keys.select("key")).join(keys, "key")
    return shared_hits.select(
        "id", F.col("merged").alias("key"), "indexed", "head", "length"
    ).distinct()


def _filter_matchable_rows(shared: DataFrame, percent: int) -> DataFrame:
    """Keep rows that pass the length and count filters against another line with the same key."""
    left, right = (
        {n: F.col(f"{side}.{n}") for n in shared.columns} for side in ("own", "other")
    )
    length_diff = left["length"] - right["length"]
    limit = edit_limit(F.greatest(left["length"], right["length"]), percent)
    longer_is_indexed = left["indexed"] & (length_diff >= 0) | right["indexed"] & (
        length_diff <= 0
    )
    is_candidate = (
        (left["id"] != right["id"]) & longer_is_indexed & (F.abs(length_diff) <= limit)
    )
    may_match = F.when(
        is_candidate,
        passes_count_filter(left["counts"], right["counts"], length_diff, limit),
    ).otherwise(False)
    same_key = left["key"] == right["key"]
    rows = shared.alias("own").join(
        shared.alias("other"), same_key & may_match, "left_semi"
    )
    return rows.select("id", "key", "indexed", "head")


@dataclass(frozen=True)
class _Wave:
    """One indexing pass over the length classes with edit limits in [`low`, `end`).

    `lines` and `segments` are the line and segment counts. The wave covers the segments whose
    position from either end is in `numbers`, and hash bucket `share` of `shares` of their keys.
    """

    percent: int
    low: int
    end: int
    segments: int = 0
    lines: int = 0
    numbers: range = range(2**30)
    share: int = 0
    shares: int = 1

    def divided(self, max_segments: int) -> list["_Wave"]:
        """Split this wave into waves of at most roughly `max_segments` segments each.

        Each segment number has its own probes, so splitting by number duplicates almost no work.
        Keys are hash-bucketed only if a single number (two segments per line) exceeds the maximum.
        """
        if self.segments <= max_segments:
            return [self]
        step = max(max_segments // (2 * self.lines), 1)
        shares = math.ceil(2 * self.lines / max_segments)
        template = replace(
            self, segments=math.ceil(2 * self.lines * step / shares), shares=shares
        )
        return [
            replace(template, numbers=range(first, first + step), share=share)
            for first in range(0, (self.end + 1) // 2, step)
            for share in range(shares)
        ]

    def reached(self, lines: DataFrame) -> DataFrame:
        """Return the `lines` in this wave's length classes, plus shorter ones that could match."""
        min_length = self.low * (100 - self.percent) // self.percent
        return lines.filter(
            F.col("length").between(min_length, self.end * 100 // self.percent)
        )

    def hits(self, lines: DataFrame, scratch: Scratch) -> DataFrame:
        """Return probes that may match another line's segment, and the segments they may match."""
        # Encode up front; generated code would otherwise re-encode the line for each of its keys.
        lines = lines.select("id", F.encode("line", "UTF-32").alias("wide"))
        lines = lines.withColumn("length", F.shiftright(F.length("wide"), 2))

        is_shared = (F.min("id") != F.max("id")).alias("shared")
        index = self._segments(lines).groupBy("key").agg(is_shared)
        probes = _prefilter_by_keys(
            self._probes(lines), index, self.segments, F.col("indexed")
        )
        probes = scratch.table(probes.distinct(), "probes")
        unindexed_probes = probes.filter(~F.col("indexed")).withColumn(
            "shared", F.lit(False)
        )
        matched_segments = _prefilter_by_keys(
            self._segments(lines),
            unindexed_probes,
            unindexed_probes.count(),
            F.lit(False),
        )
        return probes.union(scratch.table(matched_segments.distinct(), "segments"))

    def _segments(self, lines: DataFrame) -> DataFrame:
        """Generate the index keys for each line's segments."""
        limit, segment = F.col("limit"), F.col("segment")
        rows = lines.withColumn("limit", edit_limit(F.col("length"), self.percent))
        rows = self._in_class(rows, limit).filter(
            (limit >= self.low) & (limit < self.end)
        )
        rows = rows.withColumn("segment", F.explode(F.sequence(F.lit(0), limit)))
        segment_number = F.least(segment, limit - segment)
        from_end = 2 * segment > limit
        rows = rows.filter(segment_number.between(self.numbers[0], self.numbers[-1]))
        cell = F.xxhash64("class", from_end, _segment_zone(segment_number))
        key = _segment_key(cell, from_end, segment_number * F.col("width"))
        return self._in_share(
            rows.select(key, "id", "length", F.lit(True).alias("indexed"))
        )

    def _probes(self, lines: DataFrame) -> DataFrame:
        """Generate probe keys for substrings that could be a segment of a line at least as long."""
        length, limit, width, zone = map(F.col, ("length", "limit", "width", "zone"))
        own_limit = edit_limit(length, self.percent)
        max_limit = _max_edit_limit(length, self.percent)
        rows = lines.withColumn("limit", F.explode(F.sequence(own_limit, max_limit)))
        is_first_in_class = (limit == F.greatest(own_limit, F.lit(self.low))) | (
            limit == F.col("class")
        )
        rows = self._in_class(rows, limit).filter(limit.between(self.low, self.end - 1))
        rows = rows.filter(is_first_in_class).withColumn(
            "from_end", F.explode(F.lit([False, True]))
        )
        middle_segment = F.shiftright(max_limit, 1)
        rows = rows.withColumn(
            "zone", F.explode(F.sequence(F.lit(0), _segment_zone(middle_segment)))
        )

        # Segment j is probed at offsets j * (width - 1) through j * (width + 1).
        first_segment = F.greatest(_first_segment_in_zone(zone), F.lit(self.numbers[0]))
        last_segment = F.least(
            _first_segment_in_zone(zone + 1) - 1,
            middle_segment,
            F.lit(self.numbers[-1]),
        )
        last_own_segment = F.least(
            last_segment, F.shiftright(own_limit - F.col("from_end").cast("int"), 1)
        )
        rows = with_pushdown_barrier(
            rows.filter(first_segment <= last_segment),
            cell=F.xxhash64("class", "from_end", zone),
            nearest=first_segment * (width - 1),
            furthest=F.least(last_segment * (width + 1), length - width),
            first_own=first_segment * width,
            last_own=F.when(limit == own_limit, last_own_segment * width).otherwise(-1),
        ).filter(F.col("nearest") <= F.col("furthest"))
        offset = F.col("offset")
        is_indexed = offset.between(F.col("first_own"), F.col("last_own")) & (
            offset % width == 0
        )
        rows = rows.withColumn("offset", F.explode(F.sequence("nearest", "furthest")))
        key = _segment_key(F.col("cell"), F.col("from_end"), offset)
        return self._in_share(
            rows.select(key, "id", "length", is_indexed.alias("indexed"))
        )

    def _in_share(self, keyed_rows: DataFrame) -> DataFrame:
        # Bucket on bits the Bloom filter does not use, so each bucket fills the filter evenly.
        bucket = F.pmod(F.shiftright("key", 40), F.lit(self.shares))
        return (
            keyed_rows if self.shares == 1 else keyed_rows.filter(bucket == self.share)
        )

    def _in_class(self, rows: DataFrame, limit: Column) -> DataFrame:
        """Add the limit's length `class` and a segment `width` that fits every line in the class."""
        class_min_limit = _length_class(limit)
        width = _int_div(
            class_min_limit.cast("long") * 100,
            (class_min_limit.cast("long") + 1) * self.percent,
        )
        return with_pushdown_barrier(
            rows, **{"limit": limit, "class": class_min_limit, "width": width}
        )


def _plan_waves(lines: DataFrame, percent: int, min_limit: int) -> list[_Wave]:
    """Group consecutive length classes into waves that each fit in one Bloom filter.

    Oversized classes are split across waves. There are at most 62 classes.
    """
    limit = edit_limit(F.col("length"), percent)
    max_keys = _get_max_wave_keys(lines)
    by_class = lines.filter(limit >= min_limit).groupBy(_length_class(limit))
    class_stats = by_class.agg(F.max(limit), F.sum(limit + 1), F.count("*")).collect()
    waves = [_Wave(percent, min_limit, min_limit)]
    for _, max_limit, num_segments, num_lines in sorted(class_stats):
        last_wave = waves[-1]
        if last_wave.segments and last_wave.segments + num_segments > max_keys:
            waves.append(
                _Wave(percent, last_wave.end, max_limit + 1, num_segments, num_lines)
            )
        else:
            merged_counts = (
                last_wave.segments + num_segments,
                last_wave.lines + num_lines,
            )
            waves[-1] = _Wave(percent, last_wave.low, max_limit + 1, *merged_counts)
    return [subwave for wave in waves for subwave in wave.divided(max_keys)]


def _get_max_wave_keys(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(WAVE_KEYS_SETTING, str(DEFAULT_WAVE_KEYS)))


def _prefilter_by_keys(
    rows: DataFrame, keys: DataFrame, count: int, require_shared: Column
) -> DataFrame:
    """Filter `rows` by a Bloom filter of `keys`, without shuffling `rows`.

    `count` is the approximate number of keys, and a few false positives may pass. Where
    `require_shared` is true, the key must also be marked as `shared`. The filter is broadcast as
    blocks of words, and each key sets four bits in one word.
    """
    key = F.col("key")
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    # Use a multiple of the partition count, so that after grouping by key each block is in one task.
    num_blocks = num_partitions * (
        math.ceil(min(count, _get_max_wave_keys(rows)) / _BLOCK_KEYS / num_partitions)
        or 1
    )
    block = F.pmod(F.hash(key), F.lit(num_blocks))
    word_index = key.bitwiseAND(_BLOCK_WORDS - 1).cast("int")
    bit_positions = (
        F.shiftright(key, shift).bitwiseAND(63).cast("int") for shift in (8, 16, 24, 32)
    )
    key_mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (_shift_left(F.lit(1).cast("long"), p) for p in bit_positions),
    )

    def build_word(condition: Column) -> Column:
        return F.bit_or(F.when(condition, key_mask).otherwise(0))

    def might_contain(word: Column) -> Column:
        return F.bitwise_not(word).bitwiseAND(key_mask) == 0

    words = F.array(*(build_word(word_index == i) for i in range(_BLOCK_WORDS))).alias(
        "words"
    )
    bloom_filter = keys.groupBy(block.alias("block")).agg(
        words, build_word(F.col("shared")).alias("shared")
    )
    passes_filter = might_contain(F.get("words", word_index)) & (
        ~require_shared | might_contain(F.col("shared"))
    )
    return rows.join(
        F.broadcast(bloom_filter), (block == F.col("block")) & passes_filter
    ).select(*rows.columns)


def _segment_key(cell: Column, from_end: Column, offset: Column) -> Column:
    width = F.col("width")
    start = F.when(from_end, F.col("length") - width - offset).otherwise(offset)
    return F.xxhash64(cell, F.substring("wide", 4 * start + 1, 4 * width)).alias("key")


def _segment_zone(segment: Column) -> Column:
    doublings = F.log2(segment + 0.5).cast("int") - _ZONE_BITS
    return F.when(segment < _OWN_ZONES, segment).otherwise(_OWN_ZONES + doublings)


def _first_segment_in_zone(zone: Column) -> Column:
    return F.when(zone < _OWN_ZONES, zone).otherwise(
        _shift_left(F.lit(_OWN_ZONES), zone - _OWN_ZONES)
    )


def _max_edit_limit(length: Column, percent: int) -> Column:
    """Return the edit limit of the longest line that could match a line of this `length`."""
    return _int_div(length.cast("long") * percent, 100 - percent)


def _length_class(limit: Column) -> Column:
    """Return the smallest edit limit with the same leading bits as `limit`."""
    dropped_bits = F.greatest(
        F.log2(limit + 0.5).cast("int") + 1 - _CLASS_BITS, F.lit(0)
    )
    return _shift_left(F.call_function("shiftright", limit, dropped_bits), dropped_bits)


def _shift_left(value: Column, num_bits: Column) -> Column:
    return F.call_function("shiftleft", value, num_bits)


def _int_div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor)).cast("int")
