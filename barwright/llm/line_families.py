"""Near-duplicate verification for long lines that share a segment, without materializing pairs.

Near-duplicates share most of their keys, so a self-join on keys would emit each pair many times
and be quadratic for large groups. Instead, each line is assigned to a cluster (`family`) identified
by the minimum id under any of its keys, and each family is split into blocks in corpus order. A
line is joined to the earlier blocks of every family it shares a key with and compared with the
lines in those blocks.

When counting links (matches to earlier lines), each line in a large family first records its
distance from the pivot, the family's first line, in `bearing`. Pivot distances can often guarantee
a match with a line, or with a whole block, without a direct comparison. When checking only whether
a link exists, the search starts with the earliest blocks and stops at the first match.
"""

from enum import Enum, auto
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.functions import folds
from barwright.functions.clock import floor_div
from barwright.llm import long_lines
from barwright.llm.edit_distance import (
    bounded_edit_distance,
    common_affix_lengths,
    select_frequent_chars,
    passes_count_filter,
    let,
    char_counts,
)
from barwright.llm.long_lines import edit_limit
from barwright.llm.plumbing import Scratch, get_shuffle_partitions, sieve
from barwright.operators.series import Series

_BLOCK = ["family", "block"]
_FIRST_BLOCK_LINES, _BLOCK_LINES = 16, 128
# The range of blocks searched grows by this factor each round.
_GROWTH = 32
# Family lines per salt bucket (`lane`) for the first block. Later blocks get fewer buckets.
_LANE_LINES = 48
_LINE = ("place", "length", "line", "keys", "segments", "counts", "bearing")
# Line prefixes sampled to choose the count filter's characters. The choice does not affect results.
_SAMPLE_LINES, _SAMPLE_LENGTH = 2_000, 200
_BEARING = "struct<family: long, prefix: int, suffix: int, edits: int, shortest: int, longest: int>"


class SearchMode(Enum):
    """Whether to find `ANY` link for each line, `COUNT` its links, or `LIST` them all."""

    ANY = auto()
    COUNT = auto()
    LIST = auto()


def links(
    lines: DataFrame, percent: int, min_limit: int, mode: SearchMode, scratch: Scratch
) -> DataFrame:
    """Find near-duplicate links between long lines.

    Each row holds a `line`, an `earlier` match, that match's first position (`like`) and their
    distance in `edits`. Lines match if their edit distance is within `percent` of the longer
    line's length, provided that limit is at least `min_limit` edits.

    `links` is the number of links a row represents. In `COUNT` mode, it sums to the line's total,
    the earliest match is always included, and count-only rows have null match columns.
    """
    members = _assign_families(lines, percent, min_limit, scratch)
    if mode is SearchMode.COUNT:
        members = _with_pivot_distances(members, percent, min_limit, scratch)
    else:
        members = members.withColumn("bearing", F.lit(None).cast(_BEARING))
    blocks = scratch.table(_build_family_blocks(members), "blocks")
    pending = scratch.table(
        _find_candidate_families(members, percent, scratch), "neighbours"
    )
    n_blocks = (blocks.agg(F.max("block")).first()[0] or 0) + 1
    matches = F.inline(
        _match_earlier_lines(F.col("later"), F.col("lines"), percent, min_limit, mode)
    )
    is_guaranteed = (F.col("block") > 0) & _is_guaranteed_match(
        F.col("bearing"), F.col("spread"), percent, min_limit
    )
    start = 0
    end = 1 if mode is SearchMode.ANY else n_blocks
    link_dfs = []
    while start < n_blocks:
        round_blocks = blocks.filter(F.col("block").between(start, end - 1))
        probes = pending.join(round_blocks.drop("lines"), "family").filter(
            F.col("first") < F.col("place")
        )
        joined = _meetings(
            probes.filter(~is_guaranteed), members, round_blocks, scratch
        )
        link_dfs.append(
            scratch.table(joined.select("later.place", "later.line", matches), "links")
        )
        if mode is SearchMode.COUNT:
            link_dfs.append(_counted(probes.filter(is_guaranteed), members))
        pending = pending.join(link_dfs[-1].select("place"), "place", "left_anti")
        start, end = end, end * _GROWTH
    return reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), link_dfs
    ).drop("place")


def _assign_families(
    lines: DataFrame, percent: int, min_limit: int, scratch: Scratch
) -> DataFrame:
    """Return distinct lines with their shared `keys`, the indexed subset `segments` and `family`."""
    eligible = lines.filter(F.col("length") >= min_limit * 100 // percent)
    prefixes = eligible.select(F.substring("line", 1, _SAMPLE_LENGTH)).take(
        _SAMPLE_LINES
    )
    frequent_chars = select_frequent_chars(prefix for (prefix,) in prefixes)
    with Scratch(lines.sparkSession) as index_scratch:
        keyed = long_lines.shared_keys(
            lines, percent, min_limit, frequent_chars, index_scratch
        ).groupBy("id")
        segments = F.collect_set(F.when(F.col("indexed"), F.col("key"))).alias(
            "segments"
        )
        keyed = keyed.agg(
            F.min("head").alias("family"), F.collect_set("key").alias("keys"), segments
        )
        keyed = index_scratch.table(keyed, "keyed")
        grouped_lines = sieve(lines, F.col("id"), keyed.select("id")).groupBy(
            "id", "length", "line"
        )
        members = grouped_lines.agg(F.min("place").alias("place")).join(keyed, "id")
        members = members.withColumn(
            "counts", char_counts(F.col("line"), frequent_chars)
        )
        return scratch.table(members, "members")


def _with_pivot_distances(
    members: DataFrame, percent: int, min_limit: int, scratch: Scratch
) -> DataFrame:
    """Add the pivot distance (`bearing`) to lines that match the first line of a large family."""
    first_line = F.min(F.struct("place", "line"))["line"].alias("centre")
    pivots = members.groupBy("family").agg(first_line, F.count("*").alias("size"))
    pivots = scratch.table(pivots.filter(F.col("size") > _FIRST_BLOCK_LINES), "centres")
    line, pivot, length = map(F.col, ("line", "centre", "length"))
    longer = F.when(length >= F.length(pivot), line).otherwise(pivot)
    shorter = F.when(length >= F.length(pivot), pivot).otherwise(line)
    limit = edit_limit(F.length(longer), percent)

    def build_pivot_distance(edits: Column) -> Column:
        def to_struct(affixes: Column) -> Column:
            return F.struct(
                "family", affixes["prefix"], affixes["suffix"], edits, length, length
            )

        return F.when(
            edits <= limit,
            let(common_affix_lengths(longer, shorter), to_struct).cast(_BEARING),
        )

    length_ok = (F.abs(length - F.length(pivot)) <= limit) & (limit >= min_limit)
    pivot_distance = F.when(
        length_ok,
        let(bounded_edit_distance(longer, shorter, limit), build_pivot_distance),
    )
    df = members.join(pivots, "family", "left")
    df = df.repartition(get_shuffle_partitions(members.sparkSession), "id")
    return scratch.table(
        df.select(*members.columns, pivot_distance.alias("bearing")), "members"
    )


def _is_guaranteed_match(a: Column, b: Column, percent: int, min_limit: int) -> Column:
    """Check whether the pivot distances of two lines, or sets of lines, guarantee all pairs match.

    The edit distance between two lines is at most the sum of their distances to the pivot (triangle
    inequality), and at most the length left after removing the prefix and suffix both share with it.
    """
    max_length = F.greatest(a["longest"], b["longest"])
    affix_length = F.least(a["prefix"], b["prefix"]) + F.least(a["suffix"], b["suffix"])
    middle_length = max_length - F.least(affix_length, a["shortest"], b["shortest"])
    tightest_limit = edit_limit(F.greatest(a["shortest"], b["shortest"]), percent)
    within_limit = (a["edits"] + b["edits"] <= tightest_limit) | (
        middle_length <= edit_limit(max_length, percent)
    )
    return F.when(
        a["family"] == b["family"], (tightest_limit >= min_limit) & within_limit
    ).otherwise(False)


def _counted(probes: DataFrame, members: DataFrame) -> DataFrame:
    """Count each line's `links` to earlier lines in the blocks it is guaranteed to match."""
    place, places = F.col("place"), F.col("places")
    index_in_block = F.array_position(places, place) - 1
    n_earlier = F.when(F.element_at(places, -1) < place, F.size(places)).otherwise(
        index_in_block
    )
    counts = probes.groupBy("place").agg(F.sum(n_earlier).alias("links"))
    return counts.join(members.select("place", "line"), "place")


def _build_family_blocks(members: DataFrame) -> DataFrame:
    """Split each `family` into blocks in corpus order, returning one row per `block`.

    Each row holds the sorted `lines` and `places`, the `first` position and the number of salt
    buckets (`lanes`). If every line has a pivot distance, `spread` is a bound covering all of them.
    """
    series = Series.balanced(members, ["family"], ["place"], by=F.lit(0))
    ranked = series.running(
        {"rank": folds.count()}, overall={"size": folds.count()}
    ).rows
    block = floor_div(F.col("rank") - _FIRST_BLOCK_LINES - 1, _BLOCK_LINES) + 1
    blocks = ranked.withColumn("block", block).groupBy(*_BLOCK)
    min_exprs = (F.min(f"bearing.{name}") for name in ("family", "prefix", "suffix"))
    bounds = F.struct(
        *min_exprs, F.max("bearing.edits"), F.min("length"), F.max("length")
    )
    return blocks.agg(
        F.sort_array(F.collect_list(F.struct(*_LINE))).alias("lines"),
        F.min("place").alias("first"),
        F.ceil(F.max("size") / (_LANE_LINES * (F.col("block") + 1))).alias("lanes"),
        F.when(F.count("bearing") == F.count("*"), bounds.cast(_BEARING)).alias(
            "spread"
        ),
    ).withColumn("places", F.col("lines.place"))


def _find_candidate_families(
    members: DataFrame, percent: int, scratch: Scratch
) -> DataFrame:
    """Pair each line's `place` with its own `family` and any other that may contain a candidate.

    A candidate is an earlier line of similar length that shares a key, where the key is a segment
    of the longer line.
    """
    length = F.col("length")
    is_segment = F.array_contains("segments", F.col("key")).alias("own")
    keyed = members.withColumn("key", F.explode("keys")).select(
        "key",
        "id",
        "family",
        length,
        is_segment,
        F.coalesce("place.doc_id", F.lit(-(2**63))).alias("doc"),
    )
    key_stats = keyed.groupBy("key", F.col("family").alias("other")).agg(
        F.max("own").alias("theirs"),
        F.min(length).alias("shortest"),
        F.max(length).alias("longest"),
        F.min("doc").alias("first_doc"),
    )
    shortest = F.col("shortest")
    longest = F.col("longest")
    may_match_longer = F.col("theirs") & length.between(
        shortest - edit_limit(shortest, percent), longest
    )
    min_length = length - edit_limit(length, percent)
    may_match_shorter = F.col("own") & (shortest <= length) & (longest >= min_length)
    is_candidate = (F.col("first_doc") <= F.col("doc")) & (
        may_match_longer | may_match_shorter
    )
    joined = keyed.join(scratch.table(key_stats, "holders"), "key")
    cross_family = joined.filter(
        (F.col("family") != F.col("other")) & is_candidate
    ).select("id", "other")
    cross_family = (
        cross_family.distinct().join(members, "id").select("place", "other", "bearing")
    )
    return members.select("place", "family", "bearing").union(cross_family)


def _meetings(
    probes: DataFrame, members: DataFrame, blocks: DataFrame, scratch: Scratch
) -> DataFrame:
    """Join each probing line, as `later`, to its target block's `lines` using a salted key."""
    probes = probes.select(
        "place", *_BLOCK, F.pmod(F.xxhash64("place"), "lanes").alias("lane")
    )
    probes = scratch.table(probes, "visits")
    members = sieve(members, F.col("place"), probes.select("place"))
    blocks = sieve(blocks, F.col("family"), probes.select("family"))
    probe_lines = probes.join(
        members.select("place", F.struct(*_LINE).alias("later")), "place"
    )
    salt = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)).alias("lane")
    # Verification is CPU-heavy relative to row size, so Spark must not coalesce these partitions.
    join_keys = [*_BLOCK, "lane"]
    n_partitions = get_shuffle_partitions(probes.sparkSession)
    salted_blocks = blocks.select(*_BLOCK, "lines", salt).repartition(
        n_partitions, *join_keys
    )
    return probe_lines.repartition(n_partitions, *join_keys).join(
        salted_blocks, join_keys
    )


def _match_earlier_lines(
    later: Column, lines: Column, percent: int, min_limit: int, mode: SearchMode
) -> Column:
    """Return an array of links from `later` to earlier `lines`: all for `LIST`, else the first."""
    null_edits = F.lit(None).cast("int")

    def build_link(earlier: Column, edits: Column) -> Column:
        match_cols = earlier["line"].alias("earlier"), earlier["place"].alias("like")
        return F.struct(
            *match_cols, edits.alias("edits"), F.lit(1).cast("long").alias("links")
        )

    def accumulate_links(acc: Column, earlier: Column) -> Column:
        length_diff = later["length"] - earlier["length"]
        longer = F.when(length_diff >= 0, later).otherwise(earlier)
        shorter = F.when(length_diff >= 0, earlier).otherwise(later)
        limit = edit_limit(longer["length"], percent)
        is_searching = F.lit(mode is not SearchMode.ANY) | (F.size(acc) == 0)
        should_check = is_searching & (earlier["place"] < later["place"])
        is_guaranteed = _is_guaranteed_match(
            later["bearing"], earlier["bearing"], percent, min_limit
        )
        length_ok = (F.abs(length_diff) <= limit) & (limit >= min_limit)
        is_candidate = (
            should_check
            & length_ok
            & F.arrays_overlap(longer["segments"], shorter["keys"])
        )
        is_candidate &= passes_count_filter(
            later["counts"], earlier["counts"], length_diff, limit
        )

        def append_if_match(edits: Column) -> Column:
            return F.when(
                edits <= limit, F.array_append(acc, build_link(earlier, edits))
            )

        distance = bounded_edit_distance(longer["line"], shorter["line"], limit)
        with_guaranteed_link = F.array_append(acc, build_link(earlier, null_edits))
        fast_path = F.when(
            should_check & (F.size(acc) > 0) & is_guaranteed, with_guaranteed_link
        )
        return F.coalesce(
            fast_path.when(is_candidate, let(distance, append_if_match)), acc
        )

    def keep_first_with_count(acc: Column) -> Column:
        count = F.size(acc).cast("long")
        return F.transform(
            F.slice(acc, 1, 1), lambda link: link.withField("links", count)
        )

    empty_links = F.array_repeat(build_link(later, null_edits), 0)
    return F.aggregate(
        lines,
        empty_links,
        accumulate_links,
        None if mode is SearchMode.LIST else keep_first_with_count,
    )
