"""Removing lines that repeat an earlier line of the corpus, exactly or nearly.

The join follows PassJoin (Li, Deng, Wang and Feng, 2011). With at most k edits, one of k + 1
segments of the shorter line is unchanged, and lies in the longer line within a known window.
Each line is indexed under its segments and probes with the substrings in those windows. Lines
of nearly equal length share their segment width, so that for k = 2 a line has about five keys.
Pairs whose k grows with their length are found by `long_lines` and `line_families`.

Everything here is DataFrame operations; no Python runs on the executors.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.llm import line_families
from barwright.llm.edit_distance import (
    bounded_edit_distance,
    bigram_sketch,
    passes_sketch_filter,
)
from barwright.llm.line_families import SearchMode
from barwright.llm.plumbing import (
    Scratch,
    store_and_release_shuffles,
    sieve,
    select_texts,
)
from barwright.session import materialize

_WIDTH_BITS = 4
_REMOVED_LINES_SCHEMA = "array<struct<line: int, like_doc_id: long, like_line: int, edits: int, links: long>>"


def dedup_lines(
    docs: DataFrame,
    max_edits: int = 2,
    min_length: int = 20,
    bucket_limit: int = 512,
    edit_percent: int = 0,
) -> DataFrame:
    """For every row: `doc_id`, `text` without repeated lines, `n_lines`, `n_removed`, `removed`.

    A line goes if an earlier one, by `doc_id` and then position, is equal to it, or if both have
    `min_length` characters and are at most `max_edits` apart, or `edit_percent` of the longer one's
    length if that is more. Lines end at a line feed, and blank ones always stay. `removed` lists
    each removed `line`, counted from 0, with the earliest line that it is like
    (`like_doc_id`, `like_line`), their distance in `edits`, and the number of its `links`: all the
    different lines that it is like and whose first use is before its own. `similar_lines` lists
    those pairs.

    A null text stays null and has no lines, as an empty one has none. Null ids come first. Rows
    with one id and different texts are different documents, and wholly repeated rows are the same
    one. Texts and lines are taken whole at any length, and an empty table gives no rows.
    `bucket_limit` is the most lines that a probe for `max_edits` is compared with; it never
    changes results.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    cleaned = remove_duplicate_lines(
        rows, max_edits, min_length, bucket_limit, edit_percent
    )
    return cleaned.select("row.doc_id", "text", "n_lines", "n_removed", "removed")


def remove_duplicate_lines(
    docs: DataFrame,
    max_edits: int = 2,
    min_length: int = 20,
    bucket_limit: int = 512,
    edit_percent: int = 0,
    with_links: bool = True,
) -> DataFrame:
    """As `dedup_lines`, with all columns of `docs` but the text in a struct `row`.

    Without `with_links` there is no column `removed`. The same lines go, and since one link decides
    that, a group of near copies then costs about one comparison a line.
    """
    with Scratch(docs.sparkSession) as scratch:
        lines = _extract_lines(select_texts(docs), scratch)
        settings = max_edits, min_length, bucket_limit, edit_percent
        links = _find_links(
            lines,
            *settings,
            SearchMode.COUNT if with_links else SearchMode.ANY,
            scratch,
        )
        rows = _rebuild_documents(
            docs,
            store_and_release_shuffles(
                _collect_removals(lines, links, scratch), "removed-lines"
            ),
        )
        return rows if with_links else rows.drop("removed")


def similar_lines(
    docs: DataFrame,
    max_edits: int = 2,
    min_length: int = 20,
    bucket_limit: int = 512,
    edit_percent: int = 0,
) -> DataFrame:
    """Every pair of different lines that are alike: `line`, the `earlier` one, and `edits`."""
    with Scratch(docs.sparkSession) as scratch:
        lines = _extract_lines(select_texts(docs), scratch)
        settings = max_edits, min_length, bucket_limit, edit_percent
        links = _find_links(lines, *settings, SearchMode.LIST, scratch)
        return store_and_release_shuffles(
            links.select("line", "earlier", "edits"), "similar-lines"
        )


def _extract_lines(texts: DataFrame, scratch: Scratch) -> DataFrame:
    """Each `line` that is not blank, its `length` and `digest`, and its `place` in the corpus.

    They are written by length in small pages, so that a reader of some lengths skips the others.
    """
    versions = texts.select("doc_id", F.xxhash64("text").alias("version"), "text")
    lines = versions.select("doc_id", "version", F.posexplode(F.split("text", "\n")))
    filled = lines.filter(F.octet_length(F.ltrim("col", F.lit(" \t\r"))) > 0).select(
        F.struct("doc_id", "version", F.col("pos").alias("line")).alias("place"),
        F.col("col").alias("line"),
        F.length("col").alias("length"),
        _digest("col").alias("digest"),
    )
    small_pages = {"parquet.page.row.count.limit": "1000"}
    return scratch.table(filled.sortWithinPartitions("length"), "lines", **small_pages)


def _collect_removals(
    lines: DataFrame, links: DataFrame, scratch: Scratch
) -> DataFrame:
    """For each `doc_id` and `version` that loses lines, the list of those `removed`."""
    firsts = lines.groupBy("digest").agg(
        F.min("place").alias("like"), F.count("*").alias("uses")
    )
    equal = firsts.filter(F.col("uses") > 1).select(
        "digest", "like", F.lit(0).alias("edits")
    )
    near = links.select(_digest("line"), "like", "edits", "links")
    matches = equal.withColumn("links", F.lit(0)).union(near)
    summary = F.min(
        F.when(F.col("like").isNotNull(), F.struct("like", "edits"))
    ), F.sum("links")
    earliest = matches.groupBy("digest").agg(*summary).toDF("digest", "match", "links")
    # Joined from a stored table, the uses of a very common line can be split over many tasks.
    matched = lines.join(scratch.table(earliest, "earliest"), "digest")
    repeats = matched.filter(F.col("place") > F.col("match.like"))

    like = ("match.like.doc_id", "match.like.line", "match.edits", "links")
    listed = F.sort_array(F.collect_set(F.struct("place.line", *like))).cast(
        _REMOVED_LINES_SCHEMA
    )
    return repeats.groupBy("place.doc_id", "place.version").agg(listed.alias("removed"))


def _digest(line: str) -> Column:
    """128 bits, so that even trillions of lines have no two alike by chance."""
    return F.struct(
        F.xxhash64(line).alias("high"), F.xxhash64(F.lit(1), line).alias("low")
    )


def _find_links(
    lines: DataFrame,
    max_edits: int,
    min_length: int,
    bucket_limit: int,
    edit_percent: int,
    search: SearchMode,
    scratch: Scratch,
) -> DataFrame:
    """The links of short and long lines together, as `line_families.links` gives them."""
    if max_edits < 0 or bucket_limit < 1:
        raise ValueError(
            "max_edits must not be negative, and bucket_limit must be positive"
        )
    if edit_percent not in range(51):
        raise ValueError("edit_percent must be a whole number from 0 to 50")
    lines = short = lines.filter(F.col("length") >= min_length)
    if edit_percent:
        short = lines.filter(F.col("length") <= (100 * max_edits + 99) // edit_percent)
    suspects = materialize(_prefilter_lines(short.drop("digest"), max_edits))
    links = _verify_pairs(
        _generate_candidate_pairs(suspects, max_edits, bucket_limit),
        suspects,
        max_edits,
    )
    if not edit_percent:
        return links
    lines = lines.withColumn("id", F.col("digest.high"))
    return links.union(
        line_families.links(lines, edit_percent, max_edits + 1, search, scratch)
    )


def _verify_pairs(pairs: DataFrame, lines: DataFrame, limit: int) -> DataFrame:
    """As links, the `pairs` of ids of `lines` that are at most `limit` edits apart."""

    def side(name: str) -> DataFrame:
        whole = F.struct("place", "line").alias(name)
        return lines.select(F.col("id").alias(f"{name}_id"), whole)

    pairs = pairs.join(side("longer"), "longer_id").join(side("shorter"), "shorter_id")
    distance = bounded_edit_distance(F.col("longer.line"), F.col("shorter.line"), limit)
    # A filter would be pushed into the join, and the distance computed there a second time.
    edits = F.explode(F.filter(F.array(distance), lambda edits: edits <= limit))
    first = F.least("longer", "shorter")
    second = F.greatest("longer", "shorter")
    return pairs.select(
        second["line"].alias("line"),
        first["line"].alias("earlier"),
        first["place"].alias("like"),
        edits.alias("edits"),
        F.lit(1).cast("long").alias("links"),
    )


def _prefilter_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    """The distinct lines that may share a key with a different line.

    Most lines share none. Finding that out from hashes first keeps their text out of shuffles.
    """
    keys = _explode_segment_keys(
        _whole(lines.withColumn("hash", F.xxhash64("line"))), max_edits
    )
    differ = (F.min("hash") != F.max("hash")).alias("shared")
    shared = materialize(keys.groupBy("key").agg(differ).filter("shared").select("key"))
    suspects = (
        sieve(keys, F.col("key"), shared)
        .groupBy("line")
        .agg(F.min("place").alias("place"))
    )
    measures = {"length": F.length("line"), "sketch": bigram_sketch(F.col("line"))}
    return suspects.withColumns({"id": F.monotonically_increasing_id(), **measures})


def _generate_candidate_pairs(
    suspects: DataFrame, max_edits: int, bucket_limit: int
) -> DataFrame:
    """Pairs `longer_id`, `shorter_id` that meet under a key and pass the length and sketch tests.

    Lines in a crowded bucket share a segment, so their distance is that of what is left without
    it. They are keyed again on that rest, until the buckets are small or nothing is left.
    """
    pending = _whole(suspects).drop("place", "line")
    found = []
    while pending is not None:
        members = _explode_segment_keys(pending, max_edits)
        pending = None
        divisible = members.filter(F.col("indexed") & (F.col("width") > 0))
        sizes = divisible.groupBy("key").count()
        crowded = materialize(sizes.filter(F.col("count") > bucket_limit).select("key"))
        if not crowded.isEmpty():
            rest = F.overlay("rest", F.lit(""), F.col("start") + 1, "width")
            deeper = sieve(members, F.col("key"), crowded).withColumn("rest", rest)
            deeper = deeper.withColumn("size", F.col("size") - F.col("width"))
            pending = materialize(
                deeper.join(crowded, "key", "left_semi").drop("start", "width")
            )
            members = members.join(crowded, "key", "left_anti")
        found.append(members.select("key", "indexed", "id", "length", "sketch"))

    members = materialize(reduce(DataFrame.union, found))
    probe = members.alias("probe")
    index = members.filter("indexed").alias("index")
    gap = F.col("probe.length") - F.col("index.length")
    fits = gap.between(1, max_edits) | (gap == 0) & (
        F.col("probe.id") > F.col("index.id")
    )
    close = passes_sketch_filter(
        F.col("probe.sketch"), F.col("index.sketch"), max_edits
    )
    pairs = probe.join(index, (F.col("probe.key") == F.col("index.key")) & fits & close)
    return (
        pairs.select("probe.id", "index.id").toDF("longer_id", "shorter_id").distinct()
    )


def _whole(lines: DataFrame) -> DataFrame:
    """Lines as `_keyed` takes them: all in one bucket, with their whole text left to compare."""
    bucket = {"key": F.lit(0), "indexed": F.lit(True)}
    return lines.withColumns({**bucket, "rest": F.col("line"), "size": F.col("length")})


def _explode_segment_keys(rows: DataFrame, max_edits: int) -> DataFrame:
    """A row for each substring of `rest` to look up, with its `start`, `width` and new `key`.

    Segments follow each other from the start of the text, but the last is taken from its end.
    Some unchanged segment i has at most i edits before it and at most k - i after it, which
    limits how far it can have moved. A row is `indexed` if it is one of the text's own segments,
    and otherwise only probes.
    """
    size = F.col("size")
    own, narrower = (_segment_width(n, max_edits) for n in (size, size - max_edits))
    widths = F.when(own == narrower, F.array(own)).otherwise(F.array(own, narrower))
    rows = rows.select("*", F.posexplode(widths).alias("narrowed", "width"))

    shifts = [range(-min(i, max_edits - i), i + 1) for i in range(max_edits)] + [[0]]
    windows = [
        F.struct(F.lit(segment).alias("segment"), F.lit(shift).alias("shift"))
        for segment, window in enumerate(shifts)
        for shift in window
    ]
    rows = rows.select("*", F.inline(F.array(*windows)))

    segment, shift, width = map(F.col, ("segment", "shift", "width"))
    start = F.when(segment == max_edits, size - width).otherwise(
        segment * width + shift
    )
    rows = rows.withColumn("start", start).filter(
        F.col("start").between(0, size - width)
    )
    substring = F.substring("rest", F.col("start") + 1, width)
    keyed = {
        "key": F.xxhash64("key", width, segment, substring),
        "indexed": F.col("indexed") & (F.col("narrowed") == 0) & (shift == 0),
    }
    return rows.withColumns(keyed).drop("narrowed", "segment", "shift")


def _segment_width(size: Column, max_edits: int) -> Column:
    """An equal share of `size`, rounded down to its leading bits so that close sizes agree."""
    share = (F.greatest(size, F.lit(0)) / (max_edits + 1)).cast("int")
    dropped = F.greatest(F.log2(share + 0.5).cast("int") + 1 - _WIDTH_BITS, F.lit(0))
    return F.call_function(
        "shiftleft", F.call_function("shiftright", share, dropped), dropped
    )


def _rebuild_documents(docs: DataFrame, removals: DataFrame) -> DataFrame:
    others = [docs[f"`{name}`"] for name in docs.columns if name.lower() != "text"]
    rows = docs.select(
        F.struct(*others).alias("row"), F.col("text").cast("string").alias("text")
    )
    same = F.col("row.doc_id").cast("long").eqNullSafe(F.col("doc_id"))
    rows = rows.join(removals, same & (F.xxhash64("text") == F.col("version")), "left")

    removed = F.coalesce("removed", F.array().cast(_REMOVED_LINES_SCHEMA))
    lines = F.when(F.col("text") != "", F.split("text", "\n")).otherwise(F.array())
    rows = rows.select("row", "text", lines.alias("lines"), removed.alias("removed"))
    kept = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), F.col("removed.line")
    )
    joined = F.array_join(F.transform(kept, lambda line: F.col("lines")[line]), "\n")
    return rows.select(
        "row",
        F.when(F.size("removed") > 0, joined).otherwise(F.col("text")).alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size("removed").cast("long").alias("n_removed"),
        "removed",
    )
