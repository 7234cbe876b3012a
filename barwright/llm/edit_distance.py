"""Banded bit-parallel edit distance, and cheap lower bounds on it, as Spark SQL expressions.

Strings are encoded as UTF-32 for constant-time indexing. A row or column of the DP matrix is stored
as words whose `up` and `down` bit vectors mark cells with a delta of +1 or -1 from the previous
cell (Myers, 1999). Only diagonals reachable by an alignment within the limit are computed. Values
never decrease along the final cell's diagonal, so a pair is rejected as soon as the `cost` on that
diagonal exceeds the limit. A band of one or two words slides along its diagonals; a wider band is
computed in stripes, unless too many segments of one text are missing from the other.
"""

import operator
from collections import Counter
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDTH = 4
# The sum of two 62-bit words cannot overflow a long.
_WORD_BITS = 62
_FULL_WORD = 2**_WORD_BITS - 1
_WAYS = "up", "down"
_COLUMNS_AT_ONCE = 8
_PIECE_LENGTH = 6
# Smaller limits are tried first, so that the running time scales with the actual distance.
_NARROW_LIMITS = [2 * _WORD_BITS * 4**power - 1 for power in range(10)]
_COUNTED_LETTERS = 24
_BYTES = 0x0101010101010101
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def bounded_edit_distance(
    longer: Column, shorter: Column, limit: int | Column
) -> Column:
    """Return the Levenshtein distance in code points, or a value above `limit` if it exceeds it.

    `longer` must be at least as long as `shorter` and contain no line feed. The common prefix and
    suffix are stripped first, so the running time depends on the region that differs.
    """
    fits_one_word = isinstance(limit, int) and limit < _WORD_BITS
    limit = F.lit(limit)

    def search_increasing_limits(a: Column, b: Column) -> Column:
        def try_limit(result: Column, trial_limit: Column) -> Column:
            cost = _banded_edit_distance(a, b, trial_limit, words=1)
            if not fits_one_word:
                cost = F.when(trial_limit < _WORD_BITS, cost)
                cost = cost.when(
                    trial_limit < 2 * _WORD_BITS,
                    _banded_edit_distance(a, b, trial_limit, words=2),
                )
                cost = cost.when(
                    _count_missing_segments(a, b, trial_limit) <= trial_limit,
                    _in_stripes(a, b, trial_limit),
                )
            bounded_cost = let(cost, lambda edits: F.when(edits <= trial_limit, edits))
            return F.coalesce(
                result,
                F.when(
                    _utf32_length(a) - _utf32_length(b) <= trial_limit, bounded_cost
                ),
            )

        limits = F.array_append(
            F.filter(F.lit(_NARROW_LIMITS), lambda k: k < limit), limit
        )
        return F.coalesce(
            F.aggregate(limits, F.lit(None).cast("int"), try_limit), limit + 1
        )

    def strip_given_prefix(a: Column, b: Column, prefix_len: Column) -> Column:
        def slice_middles(suffix_len: Column) -> Column:
            return F.array(
                *(
                    _slice(s, prefix_len, _utf32_length(s) - prefix_len - suffix_len)
                    for s in (a, b)
                )
            )

        return let(
            _longest_common_length(a, b, _utf32_length(b) - prefix_len, _utf32_suffix),
            slice_middles,
        )

    def strip_common_affixes(pair: Column) -> Column:
        a, b = pair[0], pair[1]
        return let(
            _longest_common_length(a, b, _utf32_length(b), _slice),
            lambda n: strip_given_prefix(a, b, n),
        )

    stripped = let(
        F.array(_encode_utf32(longer), _encode_utf32(shorter)), strip_common_affixes
    )
    return let(stripped, lambda pair: search_increasing_limits(pair[0], pair[1]))


def common_affix_lengths(longer: Column, shorter: Column) -> Column:
    """Return a struct of the common `prefix` and `suffix` lengths. The two may overlap."""

    def measure_affixes(pair: Column) -> Column:
        a, b = pair[0], pair[1]
        prefix, suffix = (
            _longest_common_length(a, b, _utf32_length(b), slice_fn)
            for slice_fn in (_slice, _utf32_suffix)
        )
        return _named_struct(prefix=prefix, suffix=suffix)

    return let(F.array(_encode_utf32(longer), _encode_utf32(shorter)), measure_affixes)


def bigram_sketch(text: Column) -> Column:
    """Return a 64-bit sketch in which each character bigram toggles one bit, chosen by hash."""

    def build_sketch(wide: Column) -> Column:
        def toggle_bit(bits: Column, position: Column) -> Column:
            bigram_hash = F.hash(_slice(wide, position, F.lit(2)))
            return bits.bitwiseXOR(
                F.call_function("shiftleft", F.lit(1).cast("long"), bigram_hash)
            )

        positions = F.sequence(F.lit(0), F.greatest(_utf32_length(wide) - 1, F.lit(0)))
        return F.aggregate(positions, F.lit(0).cast("long"), toggle_bit)

    return let(_encode_utf32(text), build_sketch)


def passes_sketch_filter(first: Column, second: Column, limit: int) -> Column:
    """Check whether two bigram sketches allow an edit distance of at most `limit`.

    There are no false negatives: an edit removes at most two bigrams and adds at most two.
    """
    return F.bit_count(first.bitwiseXOR(second)) <= 4 * limit


def select_frequent_chars(texts: Iterable[str]) -> str:
    """Return the most frequent characters in `texts`, padded to a fixed length with line feeds."""
    # Skip the replacement character: it may represent invalid bytes that a search would not match.
    counts = Counter("".join(texts).replace("\ufffd", "")).most_common(_COUNTED_LETTERS)
    return "".join(char for char, _ in counts).ljust(_COUNTED_LETTERS, "\n")


def char_counts(text: Column, chars: str) -> Column:
    """Count each character from `select_frequent_chars` in a line, modulo 64, one byte per count."""

    def count_char(char: str) -> Column:
        matched_bytes = F.octet_length(text) - F.octet_length(
            F.replace(text, F.lit(char))
        )
        return F.call_function(
            "div", matched_bytes, F.lit(len(char.encode()))
        ).bitwiseAND(63)

    shifted_counts = [
        F.shiftleft(count_char(char), i % 8 * 8) for i, char in enumerate(chars)
    ]
    return F.array(
        *(
            reduce(operator.add, shifted_counts[i : i + 8])
            for i in range(0, len(shifted_counts), 8)
        )
    )


def passes_count_filter(
    first: Column, second: Column, length_diff: Column, limit: Column
) -> Column:
    """Check whether two lines' `char_counts` and `length_diff` allow at most `limit` edits.

    There are no false negatives: an edit changes at most two of these values, each by at most one.
    Counts are compared by their circular distance modulo 64.
    """

    def count_distance(i: int) -> Column:
        diffs = (first[i] + 64 * _BYTES - second[i]).bitwiseAND(63 * _BYTES)
        sign_bits = F.shiftright(diffs, 5).bitwiseAND(_BYTES)
        # Modulo 255 sums the bytes. Sums of 255 or more wrap around, so it never overestimates.
        return (diffs.bitwiseXOR(sign_bits * 63) + sign_bits) % 255

    return (
        reduce(
            operator.add,
            map(count_distance, range(_COUNTED_LETTERS // 8)),
            F.abs(length_diff),
        )
        <= 2 * limit
    )


def _banded_edit_distance(a: Column, b: Column, limit: Column, words: int) -> Column:
    """Compute the edit distance in a sliding diagonal band of `words` words (Hyyrö, 2003).

    A valley is a V-shaped band whose cells increase by one per step away from its minimum, at index
    `floor`. It is unchanged while the characters on that diagonal match, so those columns are
    skipped. Cells that cannot reach the final cell within the limit need not fit this shape.
    """
    length_diff = _utf32_length(a) - _utf32_length(b)
    word_indices = range(words)
    slack = F.shiftright(limit - length_diff, 1)

    def mask_before(cell: Column, word_index: int) -> Column:
        """Return a mask of the bits in the given word that precede `cell` in the band."""
        offset = cell - word_index * _WORD_BITS if word_index else cell
        return _low_bits_mask(F.greatest(F.least(offset, F.lit(_WORD_BITS)), F.lit(0)))

    def make_band(bit_vectors: Iterable[tuple[Column, Column]], cost: Column) -> Column:
        fields = {
            f"{direction}{n}": bits
            for n, pair in enumerate(bit_vectors)
            for direction, bits in zip(_WAYS, pair)
        }
        return _named_struct(**fields, cost=cost)

    def get_word(state: Column, word_index: int) -> dict[str, Column]:
        return {direction: state[f"{direction}{word_index}"] for direction in _WAYS}

    def make_valley(min_index: Column, cost: Column) -> Column:
        down_bits = [mask_before(min_index, n) for n in word_indices]
        return make_band(
            (
                (mask_before(limit + 1, n).bitwiseXOR(down_bits[n]), down_bits[n])
                for n in word_indices
            ),
            cost,
        )

    def scan_columns(
        rows: Column, masks: list[Column], final_diagonal: Column
    ) -> Column:
        def advance_column(state: Column, match_masks: list[Column]) -> Column:
            diagonal_zeros, carry = [], None
            for n in word_indices:
                up, down = get_word(state, n).values()
                total = match_masks[n].bitwiseAND(up) + (
                    up if carry is None else up + carry
                )
                carry = F.shiftright(total, _WORD_BITS)
                zero_bits = (
                    total.bitwiseXOR(up).bitwiseOR(match_masks[n]).bitwiseOR(down)
                )
                diagonal_zeros.append(zero_bits.bitwiseAND(masks[n]))

            def build_next_band(*diagonal_zeros: Column) -> Column:
                bit_vectors = []
                final_zero_bit = F.getbit(diagonal_zeros[0], final_diagonal)
                for n in word_indices:
                    h_pos, h_neg = _changes(get_word(state, n), diagonal_zeros[n])
                    shifted = F.shiftright(diagonal_zeros[n], 1)
                    if n + 1 < words:
                        shifted += F.shiftleft(
                            diagonal_zeros[n + 1].bitwiseAND(1), _WORD_BITS - 1
                        )
                    if n:
                        offset = final_diagonal - n * _WORD_BITS
                        final_zero_bit = F.when(
                            offset >= 0, F.getbit(diagonal_zeros[n], offset)
                        ).otherwise(final_zero_bit)
                    up = h_neg.bitwiseOR(
                        F.bitwise_not(shifted.bitwiseOR(h_pos))
                    ).bitwiseAND(masks[n])
                    bit_vectors.append((up, shifted.bitwiseAND(h_pos)))
                return make_band(bit_vectors, state["cost"] + 1 - final_zero_bit)

            return _let_all(diagonal_zeros, build_next_band)

        def detect_valley(state: Column, prev_min_index: Column) -> Column:
            """Locate the band's minimum, and normalize it to a valley if all relevant cells fit."""

            def normalize_band(min_index: Column) -> Column:
                margin = F.shiftright(limit - state["cost"], 1) + 1
                low = F.least(min_index, final_diagonal) - margin
                high = F.greatest(min_index, final_diagonal) + margin

                def word_fits_valley(n: int) -> Column:
                    up, down = get_word(state, n).values()
                    down_mask = mask_before(min_index, n)
                    active_mask = mask_before(high, n) - mask_before(low, n)
                    valley_bits = down.bitwiseAND(down_mask) + up.bitwiseAND(
                        F.bitwise_not(down_mask)
                    )
                    return (
                        F.bitwise_not(valley_bits)
                        .bitwiseAND(active_mask)
                        .bitwiseAND(masks[n])
                        == 0
                    )

                is_valley = reduce(
                    operator.and_,
                    map(word_fits_valley, word_indices),
                    state["cost"] <= limit,
                )
                valley_state = _named_struct(
                    band=make_valley(min_index, state["cost"]),
                    floor=min_index,
                    calm=F.lit(True),
                )
                raw_state = _named_struct(
                    band=state, floor=min_index, calm=F.lit(False)
                )
                return F.when(is_valley, valley_state).otherwise(raw_state)

            # Search near the previous minimum. A wrong estimate only means fewer skipped columns.
            low = prev_min_index - _COLUMNS_AT_ONCE
            high = prev_min_index + _COLUMNS_AT_ONCE
            nearby_down_bits = (
                state[f"down{n}"].bitwiseAND(mask_before(high, n) - mask_before(low, n))
                for n in word_indices
            )
            min_index = reduce(
                operator.add,
                map(F.bit_count, nearby_down_bits),
                F.greatest(low, F.lit(0)),
            )
            return let(min_index, normalize_band)

        def advance_block(state: Column, column: Column) -> Column:
            def build_match_masks(window: Column) -> Column:
                def match_char(char: Column, offset: Column) -> Column:
                    sizes = [_WORD_BITS] * (words - 1) + [
                        limit + (1 - (words - 1) * _WORD_BITS)
                    ]
                    segments = (
                        F.substring(window, offset + (1 + n * _WORD_BITS), sizes[n])
                        for n in word_indices
                    )
                    match_masks = [
                        _char_match_mask(char, segment) for segment in segments
                    ]
                    return F.array(*match_masks) if words > 1 else match_masks[0]

                return F.transform(_utf32_chars(block_text), match_char)

            def apply_matches(band: Column, matches: Column) -> Column:
                return advance_column(
                    band, [matches[n] for n in word_indices] if words > 1 else [matches]
                )

            block_text = _slice(b, column, _COLUMNS_AT_ONCE)
            min_index = state["floor"]
            diagonal_matches = (
                _slice(rows, column + min_index, _COLUMNS_AT_ONCE) == block_text
            )
            column_masks = let(
                _decode_utf32(_slice(rows, column, limit + _COLUMNS_AT_ONCE)),
                build_match_masks,
            )
            next_state = F.aggregate(
                column_masks,
                state["band"],
                apply_matches,
                lambda band: detect_valley(band, min_index),
            )
            is_done = (state["band"]["cost"] > limit) | (column >= _utf32_length(b))
            return F.when(is_done | state["calm"] & diagonal_matches, state).otherwise(
                next_state
            )

        block_starts = F.sequence(F.lit(0), _utf32_length(b), F.lit(_COLUMNS_AT_ONCE))
        initial_state = _named_struct(
            band=make_valley(slack, length_diff), floor=slack, calm=F.lit(True)
        )
        return F.aggregate(block_starts, initial_state, advance_block)["band"]["cost"]

    masks = {f"mask{n}": mask_before(limit + 1, n) for n in word_indices}
    layout = _named_struct(
        rows=_left_pad_utf32(a, slack), last=slack + length_diff, **masks
    )
    return let(
        layout,
        lambda bound: scan_columns(
            bound["rows"], [bound[name] for name in masks], bound["last"]
        ),
    )


def _count_missing_segments(a: Column, b: Column, limit: Column) -> Column:
    """Count the segments of `b` with no match in `a` within the band. Each needs a separate edit."""
    slack = F.shiftright(limit - _utf32_length(a) + _utf32_length(b), 1)

    def count_missing(rows: Column) -> Column:
        def increment_if_missing(num_missing: Column, start: Column) -> Column:
            window = _slice(rows, start, limit + _PIECE_LENGTH)
            should_skip = (num_missing > limit) | F.contains(
                window, _slice(b, start, _PIECE_LENGTH)
            )
            return F.when(should_skip, num_missing).otherwise(num_missing + 1)

        return F.aggregate(
            F.sequence(F.lit(0), _utf32_length(b), F.lit(_PIECE_LENGTH)),
            F.lit(0),
            increment_if_missing,
        )

    return let(_left_pad_utf32(a, slack), count_missing)


def _in_stripes(a: Column, b: Column, limit: Column) -> Column:
    """Compute the edit distance for a band of any width, tile by tile in stripes one word high.

    The state holds the stripe's top `edge`, one word per tile, and the value at its left `corner`.
    """
    length_diff = _utf32_length(a) - _utf32_length(b)
    padding = _WORD_BITS - _utf32_length(a) % _WORD_BITS
    slack = F.shiftright(limit - length_diff, 1)

    def columns_in_tile(columns: Column, tile: Column) -> Column:
        return F.greatest(
            F.least(columns - tile * _WORD_BITS, F.lit(_WORD_BITS)), F.lit(0)
        )

    def sum_deltas(edge: Column, columns: Column) -> Column:
        def sum_tile_deltas(word: Column, tile: Column) -> Column:
            mask = _low_bits_mask(columns_in_tile(columns, tile))
            up, down = (
                F.bit_count(word[direction].bitwiseAND(mask))
                for direction in ("up", "down")
            )
            return up - down

        return F.aggregate(
            F.transform(edge, sum_tile_deltas), F.lit(0), lambda acc, x: acc + x
        )

    def scan_stripes(texts: Column) -> Column:
        def advance_stripe(state: Column, top_row: Column) -> Column:
            def build_next_state(bottom_edge: Column) -> Column:
                bottom_left = state["corner"] + _WORD_BITS
                increasing_word = _valley_bit_vectors(F.lit(0), F.lit(_FULL_WORD))
                return _named_struct(
                    edge=F.array_append(
                        F.slice(bottom_edge, 2, F.size(bottom_edge)), increasing_word
                    ),
                    corner=bottom_left + sum_deltas(bottom_edge, F.lit(_WORD_BITS)),
                    cost=bottom_left + sum_deltas(bottom_edge, slack + _WORD_BITS),
                )

            bottom_edge = _across(
                texts[0], texts[1], top_row, state["edge"], limit + _WORD_BITS
            )
            return F.when(state["cost"] > limit, state).otherwise(
                let(bottom_edge, build_next_state)
            )

        tiles = F.sequence(F.lit(0), F.ceil(limit / _WORD_BITS).cast("int"))
        edge = F.transform(
            tiles,
            lambda tile: _valley_bit_vectors(
                columns_in_tile(length_diff + slack, tile), F.lit(_FULL_WORD)
            ),
        )
        top_rows = F.sequence(F.lit(0), _utf32_length(texts[0]) - 1, F.lit(_WORD_BITS))
        return F.aggregate(
            top_rows,
            _named_struct(edge=edge, corner=length_diff + slack, cost=length_diff),
            advance_stripe,
        )["cost"]

    return let(
        F.array(
            _left_pad_utf32(a, padding),
            _left_pad_utf32(b, padding + length_diff + slack),
        ),
        scan_stripes,
    )


def _across(
    rows: Column, columns: Column, top_row: Column, edge: Column, reach: Column
) -> Column:
    """Compute a stripe's bottom edge from its top `edge`, reading both texts from offset `top_row`.

    Columns beyond the first `reach` are outside the band and are assumed to have a delta of +1.
    """
    mask = F.lit(_FULL_WORD)
    zero = F.lit(0).cast("long")

    def advance_column(state: Column, match_mask: Column, top_word: Column) -> Column:
        offset = state["at"]
        carry_in = [
            F.getbit(top_word[direction], offset) for direction in ("up", "down")
        ]

        def build_next_state(diagonal_zeros: Column) -> Column:
            deltas = _changes(state, diagonal_zeros)
            shifted = (
                F.shiftleft(delta, 1).bitwiseOR(bit)
                for delta, bit in zip(deltas, carry_in)
            )
            up, down = (
                _shift_left(F.getbit(delta, F.lit(_WORD_BITS - 1)), offset)
                for delta in deltas
            )
            bottom_deltas = {"rose": state["rose"] + up, "fell": state["fell"] + down}
            return _next_bit_vectors(
                diagonal_zeros, *shifted, mask, **bottom_deltas, at=offset + 1
            )

        return let(
            _diagonal_zero_bits(state, match_mask.bitwiseOR(carry_in[1]), mask),
            build_next_state,
        )

    def scan_tiles(masks_by_char: Column) -> Column:
        def process_tile(acc: Column, top_word: Column) -> Column:
            def process_char(state: Column, char: Column) -> Column:
                return advance_column(
                    state,
                    F.coalesce(F.try_element_at(masks_by_char, char), zero),
                    top_word,
                )

            def finish_tile(state: Column) -> Column:
                bottom_up_bits = state["rose"] + (mask - _low_bits_mask(state["at"]))
                bottom_edge = F.array_append(
                    acc["below"], _named_struct(up=bottom_up_bits, down=state["fell"])
                )
                return _named_struct(
                    up=state["up"], down=state["down"], below=bottom_edge
                )

            tile_offset = F.size(acc["below"]) * _WORD_BITS
            text = _slice(
                columns,
                top_row + tile_offset,
                F.least(reach - tile_offset, F.lit(_WORD_BITS)),
            )
            word = {direction: acc[direction] for direction in ("up", "down")}
            initial_state = _named_struct(**word, rose=zero, fell=zero, at=F.lit(0))
            return F.aggregate(
                _utf32_chars(text), initial_state, process_char, finish_tile
            )

        initial_state = _valley_bit_vectors(F.lit(0), mask, below=F.slice(edge, 1, 0))
        return F.aggregate(edge, initial_state, process_tile)["below"]

    def build_match_masks(text: Column) -> Column:
        chars = F.array_distinct(F.split(text, ""))
        return F.map_from_arrays(
            chars, F.transform(chars, lambda char: _char_match_mask(char, text))
        )

    return let(
        let(_decode_utf32(_slice(rows, top_row, _WORD_BITS)), build_match_masks),
        scan_tiles,
    )


def _diagonal_zero_bits(word: Column, match_mask: Column, mask: Column) -> Column:
    """Return the bit vector of cells in the next column whose diagonal delta is zero."""
    carry_bits = (match_mask.bitwiseAND(word["up"]) + word["up"]).bitwiseXOR(word["up"])
    return carry_bits.bitwiseOR(match_mask).bitwiseOR(word["down"]).bitwiseAND(mask)


def _changes(word: Column, diagonal_zeros: Column) -> tuple[Column, Column]:
    """Return the bit vectors of +1 and -1 horizontal deltas from this column to the next."""
    h_pos = word["down"].bitwiseOR(F.bitwise_not(diagonal_zeros.bitwiseOR(word["up"])))
    return h_pos, diagonal_zeros.bitwiseAND(word["up"])


def _next_bit_vectors(
    diagonal_zeros: Column,
    h_pos: Column,
    h_neg: Column,
    mask: Column,
    **extra_fields: Column,
) -> Column:
    up = h_neg.bitwiseOR(F.bitwise_not(diagonal_zeros.bitwiseOR(h_pos))).bitwiseAND(
        mask
    )
    return _named_struct(up=up, down=diagonal_zeros.bitwiseAND(h_pos), **extra_fields)


def _valley_bit_vectors(
    min_index: Column, mask: Column, **extra_fields: Column
) -> Column:
    """Return the bit vectors for cells that increase by one per step away from `min_index`."""
    return _named_struct(
        up=_low_bits_mask(min_index).bitwiseXOR(mask),
        down=_low_bits_mask(min_index),
        **extra_fields,
    )


def _char_match_mask(char: Column, text: Column) -> Column:
    """Return a bitmask of the positions of `char` in `text`, plus a sentinel bit at the end."""

    def prepend_segment(bits: Column, segment: Column) -> Column:
        return _shift_left(2 * bits + 1, F.length(segment))

    segments = F.split(F.replace(text, char, F.lit("\n")), "\n")
    return F.aggregate(F.reverse(segments), F.lit(0).cast("long"), prepend_segment)


def _left_pad_utf32(wide: Column, num_chars: Column) -> Column:
    """Prepend `num_chars` spaces.

    The pad character is arbitrary: cells before the start of the matrix cannot improve an alignment.
    """
    return F.concat(_encode_utf32(F.repeat(F.lit(" "), num_chars)), wide)


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _low_bits_mask(count: Column) -> Column:
    return _shift_left(F.lit(1), count) - 1


def _shift_left(bits: Column, num_bits: Column) -> Column:
    return F.call_function("shiftleft", bits.cast("long"), num_bits)


def _longest_common_length(
    a: Column, b: Column, max_length: Column, slice_fn: Callable[..., Column]
) -> Column:
    """Binary search for the greatest length, up to `max_length`, whose `slice_fn` slices match."""

    def extend_match(matched: Column, power: Column) -> Column:
        step = F.call_function("shiftleft", F.lit(1), power)
        can_extend = (matched + step <= max_length) & (
            slice_fn(a, matched, step) == slice_fn(b, matched, step)
        )
        return F.when(can_extend, matched + step).otherwise(matched)

    return F.aggregate(
        F.sequence(F.log2(max_length + 1).cast("int"), F.lit(0)), F.lit(0), extend_match
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark does not guarantee this in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _let_all(values: list[Column], body: Callable[..., Column]) -> Column:
    if len(values) == 1:
        return let(values[0], body)
    return let(
        F.array(*values), lambda bound: body(*(bound[i] for i in range(len(values))))
    )


def _encode_utf32(text: Column) -> Column:
    return F.encode(text, "UTF-32")


def _decode_utf32(wide: Column) -> Column:
    return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), wide), "UTF-32")


def _utf32_chars(wide: Column) -> Column:
    return F.split(_decode_utf32(wide), "")


def _utf32_length(wide: Column) -> Column:
    return F.shiftright(F.length(wide), 2)


def _slice(wide: Column, start: Column, size: Column | int) -> Column:
    return F.substring(wide, start * _WIDTH + 1, F.lit(size * _WIDTH))


def _utf32_suffix(wide: Column, skipped: Column, size: Column) -> Column:
    return _slice(wide, _utf32_length(wide) - skipped - size, size)
