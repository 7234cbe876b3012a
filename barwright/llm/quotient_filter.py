"""A counting quotient filter (Pandey et al., 2017), built and read in bulk."""

import struct
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from barwright.llm.arrays import lengths_to_offsets

_HEADER_FORMAT = "<BBQ"
_MAX_LOAD_FACTOR = 0.95


@dataclass(frozen=True)
class CountingQuotientFilter:
    """Stores exact counts of fingerprints that are `bits` bits wide (at most 62).

    A fingerprint's high bits (the quotient) select its home slot, and only the remainder is stored.
    Remainders with the same quotient form a sorted run that starts at the first free slot at or
    after the home slot. `occupied` flags the quotients that have a run, and `run_end` the last slot
    of each run. A count above one is stored after its remainder, in slots flagged by `is_count`.
    """

    bits: int
    remainder_bits: int
    slots: np.ndarray
    occupied: np.ndarray
    run_end: np.ndarray
    is_count: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray, bits: int) -> "CountingQuotientFilter":
        return cls._of_counts(*np.unique(fingerprints, return_counts=True), bits)

    @classmethod
    def merge(
        cls, filters: Iterable["CountingQuotientFilter"]
    ) -> "CountingQuotientFilter":
        """Merge `filters`, which may differ in size, by summing their counts.

        Each filter returns its fingerprints in order, so this is a lossless merge of sorted runs.
        """
        bit_widths, contents = zip(
            *((cqf.bits, cqf.items()) for cqf in filters), strict=True
        )
        (bits,) = set(bit_widths)
        fingerprints, counts = map(np.concatenate, zip(*contents, strict=True))
        order = np.argsort(fingerprints, kind="stable")
        fingerprints = fingerprints[order]
        counts = counts[order]
        group_starts = np.flatnonzero(np.diff(fingerprints, prepend=-1))
        return cls._of_counts(
            fingerprints[group_starts], np.add.reduceat(counts, group_starts), bits
        )

    @classmethod
    def _of_counts(cls, fingerprints, counts, bits: int) -> "CountingQuotientFilter":
        min_slots = (len(counts) + np.count_nonzero(counts > 1)) / _MAX_LOAD_FACTOR
        remainder_bits = max(1, bits - int(min_slots).bit_length())
        mask = (1 << remainder_bits) - 1
        num_digits = -(-np.frexp(counts - 1)[1] // remainder_bits)

        item_starts = lengths_to_offsets(1 + num_digits)
        item_idx = np.repeat(np.arange(len(counts)), 1 + num_digits)
        entry_idx = np.arange(len(item_idx))
        digit_idx = entry_idx - item_starts[item_idx] - 1
        count_digits = counts[item_idx] - 1 >> np.maximum(digit_idx, 0) * remainder_bits
        quotients = fingerprints[item_idx] >> remainder_bits
        slot_idx = np.maximum.accumulate(quotients - entry_idx) + entry_idx

        num_slots = max(1 << bits - remainder_bits, slot_idx.max(initial=0) + 1)
        slots = np.zeros(num_slots, np.int64)
        flags = np.zeros((3, num_slots), bool)
        slots[slot_idx] = (
            np.where(digit_idx < 0, fingerprints[item_idx], count_digits) & mask
        )
        flags[0, quotients] = True
        flags[1, slot_idx] = np.diff(quotients, append=-1) != 0
        flags[2, slot_idx] = digit_idx >= 0
        return cls(bits, remainder_bits, slots, *flags)

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprints in ascending order, and their counts."""
        # The k-th run end belongs to the k-th occupied quotient.
        quotients = np.flatnonzero(self.occupied)
        ends = np.flatnonzero(self.run_end) + 1
        starts = np.maximum(quotients, np.append(0, ends)[:-1])
        run_idx = np.repeat(np.arange(len(ends)), ends - starts)
        entry_idx = np.arange(len(run_idx))
        slot_idx = (
            starts[run_idx] + entry_idx - lengths_to_offsets(ends - starts)[run_idx]
        )
        values = self.slots[slot_idx]
        is_count = self.is_count[slot_idx]

        item_starts = np.flatnonzero(~is_count)
        digit_idx = entry_idx - item_starts[np.cumsum(~is_count) - 1] - 1
        count_parts = np.where(
            is_count, values << np.maximum(digit_idx, 0) * self.remainder_bits, 0
        )
        fingerprints = (
            quotients[run_idx[item_starts]] << self.remainder_bits | values[item_starts]
        )
        return fingerprints, 1 + np.add.reduceat(count_parts, item_starts)

    def to_bytes(self) -> bytes:
        slot_bytes = self.slots.astype("<i8").view(np.uint8).reshape(-1, 8)
        header = struct.pack(
            _HEADER_FORMAT, self.bits, self.remainder_bits, len(self.slots)
        )
        flags = np.packbits([self.occupied, self.run_end, self.is_count])
        return (
            header
            + slot_bytes[:, : (self.remainder_bits + 7) // 8].tobytes()
            + flags.tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "CountingQuotientFilter":
        bits, remainder_bits, num_slots = struct.unpack_from(_HEADER_FORMAT, data)
        width = (remainder_bits + 7) // 8
        body = np.frombuffer(data, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
        slot_bytes = np.zeros((num_slots, 8), np.uint8)
        slot_bytes[:, :width] = body[: num_slots * width].reshape(num_slots, width)
        flags = (
            np.unpackbits(body[num_slots * width :], count=3 * num_slots)
            .view(bool)
            .reshape(3, num_slots)
        )
        return cls(bits, remainder_bits, slot_bytes.view("<i8").ravel(), *flags)
