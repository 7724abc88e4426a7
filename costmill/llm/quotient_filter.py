"""A counting quotient filter that is built and merged in bulk.

A fingerprint's leading bits (the quotient) determine its home slot, and only the remainder is stored. Remainders
with the same quotient form a sorted run, shifted right by earlier runs. Two bit vectors map each run to its
quotient, so fingerprints can be recovered exactly and in order, regardless of the filter's size
(Pandey, Bender, Johnson and Patro, "A General-Purpose Counting Filter", 2017).
"""

from __future__ import annotations

import struct
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from costmill.llm.arrays import run_offsets, segment_sums

# Header fields: quotient bits, remainder bits, bytes per remainder, bytes per count, number of slots.
_HEADER = struct.Struct("<BBBBQ")


@dataclass(frozen=True)
class QuotientFilter:
    """``occupied`` has one entry per quotient; the other arrays have one per slot. Empty slots have a count of 0."""

    quotient_bits: int
    remainder_bits: int
    occupied: np.ndarray
    run_ends: np.ndarray
    remainders: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray, bits: int) -> QuotientFilter:
        """Build a filter that counts fingerprints of width ``bits`` (at most 63)."""
        return cls._of_sorted(*np.unique(fingerprints, return_counts=True), bits)

    @classmethod
    def merge(cls, filters: Sequence[QuotientFilter]) -> QuotientFilter:
        """Merge filters, summing counts per fingerprint. The result grows by moving remainder bits to the quotient."""
        fingerprints, counts = map(
            np.concatenate, zip(*(qf.entries() for qf in filters))
        )
        # A stable sort detects the presorted runs in its input and merges them.
        order = np.argsort(fingerprints, kind="stable")
        offsets = run_offsets(fingerprints[order])
        bits = filters[0].quotient_bits + filters[0].remainder_bits
        return cls._of_sorted(
            fingerprints[order[offsets[:-1]]],
            segment_sums(counts[order], offsets),
            bits,
        )

    @classmethod
    def _of_sorted(
        cls, fingerprints: np.ndarray, counts: np.ndarray, bits: int
    ) -> QuotientFilter:
        quotient_bits = min(len(fingerprints).bit_length(), bits)
        remainder_bits = bits - quotient_bits
        quotients, remainders = np.divmod(fingerprints, 1 << remainder_bits)
        rank = np.arange(len(fingerprints))
        slots = np.maximum.accumulate(quotients - rank) + rank
        num_slots = slots.max(initial=-1) + 1
        qf = cls(
            quotient_bits,
            remainder_bits,
            np.zeros(1 << quotient_bits, bool),
            np.zeros(num_slots, bool),
            np.zeros(num_slots, np.min_scalar_type((1 << remainder_bits) - 1)),
            np.zeros(num_slots, np.min_scalar_type(counts.max(initial=0))),
        )
        qf.occupied[quotients] = True
        qf.run_ends[slots[run_offsets(quotients)[1:] - 1]] = True
        qf.remainders[slots], qf.counts[slots] = remainders, counts
        return qf

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return fingerprints in ascending order and their counts. The n-th run maps to the n-th occupied quotient."""
        slots = np.flatnonzero(self.counts)
        run_indices = np.searchsorted(np.flatnonzero(self.run_ends), slots)
        quotients = np.flatnonzero(self.occupied)[run_indices]
        fingerprints = quotients << self.remainder_bits | self.remainders[slots].astype(
            np.int64
        )
        return fingerprints, self.counts[slots].astype(np.int64)

    def to_bytes(self) -> bytes:
        widths = (
            self.quotient_bits,
            self.remainder_bits,
            self.remainders.itemsize,
            self.counts.itemsize,
        )
        flags = np.packbits(np.append(self.run_ends, self.occupied))
        return b"".join(
            [
                _HEADER.pack(*widths, len(self.counts)),
                self.remainders,
                self.counts,
                flags,
            ]
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> QuotientFilter:
        quotient_bits, remainder_bits, remainder_bytes, count_bytes, num_slots = (
            _HEADER.unpack_from(data)
        )
        remainders = np.frombuffer(data, f"u{remainder_bytes}", num_slots, _HEADER.size)
        counts = np.frombuffer(
            data, f"u{count_bytes}", num_slots, _HEADER.size + remainders.nbytes
        )
        flags = np.frombuffer(
            data, np.uint8, offset=_HEADER.size + remainders.nbytes + counts.nbytes
        )
        flags = np.unpackbits(flags, count=num_slots + (1 << quotient_bits)).view(bool)
        return cls(
            quotient_bits,
            remainder_bits,
            flags[num_slots:],
            flags[:num_slots],
            remainders,
            counts,
        )
