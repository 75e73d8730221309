"""One-permutation MinHash document fingerprints, using only built-in functions and no shuffle.

Each shingle is hashed once. The hash's top bits select a bin, and each bin keeps its minimum hash
(Li, Owen and Zhang, 2012). An empty bin copies the first non-empty bin on a probe sequence shared
by all documents (optimal densification; Shrivastava, 2017). Only a few low-order bits of each bin
are stored, and the similarity estimate is corrected for chance collisions (b-bit MinHash; Li and
König, 2010).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    bit_count,
    coalesce,
    get,
    greatest,
    lit,
    lower,
    lpad,
    map_from_arrays,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

from quaytally.llm.columns import bind_once, text_of, split_words

_QUICK_PROBES = 4


@dataclass(frozen=True)
class MinHashScheme:
    """MinHash parameters: words per shingle, number of bins, and bits stored per bin.

    `bins` and `bits` must be powers of two.
    """

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4

    def __post_init__(self) -> None:
        are_powers_of_two = self.bins.bit_count() == self.bits.bit_count() == 1
        if not are_powers_of_two or self.bits > 32 or self.bins * self.bits < 64:
            raise ValueError(
                "Bins and bits (32 at most) must be powers of two that fill 64 bits."
            )

    def fingerprint(self, text: Column) -> Column:
        """Compute the fingerprint of a non-null text, bit-packed into an array of longs."""
        word_hashes = transform(split_words(lower(text)), lambda word: xxhash64(word))
        minima = bind_once(
            sort_array(bind_once(word_hashes, self._shingles)), self._bin_minima
        )
        return bind_once(bind_once(minima, self._by_bin), self._packed)

    def similarity(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity (0 to 1) from two fingerprints; null if either is null."""
        low_bit_mask = sum(1 << offset for offset in range(0, 64, self.bits))
        low_bit_mask -= (low_bit_mask >> 63) << 64

        def count_mismatched_bins(a: Column, b: Column) -> Column:
            mismatch_bits = xor_bits = a.bitwiseXOR(b)
            for shift in range(1, self.bits):
                mismatch_bits = mismatch_bits.bitwiseOR(
                    shiftrightunsigned(xor_bits, shift)
                )
            return bit_count(mismatch_bits.bitwiseAND(lit(low_bit_mask).cast("long")))

        mismatch_counts = zip_with(left, right, count_mismatched_bins)
        total_mismatches = aggregate(mismatch_counts, lit(0), lambda acc, x: acc + x)
        estimate = 1 - total_mismatches / (self.bins * (1 - 2.0**-self.bits))
        return bind_once(estimate, lambda value: when(value < 0, 0.0).otherwise(value))

    def _shingles(self, word_hashes: Column) -> Column:
        """Hash each shingle. A short or empty text yields one shingle, as xxhash64 skips nulls."""
        starts = sequence(
            lit(0), greatest(size(word_hashes) - self.shingle_words, lit(0))
        )
        offsets = range(self.shingle_words)
        return transform(
            starts, lambda i: xxhash64(*(get(word_hashes, i + n) for n in offsets))
        )

    def _bin(self, shingle: Column) -> Column:
        return shiftrightunsigned(shingle, 65 - self.bins.bit_length()).cast("int")

    def _bin_minima(self, sorted_hashes: Column) -> Column:
        return F.filter(
            sorted_hashes,
            lambda x, i: ~self._bin(x).eqNullSafe(self._bin(get(sorted_hashes, i - 1))),
        )

    def _by_bin(self, minima: Column) -> Column:
        """Return an array of the minimum hashes indexed by bin, with null for empty bins."""
        lookup = map_from_arrays(
            transform(minima, lambda value: self._bin(value)), minima
        )
        return bind_once(
            lookup,
            lambda bin_map: transform(_index_array(self.bins), lambda i: bin_map[i]),
        )

    def _densified(self, bins: Column, bin_index: Column) -> Column:
        """Return a bin's value, filling an empty bin from the first non-empty bin it probes.

        The stride is odd, so the probe sequence covers every bin.
        """

        def find_first_non_empty(seed: Column) -> Column:
            def probe(attempt: Column | int) -> Column:
                stride = shiftright(seed, 24).bitwiseOR(1)
                return bins[
                    (seed + stride * attempt).bitwiseAND(self.bins - 1).cast("int")
                ]

            def probe_up_to(max_attempts: int) -> Column:
                return get(
                    array_compact(transform(_index_array(max_attempts), probe)), 0
                )

            # Try longer and longer prefixes of the sequence, as array functions can't exit early.
            quick_probes = map(probe, range(_QUICK_PROBES))
            return coalesce(
                *quick_probes, probe_up_to(_QUICK_PROBES**2), probe_up_to(self.bins)
            )

        seed = shiftrightunsigned(xxhash64(bin_index), 16)
        # Rehash copied values with the bin index. Otherwise all copies of a value would collide
        # together, and one in 2^bits pairs of very short texts would appear identical.
        return coalesce(
            bins[bin_index], xxhash64(bind_once(seed, find_first_non_empty), bin_index)
        )

    def _packed(self, bins: Column) -> Column:
        bins_per_long = 64 // self.bits

        def pack_long(long_index: Column) -> Column:
            def append_bin(acc: Column, offset: Column) -> Column:
                value = self._densified(bins, long_index * bins_per_long + offset)
                return shiftleft(acc, self.bits).bitwiseOR(
                    value.bitwiseAND(2**self.bits - 1)
                )

            return aggregate(
                _index_array(bins_per_long), lit(0).cast("long"), append_bin
            )

        return transform(_index_array(self.bins // bins_per_long), pack_long)


def add_fingerprints(
    docs: DataFrame,
    scheme: MinHashScheme = MinHashScheme(),
    *,
    text_col: str = "text",
    fingerprint_col: str = "fingerprint",
) -> DataFrame:
    """Add a fingerprint of each full text, normalizing case and whitespace.

    The fingerprint depends only on the text, so equal texts have equal fingerprints. Null is
    treated as empty, and texts with no words match only each other. Runtime is O(n log n) in the
    number of words. An existing `fingerprint_col` column is overwritten.
    """
    return docs.withColumn(fingerprint_col, scheme.fingerprint(text_of(text_col)))


def fingerprint_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    hex_chunks = transform(fingerprint, lambda packed: lpad(F.hex(packed), 16, "0"))
    return lower(array_join(hex_chunks, ""))


def _index_array(length: int) -> Column:
    return sequence(lit(0), lit(length - 1))
