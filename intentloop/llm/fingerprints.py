"""Text fingerprints and span comparisons based on polynomial prefix hashes.

After one pass over a text, any span can be hashed in constant time. Spans are compared by hash, and
the longest common extension of two texts is found by binary search. Equal spans always have equal
hashes; different spans collide with probability about 2^-62, assuming non-adversarial input.

All public functions return row-wise column expressions that process whole texts of any length.
Positions are zero-based code point offsets, and null texts are treated as empty.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from intentloop.llm.arrays import (
    byte_lengths,
    counts_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
    mix64,
    slice_by_size,
    to_utf8_buffers,
)

# (prime modulus, base) for each of the two polynomial hashes. Both primes are below 2^31.
_HASH_PARAMS = ((2_147_483_647, 1_583_458_089), (2_147_483_629, 1_223_106_847))
_CHUNK_SIZE = 1 << 16

# Prefix lengths whose hashes are stored in a fingerprint: 1 to 7, then four per doubling.
_PREFIX_LENGTHS = [1, 2, 3] + [
    multiplier << shift for shift in range(29) for multiplier in (4, 5, 6, 7)
]
_HEAD_DIGITS, _RUNG_DIGITS = 24, 8

# Content-defined chunking: about one in `_WINDOWS_PER_CUT` windows starts a block. Boundaries
# depend on the window's hash, so an edit does not affect distant boundaries.
_WINDOW, _WINDOWS_PER_CUT = 8, 24

# Each block is encoded as two hex digits for its length and eight for its hash.
_LONGEST_BLOCK, _BLOCK_DIGITS = 255, 10


class _PowerTable:
    """Two-level lookup table of modular powers, indexed by chunk and offset within the chunk."""

    def __init__(self, base: int, prime: int):
        self.prime = prime
        self.within, self.across = self._table(base), self._table(
            pow(base, _CHUNK_SIZE, prime)
        )

    def at(self, exponents: np.ndarray) -> np.ndarray:
        return (
            self.within[exponents % _CHUNK_SIZE]
            * self.across[exponents // _CHUNK_SIZE]
            % self.prime
        )

    def _table(self, base: int) -> np.ndarray:
        table = np.ones(1, np.int64)
        while len(table) < _CHUNK_SIZE:
            table = np.concatenate(
                [table, table * pow(base, len(table), self.prime) % self.prime]
            )
        return table


class _PolynomialHash:
    """Hashes a sequence c as the sum of c[i] * base^i modulo a prime."""

    def __init__(self, prime: int, base: int):
        self.prime = prime
        self.powers = _PowerTable(base, prime)
        self.inverses = _PowerTable(pow(base, -1, prime), prime)

    def prefixes(self, code_points: np.ndarray) -> np.ndarray:
        """Hash every prefix, working in chunks to keep memory use at four bytes per code point."""
        hashes = np.zeros(len(code_points) + 1, np.int32)
        for chunk_idx, start in enumerate(range(0, len(code_points), _CHUNK_SIZE)):
            chunk = code_points[start : start + _CHUNK_SIZE] + 1
            sums = self._reduced(
                np.cumsum(self._reduced(chunk * self.powers.within[: len(chunk)]))
            )
            shifted = sums * self.powers.across[chunk_idx] + hashes[start]
            hashes[start + 1 : start + 1 + _CHUNK_SIZE] = self._reduced(shifted)
        return hashes

    def span(
        self, prefixes: np.ndarray, start: np.ndarray, length: np.ndarray
    ) -> np.ndarray:
        return (
            (prefixes[start + length] - prefixes[start])
            * self.inverses.at(start)
            % self.prime
        )

    def windows(self, prefixes: np.ndarray, start: int, width: int) -> np.ndarray:
        """Hash every sliding window of length `width` that begins in the chunk at `start`."""
        chunk = prefixes[start : start + _CHUNK_SIZE + width].astype(np.int64)
        sums = chunk[width:] - chunk[:-width]
        chunk_aligned = self._reduced(sums * self.inverses.within[: len(sums)])
        return self._reduced(chunk_aligned * self.inverses.across[start // _CHUNK_SIZE])

    def _reduced(self, values: np.ndarray) -> np.ndarray:
        """Reduce modulo the prime. In NumPy, `//` by a constant is several times faster than `%`."""
        return values - values // self.prime * self.prime


class PrefixHashes:
    """Modular prefix hash arrays for a batch of concatenated texts."""

    def __init__(self, texts: pa.Array, polynomials: list[_PolynomialHash]):
        code_points = np.frombuffer(
            str(to_utf8_buffers(texts)[0], "utf-8").encode("utf-32-le"), "<i4"
        )
        self.lengths = pc.utf8_length(texts).fill_null(0).to_numpy().astype(np.int64)
        self.starts = counts_to_offsets(self.lengths)[:-1]
        self.arrays = [
            (polynomial, polynomial.prefixes(code_points)) for polynomial in polynomials
        ]

    def span(self, start, length, rows=slice(None)) -> np.ndarray:
        """Return the position-independent 62-bit hash of one span per selected row."""
        batch_offsets = self.starts[rows] + start
        high, low = (
            polynomial.span(prefixes, batch_offsets, length)
            for polynomial, prefixes in self.arrays
        )
        return high << 31 | low

    def blocks(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split all texts into content-defined blocks and return their starts, lengths and rows."""
        (polynomial, prefixes), total_length = self.arrays[0], int(self.lengths.sum())
        candidates = [np.zeros(0, np.int64)]
        for start in range(0, total_length - _WINDOW + 1, _CHUNK_SIZE):
            hashes = polynomial.windows(prefixes, start, _WINDOW)
            candidates.append(
                start + np.flatnonzero(hashes < polynomial.prime // _WINDOWS_PER_CUT)
            )
        candidates = np.concatenate(candidates)
        candidates = candidates[
            candidates + _WINDOW
            <= (self.starts + self.lengths)[self._rows_at(candidates)]
        ]
        candidates = np.sort(np.concatenate([self.starts, candidates]))
        # Skip candidates too close to the previous one, since very short blocks match by chance.
        boundaries = np.sort(
            np.concatenate(
                [
                    self.starts,
                    candidates[1:][np.diff(candidates) >= _WINDOW],
                    [total_length],
                ]
            )
        )
        block_counts = -(-np.diff(boundaries) // _LONGEST_BLOCK)
        block_starts = (
            np.repeat(boundaries[:-1], block_counts)
            + concat_ranges(0, block_counts) * _LONGEST_BLOCK
        )
        rows = self._rows_at(block_starts)
        return (
            block_starts - self.starts[rows],
            np.diff(block_starts, append=total_length),
            rows,
        )

    def _rows_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, positions, "right") - 1


def fingerprint(text: Column) -> Column:
    """Return a hex string encoding the text's length, full hash, prefix hashes and blocks.

    The blocks cover the whole text, using about one hex digit per three code points.
    """

    def encode_fingerprints(texts: PrefixHashes) -> pa.Array:
        prefix_counts = np.searchsorted(_PREFIX_LENGTHS, texts.lengths, "right")
        offsets = counts_to_offsets(prefix_counts)
        prefix_hashes = texts.span(
            0,
            np.array(_PREFIX_LENGTHS)[concat_ranges(0, prefix_counts)],
            offsets_to_row_indices(offsets),
        )
        prefix_hex = prefix_hashes.astype(">u4").tobytes().hex()
        hex_offsets = (offsets * _RUNG_DIGITS).tolist()
        rows = zip(
            texts.lengths.tolist(),
            texts.span(0, texts.lengths).tolist(),
            hex_offsets,
            hex_offsets[1:],
        )
        headers = (
            f"{length:08x}{text_hash:016x}{prefix_hex[start:stop]}"
            for length, text_hash, start, stop in rows
        )
        return pa.array(
            [header + blocks for header, blocks in zip(headers, _encode_blocks(texts))]
        )

    return _apply_prefix_hash_udf(encode_fingerprints, "string", [text], [])


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return a lower bound on the shared fraction of the longer text, using only fingerprints.

    Blocks match at any position, so an edit affects only nearby blocks. The score is 1 only for
    identical texts and is at least 80% of the fraction covered by their common prefix. Returns null
    if either input is null.
    """
    prefix_lengths = F.expr(f"array(0, {', '.join(map(str, _PREFIX_LENGTHS))})")
    lengths = _parse_hex_prefix(left, 8), _parse_hex_prefix(right, 8)
    min_length = F.least(*lengths)
    max_length = F.greatest(*lengths)

    def extract_blocks(side: Column) -> Column:
        length = _parse_hex_prefix(side, 8).cast("int")
        n_prefixes = (
            F.array_position(
                F.sort_array(F.array_append(prefix_lengths, length + 1)), length + 1
            )
            - 2
        )
        blocks_hex = F.substr(
            side, n_prefixes.cast("int") * _RUNG_DIGITS + _HEAD_DIGITS + 1
        )
        return F.regexp_extract_all(blocks_hex, F.lit(f".{{{_BLOCK_DIGITS}}}"), 0)

    def advance_prefix_search(prefix_idx: Column, step: Column) -> Column:
        position = (prefix_idx + step - 1) * _RUNG_DIGITS + _HEAD_DIGITS + 1
        left_hash, right_hash = (
            side.substr(position, F.lit(_RUNG_DIGITS)) for side in (left, right)
        )
        is_match = (F.get(prefix_lengths, prefix_idx + step) <= min_length) & (
            left_hash == right_hash
        )
        return F.when(is_match, prefix_idx + step).otherwise(prefix_idx)

    steps = F.lit(
        [1 << bit for bit in reversed(range(len(_PREFIX_LENGTHS).bit_length()))]
    )
    common_prefix_length = prefix_lengths[
        F.aggregate(steps, F.lit(0), advance_prefix_search)
    ]
    common_blocks = F.array_intersect(extract_blocks(left), extract_blocks(right))
    common_blocks_length = F.aggregate(
        common_blocks,
        F.lit(0).cast("long"),
        lambda acc, block: acc + _parse_hex_prefix(block, 2),
    )
    similarity = F.try_divide(
        F.least(F.greatest(common_prefix_length, common_blocks_length), max_length - 1),
        max_length,
    )
    return F.when(left == right, 1.0).when(left != right, similarity)


def spans_equal(
    left: Column, left_start: Column, right: Column, right_start: Column, length: Column
) -> Column:
    """Return whether two spans are equal, or null if a start or length is null or out of bounds."""

    def compare_spans(
        left_hashes: PrefixHashes,
        right_hashes: PrefixHashes,
        left_pos,
        right_pos,
        length,
    ) -> pa.Array:
        in_bounds = (length >= 0) & (
            length <= _max_span_length(left_hashes, right_hashes, left_pos, right_pos)
        )
        left_pos = left_pos * in_bounds
        right_pos = right_pos * in_bounds
        length = length * in_bounds
        return pa.array(
            left_hashes.span(left_pos, length) == right_hashes.span(right_pos, length),
            mask=~in_bounds,
        )

    return _apply_prefix_hash_udf(
        compare_spans, "boolean", [left, right], [left_start, right_start, length]
    )


def common_extension(
    left: Column, left_start: Column, right: Column, right_start: Column
) -> Column:
    """Return the length in code points of the longest common extension from the given starts.

    Returns null if either start is null or out of bounds.
    """

    def find_match_length(
        left_hashes: PrefixHashes, right_hashes: PrefixHashes, left_pos, right_pos
    ) -> pa.Array:
        max_length = _max_span_length(left_hashes, right_hashes, left_pos, right_pos)
        in_bounds = max_length >= 0
        left_pos = left_pos * in_bounds
        right_pos = right_pos * in_bounds
        low = np.zeros_like(max_length)
        high = max_length * in_bounds
        while (low < high).any():
            middle = (low + high + 1) // 2
            is_match = left_hashes.span(left_pos, middle) == right_hashes.span(
                right_pos, middle
            )
            low = np.where(is_match, middle, low)
            high = np.where(is_match, high, middle - 1)
        return pa.array(low, mask=~in_bounds)

    return _apply_prefix_hash_udf(
        find_match_length, "long", [left, right], [left_start, right_start]
    )


def _encode_blocks(texts: PrefixHashes) -> list[str]:
    """Hex-encode each text's blocks, numbering duplicates so they intersect as a multiset."""
    starts, lengths, rows = texts.blocks()
    hashes = mix64(texts.span(starts, lengths, rows))
    order = np.argsort(hashes, kind="stable")
    hashes[order] += concat_ranges(0, np.diff(run_offsets((hashes + rows)[order])))
    packed = (
        (lengths << 32 | hashes & 0xFFFFFFFF)
        .astype(">u8")
        .view(np.uint8)
        .reshape(-1, 8)
    )
    blocks_hex = packed[:, -_BLOCK_DIGITS // 2 :].tobytes().hex()
    hex_offsets = (
        np.searchsorted(rows, np.arange(len(texts.lengths) + 1)) * _BLOCK_DIGITS
    ).tolist()
    return [blocks_hex[start:stop] for start, stop in zip(hex_offsets, hex_offsets[1:])]


def _parse_hex_prefix(hex_string: Column, n_digits: int) -> Column:
    return F.conv(hex_string.substr(1, n_digits), 16, 10).cast("long")


def _max_span_length(
    left: PrefixHashes, right: PrefixHashes, left_pos, right_pos
) -> np.ndarray:
    """Return the longest span length that fits both texts; negative if a start is out of bounds."""
    max_length = np.minimum(left.lengths - left_pos, right.lengths - right_pos)
    return np.where((left_pos < 0) | (right_pos < 0), -1, max_length)


def _apply_prefix_hash_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    text_cols: list[Column],
    numeric_cols: list[Column],
) -> Column:
    """Apply `func` to the texts' prefix hashes and the numeric columns, one slice at a time."""
    n_text_cols = len(text_cols)

    def process_batch(*columns: pa.Array) -> pa.Array:
        polynomials = [_PolynomialHash(*params) for params in _HASH_PARAMS]
        results = []
        for rows in slice_by_size(sum(map(byte_lengths, columns[:n_text_cols]))):
            hashes = [
                PrefixHashes(column[rows], polynomials)
                for column in columns[:n_text_cols]
            ]
            values = [
                column[rows].fill_null(-1).to_numpy()
                for column in columns[n_text_cols:]
            ]
            results.append(func(*hashes, *values))
        return pa.concat_arrays(results)

    arguments = [column.cast("string") for column in text_cols] + [
        column.cast("long") for column in numeric_cols
    ]
    return F.arrow_udf(process_batch, return_type)(*arguments)
