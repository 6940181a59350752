"""Edit distance threshold checks for pairs of whole texts, measured in code points.

Results always agree with the exact Levenshtein distance. Two linear-time bounds resolve most pairs:
q-grams of one text that are missing from the other give a lower bound, and any alignment gives an upper
bound. The remaining pairs are aligned in vectorized batches, thousands per array operation.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import cache, reduce
from operator import iand
from os.path import commonprefix

import numpy as np

from starloom.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    runs,
    slice_by_size,
    concat_ranges,
)

# Long q-grams discriminate between long texts; short ones give a tighter bound when texts share a passage.
_QGRAM_SIZES = (7, 4)
_NUM_ZONES = 32
_SKETCH_CHARS = 5
_SKETCH_BITS = 1 << 13
_ANCHOR_CHARS = 16
_MAX_SKIP_CHARS = 128
_COLUMNS_PER_BATCH = 128
_WORD_BITS = 64
_CHARS_PER_BATCH = 1 << 25
# Computing the bounds pays off when a text is this long, or is compared with this many others.
_LONG_TEXT_CHARS = 4096
_ONE_TO_MANY_THRESHOLD = 24
# One vectorized pass over a batch takes about as long as aligning this many pairs individually.
_VECTORIZED_COST = 20


def build_edit_distance_matcher(
    texts: Sequence[str], max_edit_ratio: float
) -> Callable[[np.ndarray | int, np.ndarray], np.ndarray]:
    """Build a function that checks which pairs of `texts` are within the edit distance threshold.

    The threshold is `max_edit_ratio` times the length of the longer text. The function takes the left
    and right row indices of the pairs. A scalar left index is broadcast to every pair.
    """
    lengths = np.array([len(text) for text in texts])
    # Within the threshold, edits shift a q-gram by at most `max_edit_ratio` of the text length.
    zone_adjacency = np.abs(
        np.subtract.outer(np.arange(_NUM_ZONES), np.arange(_NUM_ZONES))
    ) <= math.ceil(max_edit_ratio * _NUM_ZONES)
    nearby_zone_masks = (zone_adjacency @ (1 << np.arange(_NUM_ZONES))).astype(
        np.uint32
    )
    sketches = np.empty((len(texts), _SKETCH_BITS // _WORD_BITS), np.uint64)
    has_sketch = np.zeros(len(texts), bool)

    def count_missing_sketch_bits(left_row: int, right_rows: np.ndarray) -> np.ndarray:
        """Compute a looser bound than `count_missing_qgrams`, ignoring positions, in a few bitset operations per pair."""
        for row in right_rows[~has_sketch[right_rows]].tolist():
            sketches[row], has_sketch[row] = (
                _build_sketch(texts[row], stride=_SKETCH_CHARS),
                True,
            )
        missing = sketches.take(right_rows, axis=0)
        missing &= ~_build_sketch(texts[left_row], stride=1)
        return np.bitwise_count(missing).sum(axis=1, dtype=np.uint16)

    @cache
    def get_disjoint_qgrams(row: int, qgram_size: int) -> np.ndarray:
        hashes, zones = _hash_qgrams(texts[row], qgram_size, stride=qgram_size)
        return np.stack([hashes, nearby_zone_masks[zones]], axis=1)

    def count_missing_qgrams(
        left_row: int, right_rows: np.ndarray, qgram_size: int
    ) -> np.ndarray:
        """Compute a lower bound on the distance: each disjoint q-gram with no nearby match needs its own edit."""
        hashes, zones = _hash_qgrams(texts[left_row], qgram_size, stride=1)
        zones_by_hash = np.zeros(1 << 16, np.uint32)
        np.bitwise_or.at(zones_by_hash, hashes, (1 << zones).astype(np.uint32))
        right_hashes, allowed_zones = np.concatenate(
            [get_disjoint_qgrams(row, qgram_size) for row in right_rows.tolist()]
        ).T
        missing = np.flatnonzero(zones_by_hash.take(right_hashes) & allowed_zones == 0)
        return np.diff(
            missing.searchsorted(sizes_to_offsets(lengths[right_rows] // qgram_size))
        )

    def match_pairs(left_rows: np.ndarray | int, right_rows: np.ndarray) -> np.ndarray:
        left_rows = np.broadcast_to(left_rows, right_rows.shape)
        max_lengths = np.maximum(lengths[left_rows], lengths[right_rows])
        max_edits = (max_edit_ratio * max_lengths).astype(np.int64)
        is_match = np.abs(lengths[right_rows] - lengths[left_rows]) <= max_edits
        candidates = np.flatnonzero(is_match)
        for run in runs(left_rows[candidates]):
            idx = candidates[run]
            if idx.size >= _ONE_TO_MANY_THRESHOLD:
                is_match[idx] = (
                    count_missing_sketch_bits(left_rows[idx[0]], right_rows[idx])
                    <= max_edits[idx]
                )
                idx = idx[is_match[idx]]
            for qgram_size in _QGRAM_SIZES:
                if (
                    idx.size >= _ONE_TO_MANY_THRESHOLD
                    or idx.size
                    and max_lengths[idx[0]] >= _LONG_TEXT_CHARS
                ):
                    is_match[idx] = (
                        count_missing_qgrams(
                            left_rows[idx[0]], right_rows[idx], qgram_size
                        )
                        <= max_edits[idx]
                    )
                    idx = idx[is_match[idx]]
        unresolved = is_match.copy()
        for idx in np.flatnonzero(is_match & (max_lengths >= _LONG_TEXT_CHARS)):
            unresolved[idx] = (
                _estimate_anchored_edits(
                    texts[left_rows[idx]], texts[right_rows[idx]], int(max_edits[idx])
                )
                > max_edits[idx]
            )
        pending = np.flatnonzero(unresolved)
        pending = pending[np.argsort(-max_lengths[pending], kind="stable")]
        num_unbatched = np.argmin(
            sizes_to_offsets(max_lengths[pending])
            + _VECTORIZED_COST * np.append(max_lengths[pending], 0)
        )
        for idx in pending[:num_unbatched]:
            is_match[idx] = (
                _distance(
                    texts[left_rows[idx]], texts[right_rows[idx]], int(max_edits[idx])
                )
                <= max_edits[idx]
            )
        for batch in slice_by_size(
            max_lengths[pending[num_unbatched:]] + _LONG_TEXT_CHARS, _CHARS_PER_BATCH
        ):
            idx = pending[num_unbatched:][batch]
            is_match[idx] = _check_pairs_within_distance(
                texts, np.stack([left_rows[idx], right_rows[idx]]), max_edits[idx]
            )
        return is_match

    return match_pairs


def _hash_qgrams(
    text: str, qgram_size: int, stride: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 16-bit hash and start zone (position bucket) of the q-gram at every `stride`-th character."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    starts = np.arange(0, len(text) - qgram_size + 1, stride)
    hashes = np.zeros(len(starts), np.uint32)
    for offset in range(qgram_size):
        hashes = (hashes + code_points[offset::stride][: len(starts)]) * (
            GOLDEN_GAMMA >> 32
        )
    return hashes >> 16, starts * _NUM_ZONES // max(len(text), 1)


def _build_sketch(text: str, stride: int) -> np.ndarray:
    """Build a bitset of the q-gram hashes at every `stride`-th character."""
    bits = np.zeros(_SKETCH_BITS, bool)
    bits[_hash_qgrams(text, _SKETCH_CHARS, stride)[0] % _SKETCH_BITS] = True
    return np.packbits(bits).view(np.uint64)


def _estimate_anchored_edits(left: str, right: str, max_edits: int) -> int:
    """Compute an upper bound on the edit distance by greedily aligning exact matches from left to right.

    Exits early with a value above `max_edits` if the alignment exceeds that threshold, or if more than
    `max_edits` consecutive characters are unmatched.
    """
    edits = pos = left_end = right_end = 0
    while pos + _ANCHOR_CHARS <= len(left):
        match_pos = right.find(
            left[pos : pos + _ANCHOR_CHARS],
            right_end,
            right_end + 3 * (pos - left_end + _ANCHOR_CHARS),
        )
        if match_pos < 0:
            pos += _ANCHOR_CHARS
            if pos - left_end > max_edits:
                return max_edits + 1
            continue
        if pos > left_end or match_pos > right_end:
            edits += _distance(
                left[left_end:pos], right[right_end:match_pos], max_edits - edits
            )
            if edits > max_edits:
                return edits
        pos = pos + _ANCHOR_CHARS
        right_end = match_pos + _ANCHOR_CHARS
        while pos + _MAX_SKIP_CHARS <= len(left) and right.startswith(
            left[pos : pos + _MAX_SKIP_CHARS], right_end
        ):
            pos = pos + _MAX_SKIP_CHARS
            right_end = right_end + _MAX_SKIP_CHARS
        left_end = pos
    return edits + _distance(left[left_end:], right[right_end:], max_edits - edits)


def _distance(left: str, right: str, max_edits: int) -> int:
    """Return the edit distance if it is at most `max_edits`, otherwise some value above `max_edits`.

    Uses the bit-parallel algorithm of Myers (JACM 1999), which stores each column of the DP matrix as
    bit vectors of positive (`vp`) and negative (`vn`) vertical deltas. Values never decrease along a
    diagonal, so the diagonal ending in the last cell allows an early exit. As in Ukkonen (1985), the
    vectors cover only the band of rows that an alignment within `max_edits` can pass through.
    """
    for _ in range(2):
        prefix_length = len(commonprefix([left, right]))
        left = left[prefix_length:][::-1]
        right = right[prefix_length:][::-1]
    shorter, longer = sorted((left, right), key=len)
    length_diff = len(longer) - len(shorter)
    if length_diff > max_edits or not shorter:
        return length_diff
    band_margin = (max_edits - length_diff) // 2
    char_masks: dict[str, int] = {}
    vp = vn = top = bottom = edits_at_top = 0
    for start in range(0, len(shorter), _COLUMNS_PER_BATCH):
        end = min(start + _COLUMNS_PER_BATCH, len(shorter))
        if (shift := start - band_margin - top) > 0:
            edits_at_top += _sum_vertical_deltas(vp, vn, shift)
            vp = vp >> shift
            vn = vn >> shift
            top = top + shift
            char_masks = {
                char: shifted
                for char, bits in char_masks.items()
                if (shifted := bits >> shift)
            }
        new_bottom = min(end + length_diff + band_margin, len(longer))
        for pos, char in enumerate(longer[bottom:new_bottom], bottom - top):
            char_masks[char] = char_masks.get(char, 0) | 1 << pos
        band_mask = (1 << new_bottom - top) - 1
        vp = vp | band_mask >> bottom - top << bottom - top
        bottom = new_bottom
        for char in shorter[start:end]:
            xv = char_masks.get(char, 0) | vn
            d0 = ((xv & vp) + vp ^ vp | xv) & band_mask
            hp = (vn | band_mask ^ (d0 | vp)) << 1 | 1
            vp = ((d0 & vp) << 1 | band_mask ^ (d0 | hp)) & band_mask
            vn = hp & d0
        edits_at_top += end - start
        edits = edits_at_top + _sum_vertical_deltas(vp, vn, end + length_diff - top)
        if edits > max_edits:
            break
    return edits


def _sum_vertical_deltas(vp: int, vn: int, num_rows: int) -> int:
    """Sum the vertical deltas over the first `num_rows` rows of a DP matrix column."""
    mask = (1 << num_rows) - 1
    return (vp & mask).bit_count() - (vn & mask).bit_count()


def _check_pairs_within_distance(
    texts: Sequence[str], pairs: np.ndarray, max_edits: np.ndarray
) -> np.ndarray:
    """Check whether the two texts in each column of `pairs` are within that pair's `max_edits`.

    Each DP matrix is split into square tiles one machine word wide. A tile depends only on the edges of
    the tiles above and to its left, so the bands of all matrices are filled one anti-diagonal at a time.
    """
    rows, pairs = np.unique(pairs, return_inverse=True)
    lengths = np.array([len(texts[row]) for row in rows.tolist()])
    blocks, block_offsets = _encode_blocks([texts[row] for row in rows.tolist()])
    shorter, longer = np.where(
        lengths[pairs[0]] <= lengths[pairs[1]], pairs, pairs[::-1]
    )
    length_diff = lengths[longer] - lengths[shorter]
    width = lengths[shorter] // _WORD_BITS + 1
    shorter = block_offsets[shorter]
    longer = block_offsets[longer]
    to_trim = np.arange(len(max_edits))
    while (
        to_trim := to_trim[
            (width[to_trim] > 1)
            & (blocks[shorter[to_trim]] == blocks[longer[to_trim]]).all(axis=1)
        ]
    ).size:
        shorter[to_trim], longer[to_trim], width[to_trim] = (
            shorter[to_trim] + 1,
            longer[to_trim] + 1,
            width[to_trim] - 1,
        )
    band_margin = (max_edits - length_diff) // 2
    diagonal_offset, band_above, band_below = (
        -(-cells // _WORD_BITS)
        for cells in (
            length_diff,
            band_margin,
            np.maximum(length_diff + band_margin, 1),
        )
    )
    height = width + diagonal_offset
    diagonal_mask = ~np.uint64(0) >> (-length_diff % _WORD_BITS).astype(np.uint64)
    # Track the latest edge of each tile row and column: positive deltas, negative deltas and start value.
    edge_offsets = sizes_to_offsets(height)
    left_edges, top_edges = np.full((2, 3, edge_offsets[-1]), ~np.uint64(0))
    left_edges[1] = top_edges[1] = top_edges[2, edge_offsets[:-1]] = 0
    is_match = np.zeros(len(max_edits), bool)
    unresolved = np.ones(len(max_edits), bool)
    antidiagonal = 0
    while (pair := np.flatnonzero(unresolved)).size:
        first_column = np.maximum(
            (antidiagonal - band_below[pair] + 1) // 2, antidiagonal - height[pair] + 1
        ).clip(0)
        num_tiles = (
            np.minimum((antidiagonal + band_above[pair]) // 2, width[pair] - 1).clip(
                max=antidiagonal
            )
            + 1
            - first_column
        )
        pair = np.repeat(pair, num_tiles)
        column = concat_ranges(first_column, num_tiles)
        row = antidiagonal - column
        left_edge = left_edges.take(edge_offsets[pair] + row, axis=1)
        top_edge = top_edges.take(edge_offsets[pair] + column, axis=1)
        corner = np.minimum(left_edge[2], top_edge[2])
        left_edge[2], top_edge[2] = _apply_edge_deltas(
            corner, top_edge[:2]
        ), _apply_edge_deltas(corner, left_edge[:2])
        _update_tile_deltas(
            _build_match_masks(blocks, longer[pair] + row, shorter[pair] + column),
            left_edge[:2],
            top_edge[:2],
        )
        (
            left_edges[:, edge_offsets[pair] + row],
            top_edges[:, edge_offsets[pair] + column],
        ) = (left_edge, top_edge)
        on_diagonal = row - column == diagonal_offset[pair]
        pair = pair[on_diagonal]
        column = column[on_diagonal]
        left_edge = left_edge[:, on_diagonal]
        is_match[pair] = (
            _apply_edge_deltas(left_edge[2], left_edge[:2] & diagonal_mask[pair])
            <= max_edits[pair]
        )
        unresolved[pair] = is_match[pair] & (column + 1 < width[pair])
        antidiagonal += 1
    return is_match


def _encode_blocks(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return blocks of dictionary-encoded characters and per-text offsets. Equal padding preserves distances."""
    block_counts = [len(text) // _WORD_BITS + 2 for text in texts]
    padded = "".join(
        text.ljust(count * _WORD_BITS) for text, count in zip(texts, block_counts)
    )
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    seen = np.zeros(code_points.max() + 1, bool)
    seen[code_points] = True
    codes = np.cumsum(seen) - 1
    return codes.astype(np.min_scalar_type(codes[-1]))[code_points].reshape(
        -1, _WORD_BITS
    ), sizes_to_offsets(np.array(block_counts))


def _build_match_masks(
    blocks: np.ndarray, row_blocks: np.ndarray, column_blocks: np.ndarray
) -> np.ndarray:
    """For each character in `column_blocks`, build a bitmask of its positions in the paired row block.

    Codes are matched one byte at a time, which keeps the lookup tables small for any alphabet size.
    """
    row_blocks, inverse = np.unique(row_blocks, return_inverse=True)
    row_codes = np.ascontiguousarray(blocks[row_blocks].T)
    column_codes = np.ascontiguousarray(blocks[column_blocks].T)
    byte_masks = []
    for row_bytes, column_bytes in zip(
        *(
            np.moveaxis(codes[..., None].view(np.uint8), -1, 0)
            for codes in (row_codes, column_codes)
        )
    ):
        alphabet_size = int(max(row_bytes.max(), column_bytes.max())) + 1
        mask_table = np.zeros(len(row_blocks) * alphabet_size, np.uint64)
        starts = np.arange(len(row_blocks)) * alphabet_size
        for pos, codes in enumerate(row_bytes):
            mask_table[starts + codes] |= 1 << pos
        byte_masks.append(mask_table.take(starts[inverse] + column_bytes))
    return reduce(iand, byte_masks)


def _update_tile_deltas(
    match_masks: np.ndarray, left_edge: np.ndarray, top_edge: np.ndarray
) -> None:
    """Overwrite each tile's left and top edge deltas in place with those of its right and bottom edges."""
    vp, vn = left_edge
    hp, hn = horizontal_deltas = np.empty_like(top_edge)
    for eq in match_masks:
        carry_in = top_edge >> _WORD_BITS - 1
        xv = eq | vn
        eq |= carry_in[1]
        xh = (eq & vp) + vp ^ vp | eq
        np.bitwise_or(vn, ~(xh | vp), out=hp)
        np.bitwise_and(xh, vp, out=hn)
        top_edge += top_edge
        top_edge |= horizontal_deltas >> _WORD_BITS - 1
        horizontal_deltas += horizontal_deltas
        horizontal_deltas |= carry_in
        np.bitwise_or(hn, ~(xv | hp), out=vp)
        np.bitwise_and(hp, xv, out=vn)


def _apply_edge_deltas(start_value: np.ndarray, deltas: np.ndarray) -> np.ndarray:
    return start_value + np.bitwise_count(deltas[0]) - np.bitwise_count(deltas[1])
