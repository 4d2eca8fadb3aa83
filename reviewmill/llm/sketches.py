"""Shingle sets, bottom-k sketches, and similarity matching within a bounded block of sets.

Based on Broder, "On the resemblance and containment of documents" (1997). A sketch is the k smallest hashes of a set
under one hash function. The k smallest hashes across two sketches are a random sample of the union of their sets, so
the number of those that appear in both sketches estimates the Jaccard similarity.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    greatest,
    lit,
    sequence,
    sort_array,
    transform,
    when,
    xxhash64,
)

from reviewmill.llm.expressions import let, elements_at_offsets, extract_words

# Sets at least this many times the sketch size are treated as infinite, which is a conservative approximation.
_LARGE_SET = 4
_INFINITE_SET = 10**12


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts are similar if their sets of `shingle_words`-word shingles have a Jaccard index of `percent` or more.

    Sketches of `sketch_size` hashes select candidate pairs for exact comparison. The false negative rate is at most
    `miss_rate` at the threshold, drops steeply above it, and is zero if the union fits in a sketch.
    """

    shingle_words: int = 5
    percent: int = 75
    sketch_size: int = 64
    miss_rate: float = 1e-6

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the threshold must lie between 1 and 100 percent"
            )
        if (1 - self.percent / 100) ** self.sketch_size > self.miss_rate:
            raise ValueError("the sketch is too small for this threshold and miss rate")

    def shingles(self, text: Column | str) -> Column:
        """Return the sorted 64-bit hashes of a text's distinct shingles.

        A text with fewer than `shingle_words` words yields one shingle, or none if it has no words.
        """

        def hash_shingles(words: Column) -> Column:
            starts = sequence(
                lit(0), greatest(F.size(words) - self.shingle_words, lit(0))
            )
            hashes = transform(
                starts,
                lambda start: xxhash64(
                    *elements_at_offsets(words, start, range(self.shingle_words))
                ),
            )
            return when(F.size(words) > 0, hashes).otherwise(array())

        return sort_array(array_distinct(let(extract_words(text), hash_shingles)))

    def _certain_overlap(self, union_size: int) -> int:
        """Return the sketch overlap that sets at the threshold reach with probability at least 1 - `miss_rate`."""
        sample_size = min(self.sketch_size, union_size)
        intersection_size = -(-union_size * self.percent // 100)
        combinations = (
            math.comb(intersection_size, hits)
            * math.comb(union_size - intersection_size, sample_size - hits)
            for hits in range(sample_size + 1)
        )
        return sum(
            cumulative / math.comb(union_size, sample_size) <= self.miss_rate
            for cumulative in accumulate(combinations)
        )

    def required_overlaps(self) -> list[int]:
        """Return the minimum sketch overlap for a candidate pair, by set size. The last entry covers larger sets."""
        size_limit = _LARGE_SET * self.sketch_size
        overlap_by_union_size = [
            self._certain_overlap(union_size)
            for union_size in (*range(size_limit), _INFINITE_SET)
        ]
        return [
            min(overlap_by_union_size[size : size * 100 // self.percent + 1])
            for size in range(size_limit + 1)
        ]


class ShingleBlock:
    """An in-memory block of shingle sets, with an inverted index of their sketches and connected component labels.

    Sets with the same label are in the same component. Only edges that merge two components are reported, so there are
    fewer edges than sets regardless of how many pairs are similar.
    """

    def __init__(
        self,
        labels: np.ndarray,
        sets: Sequence[np.ndarray],
        similarity: SimilarityConfig,
        required: Sequence[int],
    ):
        self._labels = np.array(labels)
        self._sets = sets
        self._similarity = similarity
        self._required = np.array(required)
        self._sizes = np.array([len(shingles) for shingles in sets])
        self._shingles, shingle_ids = np.unique(
            np.concatenate(sets), return_inverse=True
        )
        self._numbered = np.split(
            shingle_ids.astype(np.int32), np.cumsum(self._sizes)[:-1]
        )

        sketches = [shingles[: similarity.sketch_size] for shingles in sets]
        order = np.argsort(hashes := np.concatenate(sketches))
        self._listed_values = hashes[order]
        self._listed_residents = np.repeat(
            np.arange(len(sets)), [len(sketch) for sketch in sketches]
        )[order]
        self._listed_ranks = np.concatenate(
            [np.arange(1, len(sketch) + 1, dtype=np.int16) for sketch in sketches]
        )[order]

    def _overlaps(self, sketch: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Count the hashes each candidate shares with `sketch` within the bottom-k sketch of their union."""
        starts, ends = (
            np.searchsorted(self._listed_values, sketch, side)
            for side in ("left", "right")
        )
        lengths = ends - starts
        postings = np.repeat(ends - np.cumsum(lengths), lengths) + np.arange(
            lengths.sum()
        )
        candidate_ranks = np.zeros((len(self._sets), len(sketch)), np.int16)
        query_positions = np.repeat(np.arange(len(sketch)), lengths)
        candidate_ranks[self._listed_residents[postings], query_positions] = (
            self._listed_ranks[postings]
        )
        candidate_ranks = candidate_ranks[candidates]
        is_shared = candidate_ranks > 0
        # A shared hash's rank in the union is its rank in the candidate plus the smaller hashes found only in `sketch`.
        rank_in_union = candidate_ranks + np.cumsum(~is_shared, axis=1, dtype=np.int16)
        return np.count_nonzero(
            is_shared & (rank_in_union <= self._similarity.sketch_size), axis=1
        )

    def _confirmed(self, shingles: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return the `candidates` whose exact Jaccard similarity to `shingles` meets the threshold."""
        positions = np.searchsorted(self._shingles, shingles).clip(
            max=len(self._shingles) - 1
        )
        in_query = np.zeros(len(self._shingles), bool)
        in_query[positions[self._shingles[positions] == shingles]] = True
        sizes = self._sizes[candidates]
        shingle_ids = np.concatenate([self._numbered[index] for index in candidates])
        intersection_sizes = np.add.reduceat(
            in_query.take(shingle_ids), np.cumsum(sizes) - sizes, dtype=np.int64
        )
        return candidates[
            100 * intersection_sizes
            >= self._similarity.percent * (len(shingles) + sizes - intersection_sizes)
        ]

    def link(
        self, label: int, shingles: np.ndarray, among: int | None = None
    ) -> set[tuple[int, int]]:
        """Link a set to its matches in the first `among` sets (default: all) and return the merged label pairs."""
        sizes = self._sizes[:among]
        percent = self._similarity.percent
        passes_size_filter = 100 * np.minimum(
            sizes, len(shingles)
        ) >= percent * np.maximum(sizes, len(shingles))
        candidates = np.flatnonzero(
            passes_size_filter & (self._labels[:among] != label)
        )
        if not len(candidates):
            return set()
        overlaps = self._overlaps(shingles[: self._similarity.sketch_size], candidates)
        has_min_overlap = overlaps >= self._required.take(
            np.maximum(sizes[candidates], len(shingles)), mode="clip"
        )
        ranked_candidates = candidates[has_min_overlap][
            np.argsort(-overlaps[has_min_overlap])
        ]
        # Verify the top candidate first: if it matches, most others are usually in its component and can be skipped.
        merged_labels = [label]
        for batch in (ranked_candidates[:1], ranked_candidates[1:]):
            if len(batch := batch[self._labels[batch] != merged_labels[-1]]):
                merged_labels += set(
                    self._labels[self._confirmed(shingles, batch)].tolist()
                )
        min_label = min(merged_labels)
        self._labels[np.isin(self._labels, merged_labels)] = min_label
        return {(min_label, other) for other in merged_labels if other != min_label}

    def link_residents(self) -> set[tuple[int, int]]:
        """Link all similar sets in the block and return (minimum component label, old label) for each changed label."""
        old_labels = self._labels.tolist()
        for index, shingles in enumerate(self._sets):
            self.link(int(self._labels[index]), shingles, among=index)
        return {
            (new, old)
            for new, old in zip(self._labels.tolist(), old_labels)
            if new != old
        }


def _parity_word_count(shingles: int) -> int:
    """Return the parity bitmap's size in 64-bit words: a power of two that gives each shingle 8 to 16 bits."""
    return 1 << (max(shingles - 1, 0) // 8).bit_length()


def parity_bitmap(shingles: np.ndarray) -> bytes:
    """Build a bitmap in which bit i is set if an odd number of shingle hashes equal i modulo the bitmap width.

    A shingle shared by two sets flips the same bit in both bitmaps, so their Hamming distance is at most the size of
    the sets' symmetric difference (Sandes, Teodoro and Melo, "Bitmap filter", 2020). Pruning pairs by bitmap therefore
    causes no false negatives.
    """
    bits = np.zeros(64 * _parity_word_count(len(shingles)), np.uint8)
    np.bitwise_xor.at(bits, shingles & (len(bits) - 1), 1)
    return np.packbits(bits).tobytes()


class ParityFilter:
    """A candidate filter that stores only each set's label, size and parity bitmap."""

    def __init__(
        self,
        labels: np.ndarray,
        sizes: np.ndarray,
        bitmaps: Sequence[bytes],
        similarity: SimilarityConfig,
    ):
        order = np.argsort(sizes)
        self._places = order
        self._labels = labels[order]
        self._sizes = sizes[order]
        self._percent = similarity.percent
        self._bitmaps = [bitmaps[index] for index in order]
        self._by_width: dict[int, np.ndarray] = {}

    @staticmethod
    def _folded(bitmap: bytes, word_count: int) -> np.ndarray:
        return np.bitwise_xor.reduce(
            np.frombuffer(bitmap, np.uint64).reshape(-1, word_count)
        )

    def passed_by(self, label: int, size: int, bitmap: bytes) -> np.ndarray:
        """Return the indices of sets with a different label that could match a set with this size and bitmap."""
        percent = self._percent
        min_size = -(-size * percent // 100)
        max_size = size * 100 // percent
        (start, end), word_count = np.searchsorted(
            self._sizes, [min_size, max_size + 1]
        ), _parity_word_count(min_size)
        if start == end:
            return self._places[:0]
        if word_count not in self._by_width:
            foldable_bitmaps = (
                stored for stored in self._bitmaps if len(stored) >= 8 * word_count
            )
            self._by_width[word_count] = np.array(
                [self._folded(stored, word_count) for stored in foldable_bitmaps]
            )
        candidate_bitmaps = self._by_width[word_count][start - len(self._sizes) :][
            : end - start
        ]
        hamming_distances = np.bitwise_count(
            candidate_bitmaps ^ self._folded(bitmap, word_count)
        ).sum(axis=1, dtype=np.int64)
        within_bound = (100 + percent) * hamming_distances <= (100 - percent) * (
            size + self._sizes[start:end]
        )
        return self._places[start:end][
            within_bound & (self._labels[start:end] != label)
        ]
