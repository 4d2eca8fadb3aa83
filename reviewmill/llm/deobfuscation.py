"""Deobfuscate leetspeak, inserted spacing and repeated characters with a noisy-channel model.

A text has many candidate decodings: `1` may be i, l or a literal, any separator between two words may be padding, and
any letter may be a repeat of the previous one. The candidates form a lattice, and the Viterbi algorithm finds the most
likely path under the channel model combined with a character language model of the corpus.

Most text is not obfuscated, so the lattice is pruned first. Vectorized operations compute the language model gain of
each single deletion. The search covers only the words where that gain offsets much of the deletion cost, and those
that incur a channel cost as written.
"""

import functools
import math
import re
import sys
from collections.abc import Iterator
from itertools import chain, groupby, islice, pairwise
from statistics import mode

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

# Maps leetspeak digits and special characters to the letters they can represent.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "li",
    "+": "t",
    "€": "e",
    "*": "aeiou",
}
# Lookalikes that are also used as padding between letters.
_PADDING_SIGNS = "|+*"

# The model's alphabet is a word boundary, a to z, and five buckets that all other letters map to by code point.
_ORDER = 4
_SYMBOLS = 32
_BOUNDARY = 0
_FOREIGN = 27
_NUM_CONTEXTS = _SYMBOLS ** (_ORDER - 1)
# Shifts and mask that extract the last four n-grams from a sequence packed at five bits per symbol.
_SHIFTS = 5 * np.arange(_ORDER)[:, None]
_GRAM = _SYMBOLS**_ORDER - 1
_COUNT_CHUNK_SIZE = 2 * 1024 * 1024
# State for an out-of-vocabulary word, in which all symbols are equally likely and deletions are not allowed.
_UNKNOWN = -1
UNKNOWN_WORD_COST = -math.log(0.001)
UNKNOWN_SYMBOL_COST = math.log(_SYMBOLS)

# Channel costs, as negative log probabilities. A non-letter kept as a literal incurs the cost of that exact character.
_LOOKALIKE_COST = -math.log(0.3)
_SIGN_COST = -math.log(0.002)
# An isolated separator or doubled letter is rarely obfuscation. In a spaced-out or elongated word, it usually is.
_STRAY_COST = -math.log(0.003)
_PADDING_COST = -math.log(0.99)
_ECHO_COST = -math.log(0.2)
_REMEMBERED, _MAX_REMEMBERED_CHARS = 50_000, 64
_REMEMBERED_RUNS = 4096
_MAX_REMEMBERED_CHOICES = 6

_LOOKALIKE_PATTERN = f"[{re.escape(''.join(LOOKALIKES))}]"
_WORD_PATTERN = re.compile(f"((?:[^\\W_]++|{_LOOKALIKE_PATTERN})+)")
_REPEAT_OR_LOOKALIKE_PATTERN = re.compile(f"(.)\\1+|{_LOOKALIKE_PATTERN}")

# The candidate decodings of a text segment, each with its channel cost.
Alternatives = tuple[tuple[str, float], ...]
# Maps each state to the best path ending in it, as (cost, path). A path is nested (previous path, last candidate)
# pairs. A state is the model's context, which is 0 between words.
Paths = dict[int, tuple[float, tuple]]
_NO_PATH = math.inf, ()
# The separator that terminates the last word of every segment.
_TRAILING_SEPARATOR: Alternatives = ((" ", 0.0),)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _build_symbol_table() -> np.ndarray:
    """Build the lookup table from code point to model symbol."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    symbols = (
        (_FOREIGN + code_points % (_SYMBOLS - _FOREIGN))
        * np.strings.isalpha(code_points.view("U1"))
    ).astype(np.uint8)
    for first_letter in "aA":
        symbols[ord(first_letter) :][: _FOREIGN - 1] = np.arange(1, _FOREIGN)
    return symbols


def _encode_ngrams(symbols: np.ndarray) -> np.ndarray:
    """Return the n-gram id of each symbol from the fourth on, with the context truncated at the start of its word."""
    context = np.zeros(symbols[_ORDER - 1 :].shape, np.int32)
    for offset in range(_ORDER - 1):
        shifted = symbols[offset : offset + len(context)]
        context = (context * _SYMBOLS + shifted) * (shifted != _BOUNDARY)
    return context * _SYMBOLS + symbols[_ORDER - 1 :]


def _iter_symbol_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield the concatenated symbols of all texts in bounded chunks that overlap by the context length."""
    buffer = bytearray([_BOUNDARY] * (_ORDER - 1))
    symbol_table = _build_symbol_table()
    for text in (value.as_py() for batch in batches for value in batch.column(0)):
        buffer += symbol_table.take(_code_points(text + " ")).tobytes()
        while len(buffer) > _COUNT_CHUNK_SIZE:
            yield np.frombuffer(buffer[:_COUNT_CHUNK_SIZE], np.uint8)
            del buffer[: _COUNT_CHUNK_SIZE - _ORDER + 1]
    yield np.frombuffer(buffer, np.uint8)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_SYMBOLS**_ORDER, np.int64)
    for symbols in _iter_symbol_chunks(batches):
        counts += np.bincount(_encode_ngrams(symbols), minlength=len(counts))
    ngram_ids = np.flatnonzero(counts)
    yield pa.record_batch({"gram": ngram_ids, "count": counts[ngram_ids]})


def fit_character_model(docs_df: DataFrame, text: str = "text") -> np.ndarray:
    """Fit on all texts in full, and return the cost in nats of each symbol (columns) per three-symbol context (rows).

    Tasks count into a fixed-size table, so at most 32^4 sums are collected. Witten-Bell smoothing interpolates each
    context with the lower-order ones, falling back to a uniform distribution if there is no text at all.
    """
    texts_df = docs_df.select(make_valid_utf8(text).alias("text")).dropna()
    ngram_totals = (
        texts_df.mapInArrow(_count_ngrams, "gram long, count long")
        .groupBy("gram")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros(_SYMBOLS**_ORDER)
    counts[ngram_totals[0].to_numpy()] = ngram_totals[1].to_numpy()

    probs = np.full((1, _SYMBOLS), 1 / _SYMBOLS)
    for context_length in range(_ORDER):
        context_counts = counts.reshape(-1, _SYMBOLS**context_length, _SYMBOLS).sum(
            axis=0
        )
        num_distinct = np.maximum(
            np.count_nonzero(context_counts, axis=1, keepdims=True), 1
        )
        lower_order_probs = np.tile(probs, (len(context_counts) // len(probs), 1))
        probs = (context_counts + num_distinct * lower_order_probs) / (
            context_counts.sum(axis=1, keepdims=True) + num_distinct
        )
    return -np.log(probs).astype(np.float32)


def _repeated_char_candidates(
    char: str, run_length: int, repeat_cost: float
) -> list[Alternatives]:
    """Return the candidates for a character that occurs `run_length` times in a row."""
    literal = char, 0.0 if char.isalpha() else _SIGN_COST
    candidates = literal, *(
        (letter, _LOOKALIKE_COST) for letter in LOOKALIKES.get(char, "")
    )
    first_slot = (
        (*candidates, ("", _ECHO_COST)) if char in _PADDING_SIGNS else candidates
    )
    # No word has the same letter three times in a row, so deleting the third and later occurrences costs nothing.
    return [
        first_slot,
        (*candidates, ("", repeat_cost)),
        *[((char, _STRAY_COST), ("", 0.0))] * (run_length - 2),
    ][:run_length]


def _word_candidates(word: str) -> list[Alternatives]:
    """Return the candidates for a word. Numbers and trailing exclamation marks are treated as literals."""
    stem, slots, offset = word.rstrip("!") if any(map(str.isalpha, word)) else "", [], 0
    runs = list(_REPEAT_OR_LOOKALIKE_PATTERN.finditer(stem))
    has_many_repeats = len(runs) > 2 and sum(len(run[0]) > 1 for run in runs) > 2
    for run in runs:
        if run.start() > offset:
            slots.append(((word[offset : run.start()], 0.0),))
        slots += _repeated_char_candidates(
            run[0][0],
            len(run[0]),
            _ECHO_COST if has_many_repeats or len(run[0]) > 2 else _STRAY_COST,
        )
        offset = run.end()
    return slots + [
        ((suffix, 0.0),) for suffix in (stem[offset:], word[len(stem) :]) if suffix
    ]


def _spaced_word_candidates(tokens: list[tuple[str, str]]) -> Iterator[Alternatives]:
    """Yield the candidates for a spaced-out word given as (character, separator) pairs, omitting the last separator."""
    word = "".join(token for token, _ in tokens)
    separators = [separator for _, separator in tokens[:-1]]
    slots = _word_candidates(word)
    padding = mode(separators)
    char_slots = chain.from_iterable(
        [slot] if slot[1:] else [((char, 0.0),) for char in slot[0][0]]
        for slot in slots
    )
    for token, separator in tokens[:-1]:
        yield from islice(char_slots, len(token))
        yield (separator, _STRAY_COST if separator == padding else 0.0), (
            "",
            _PADDING_COST,
        )
    yield from char_slots


def build_lattice(segment: str) -> Iterator[Alternatives]:
    """Yield the lattice slots in order: the candidates for each word's characters and for the separator after it.

    Three or more consecutive single characters are treated as one spaced-out word, regardless of the separators.
    """
    prefix, *parts = _WORD_PATTERN.split(segment)
    if prefix:
        yield ((prefix, 0.0),)
    for is_single_char, run in groupby(
        zip(parts[::2], parts[1::2]), lambda pair: len(pair[0].rstrip("!")) <= 1
    ):
        run = list(run)
        if (
            is_single_char
            and len(run) > 2
            and any(word[0].isalpha() for word, _ in run)
        ):
            words = [(_spaced_word_candidates(run), run[-1][1])]
        else:
            words = ((_word_candidates(word), separator) for word, separator in run)
        for char_slots, separator in words:
            yield from char_slots
            if separator:
                yield (separator, 0.0), ("", _STRAY_COST)


def _backtrack_path(path: tuple) -> str:
    reversed_parts = []
    while path:
        path, candidate = path
        reversed_parts.append(candidate)
    return "".join(reversed(reversed_parts))


class Decoder:
    """Viterbi decoder that deobfuscates text using the `costs` from `fit_character_model`."""

    def __init__(self, costs: np.ndarray):
        # Index costs by any four consecutive symbols, so lookups need not check word starts or separator widths.
        all_ngrams = np.indices([_SYMBOLS] * _ORDER, np.uint8).reshape(_ORDER, -1)
        self._costs = costs.take(_encode_ngrams(all_ngrams)[0]) * all_ngrams[-2:].any(
            axis=0
        )
        self._symbol_of = _build_symbol_table()
        self._is_sign = np.isin(
            np.arange(len(self._symbol_of)), [*map(ord, LOOKALIKES)]
        )
        self._single_costs, self._single_symbols = memoryview(self._costs), memoryview(
            self._symbol_of
        )
        self._recall = functools.lru_cache(_REMEMBERED)(self.decode)
        self._recall_ways = functools.lru_cache(_REMEMBERED_RUNS)(self._ways)

    def _extend(
        self, prev_paths: Paths, candidate: str, channel_cost: float, best_paths: Paths
    ) -> None:
        """Extend `prev_paths` by letters, a separator or a deletion, keeping the cheapest per state in `best_paths`."""
        costs = self._single_costs
        symbols = [self._single_symbols[ord(char)] for char in candidate]
        is_separator = not all(symbols)
        if len(prev_paths) > 2 and len(symbols) >= _ORDER and not is_separator:
            # The paths merge as soon as these letters fill their contexts.
            merged_paths: Paths = {}
            self._extend(prev_paths, candidate[: _ORDER - 1], 0.0, merged_paths)
            prev_paths, candidate, symbols = (
                merged_paths,
                candidate[_ORDER - 1 :],
                symbols[_ORDER - 1 :],
            )
        for state, (cost, path) in prev_paths.items():
            if is_separator:
                state, cost = 0, cost + (
                    UNKNOWN_SYMBOL_COST
                    if state == _UNKNOWN
                    else costs[state * _SYMBOLS]
                )
            elif state != _UNKNOWN:
                for symbol in symbols:
                    ngram = state * _SYMBOLS + symbol
                    state = ngram % _NUM_CONTEXTS
                    cost = cost + costs[ngram]
            else:
                cost += UNKNOWN_SYMBOL_COST * len(symbols) if symbols else math.inf
            if cost + channel_cost < best_paths.get(state, _NO_PATH)[0]:
                best_paths[state] = cost + channel_cost, (path, candidate)
        if symbols and not is_separator and 0 in prev_paths:
            self._extend(
                {_UNKNOWN: prev_paths[0]},
                candidate,
                channel_cost + UNKNOWN_WORD_COST,
                best_paths,
            )

    def _walk(self, best_paths: Paths, slots: tuple[Alternatives, ...]) -> Paths:
        """Advance `best_paths` through the given lattice slots, one Viterbi step per slot."""
        for alternatives in slots:
            prev_paths, best_paths = best_paths, {}
            for candidate, channel_cost in alternatives:
                self._extend(prev_paths, candidate, channel_cost, best_paths)
        return best_paths

    def _ways(
        self, state: int, slots: tuple[Alternatives, ...]
    ) -> list[tuple[int, float, str]]:
        """Return (end state, cost, decoded text) of the best path to each state reachable from `state` via `slots`."""
        return [
            (end_state, cost, _backtrack_path(path))
            for end_state, (cost, path) in self._walk({state: (0.0, ())}, slots).items()
        ]

    def _leap(self, prev_paths: Paths, slots: tuple[Alternatives, ...]) -> Paths:
        """Like `_walk`, but with cached transitions, as the same lookalike or repeat runs recur in the same contexts."""
        best_paths: Paths = {}
        for state, (cost, path) in prev_paths.items():
            for end_state, transition_cost, decoded in self._recall_ways(state, slots):
                if cost + transition_cost < best_paths.get(end_state, _NO_PATH)[0]:
                    best_paths[end_state] = cost + transition_cost, (path, decoded)
        return best_paths

    def decode(self, segment: str) -> str:
        """Return the lowest-cost decoding of `segment`, searching its full lattice."""
        best_paths: Paths = {0: (0.0, ())}
        lattice = chain(build_lattice(segment), [_TRAILING_SEPARATOR])
        for has_choices, run in groupby(
            lattice, lambda slot: len(slot) > 1 or slot is _TRAILING_SEPARATOR
        ):
            slots = tuple(run)
            use_cache = (
                has_choices
                and len(slots) <= _MAX_REMEMBERED_CHOICES
                and len(best_paths) <= 2
            )
            best_paths = (
                self._leap(best_paths, slots)
                if use_cache
                else self._walk(best_paths, slots)
            )
        return _backtrack_path(best_paths[0][1])[:-1]

    def _worth_deleting(
        self, symbols: np.ndarray, double_positions: np.ndarray
    ) -> list[int]:
        """Return the positions on both sides of each separator or repeat whose deletion may lower the total cost.

        A deletion changes the cost of the next three symbols. An isolated deletion must gain more than its full channel
        cost. Two nearby deletions can gain more together than separately, so their threshold is half that cost.
        """
        is_letter = symbols != _BOUNDARY
        word_edges = np.flatnonzero(is_letter[1:] != is_letter[:-1])[1:-1]
        left_positions = np.concatenate([word_edges[::2], double_positions])
        right_positions = np.concatenate([word_edges[1::2] + 1, double_positions + 2])
        padded = np.zeros(len(symbols) + 4, np.int64)
        padded[2:-2] = symbols
        trigrams = (padded[:-2] * _SYMBOLS + padded[1:-1]) * _SYMBOLS + padded[2:]

        left_context = trigrams.take(left_positions)
        right_context = trigrams.take(right_positions + 2)
        original = (
            left_context * _SYMBOLS + symbols.take(left_positions + 1)
        ) * _NUM_CONTEXTS + right_context
        after_deletion = left_context * _NUM_CONTEXTS + right_context
        gains = self._costs.take(original >> _SHIFTS & _GRAM).sum(axis=0)
        gains -= self._costs.take(after_deletion >> _SHIFTS[:-1] & _GRAM).sum(axis=0)

        is_candidate = gains > _STRAY_COST / 2
        deletions = sorted(
            zip(
                left_positions[is_candidate].tolist(),
                right_positions[is_candidate].tolist(),
                gains[is_candidate].tolist(),
            )
        )
        nearby_pairs = (
            pair for pair in pairwise(deletions) if pair[1][0] - pair[0][1] < _ORDER - 2
        )
        return [
            position
            for deletion in chain(
                (deletion for deletion in deletions if deletion[2] > _STRAY_COST),
                *nearby_pairs,
            )
            for position in deletion[:2]
        ]

    def doubtful_stretches(self, text: str) -> Iterator[tuple[int, int]]:
        """Return the (start, end) offsets of each run of possibly obfuscated words that needs a lattice search."""
        code_points = _code_points(f" {text} ").astype(np.intp)
        symbols = self._symbol_of.take(code_points)
        is_lookalike = self._is_sign.take(code_points)
        is_letter = symbols != _BOUNDARY
        in_word = is_letter | is_lookalike
        starts, ends = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T

        lookalike_positions = np.flatnonzero(is_lookalike)
        leet_positions = lookalike_positions[
            is_letter[lookalike_positions + 1]
            | is_letter[lookalike_positions - 1]
            & (code_points[lookalike_positions] != ord("!"))
        ]
        double_positions = np.flatnonzero(
            (code_points[1:] == code_points[:-1]) & is_letter[1:]
        )
        triple_positions = double_positions[
            code_points[double_positions + 2] == code_points[double_positions]
        ]
        suspect_positions = (
            leet_positions.tolist()
            + triple_positions.tolist()
            + self._worth_deleting(symbols, double_positions)
        )
        # Words are indexed from 1, with an always-false sentinel at each end.
        is_suspect = np.zeros(len(starts) + 2, bool)
        is_suspect[np.searchsorted(starts, suspect_positions)] = True
        is_single_char = (ends - starts == 1) | (code_points[starts + 2] == ord("!"))
        is_suspect[
            np.flatnonzero(
                is_single_char[:-2] & is_single_char[1:-1] & is_single_char[2:]
            )[:, None]
            + [1, 2, 3]
        ] = True
        run_starts, run_ends = (
            np.flatnonzero(is_suspect[1:] != is_suspect[:-1]).reshape(-1, 2).T
        )
        return zip(starts[run_starts].tolist(), ends[run_ends - 1].tolist())

    def restore(self, text: str | None) -> str:
        """Lower-case `text` and replace each suspect segment with its most likely decoding. Null is treated as empty."""
        text, parts, offset = (text or "").lower(), [], 0
        for start, end in self.doubtful_stretches(text):
            decode = (
                self._recall if end - start <= _MAX_REMEMBERED_CHARS else self.decode
            )
            parts += text[offset:start], decode(text[start:end])
            offset = end
        return "".join(parts) + text[offset:]
