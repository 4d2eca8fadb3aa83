"""Language identification by cross-parsing.

Based on Ziv and Merhav, "A measure of relative entropy between individual sequences" (1993). A text is greedily split
into the longest phrases that also occur in a language's reference text. A suffix automaton of the reference finds them
with one table lookup per byte. The fewer phrases a language needs, the lower the text's cross-entropy under it.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    concat_ws,
    explode_outer,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    rlike,
    sort_array,
    struct,
    when,
)

from reviewmill.llm.expressions import deterministic_uniform
from reviewmill.operators.ranking import get_top_n_per_group
from reviewmill.session import collect_bounded

UNDETERMINED = "und"

# Parsing is vectorized over chunks (lanes) of this many bytes. The lane size does not affect phrase counts.
_LANE_BYTES = 512
_LANES_PER_BATCH = 8192
_PASSAGE_CHARS = 256
_MAX_LANGUAGES = 256
# Every Python worker holds a copy of the automata.
_MAX_MODEL_BYTES = 256 * 1024 * 1024
# Encoding a phrase takes the bits for its position in the reference plus this many for its length.
_LENGTH_BITS = 8
_LETTER = r"\p{L}"
_NON_LETTERS_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)

# The byte-to-symbol map and transition table returned by `parsing_automaton`.
Automaton = tuple[np.ndarray, np.ndarray]


def normalise(text: str) -> bytes:
    """Lowercase and UTF-8 encode `text`, collapsing runs of ASCII digits, punctuation and whitespace to one space."""
    return b" ".join(text.lower().encode().translate(_NON_LETTERS_TO_SPACE).split())


def _build_suffix_automaton(reference: bytes) -> list[dict[int, int]]:
    """Return the transitions of the minimal automaton whose paths from state 0 are the substrings of `reference`."""
    transitions: list[dict[int, int]] = [{}]
    suffix_links = [-1]
    max_lengths = [0]
    last_state = 0

    def add_state(length: int, link: int, outgoing: dict[int, int]) -> int:
        transitions.append(outgoing)
        suffix_links.append(link)
        max_lengths.append(length)
        return len(transitions) - 1

    for byte in reference:
        suffix = last_state
        last_state = add_state(max_lengths[last_state] + 1, 0, {})
        while suffix >= 0 and byte not in transitions[suffix]:
            transitions[suffix][byte] = last_state
            suffix = suffix_links[suffix]
        if suffix < 0:
            continue
        target = transitions[suffix][byte]
        if max_lengths[target] == max_lengths[suffix] + 1:
            suffix_links[last_state] = target
            continue
        clone = add_state(
            max_lengths[suffix] + 1, suffix_links[target], dict(transitions[target])
        )
        suffix_links[target] = suffix_links[last_state] = clone
        while suffix >= 0 and transitions[suffix][byte] == target:
            transitions[suffix][byte] = clone
            suffix = suffix_links[suffix]
    return transitions


def parsing_automaton(reference: bytes) -> Automaton:
    """Build the suffix automaton of `reference` as a flat table with a transition for every state and symbol.

    Each entry is twice the table offset of the next state. If the match cannot be extended, the entry starts a new
    match from the initial state and has its low bit set. Bytes missing from the reference share symbol 0 and form
    single-byte phrases.
    """
    symbols = np.zeros(256, np.int32)
    symbols[sorted(set(reference))] = np.arange(1, len(set(reference)) + 1)
    transitions = _build_suffix_automaton(reference)
    alphabet_size = int(symbols.max()) + 1
    edges = [
        (state, byte, target)
        for state, outgoing in enumerate(transitions)
        for byte, target in outgoing.items()
    ]
    states, edge_bytes, targets = np.array(edges, np.int32).reshape(-1, 3).T

    unknown_state = len(transitions)
    table = np.full((unknown_state + 1, alphabet_size), -1, np.int32)
    table[states, symbols[edge_bytes]] = 2 * alphabet_size * targets
    table[0] = np.where(table[0] < 0, 2 * alphabet_size * unknown_state, table[0]) + 1
    return symbols, np.where(table < 0, table[0], table).ravel()


def _compute_lane_corrections(
    padded: bytes,
    continuation_lanes: list[int],
    last_states: list[int],
    automaton: Automaton,
) -> list[int]:
    """Return the change in each continuation lane's phrase count when parsing resumes from the previous lane's state.

    The resumed and restarted parses are identical once they reach the same state, usually after a phrase or two. If
    they never converge, the next lane resumes from the corrected final state.
    """
    symbols = automaton[0].tolist()
    transitions = memoryview(automaton[1])
    corrections = []
    for lane in continuation_lanes:
        resumed = last_states[lane - 1]
        restarted = 0
        delta = 0
        for byte in padded[lane * _LANE_BYTES : (lane + 1) * _LANE_BYTES].rstrip(b"\0"):
            if resumed == restarted:
                break
            resumed = transitions[resumed + symbols[byte]]
            restarted = transitions[restarted + symbols[byte]]
            resumed, restarted, delta = (
                resumed >> 1,
                restarted >> 1,
                delta + (resumed & 1) - (restarted & 1),
            )
        else:
            last_states[lane] = resumed
        corrections.append(delta)
    return corrections


def count_phrases(texts: list[bytes], automata: list[Automaton]) -> np.ndarray:
    """Count the longest-match phrases for each automaton (rows) and normalised text (columns)."""
    sizes = np.array([len(text) for text in texts], np.int64)
    lanes_per_text = -(-sizes // _LANE_BYTES)
    lane_to_text = np.repeat(np.arange(len(texts)), lanes_per_text)
    index_in_text = (
        np.arange(len(lane_to_text))
        - (np.cumsum(lanes_per_text) - lanes_per_text)[lane_to_text]
    )
    lane_sizes = np.minimum(
        _LANE_BYTES, sizes[lane_to_text] - index_in_text * _LANE_BYTES
    )
    padded = b"".join(text + bytes(-len(text) % _LANE_BYTES) for text in texts)
    lanes = np.frombuffer(padded, np.uint8).reshape(-1, _LANE_BYTES)

    phrase_counts = np.zeros((len(automata), len(texts)))
    last_states = np.zeros((len(automata), len(lanes)), np.int32)
    # Sort lanes by descending size so the active lanes at any byte position form a prefix.
    lane_order = np.argsort(-lane_sizes, kind="stable")
    for start in range(0, len(lanes), _LANES_PER_BATCH):
        batch_lanes = lane_order[start : start + _LANES_PER_BATCH]
        active_counts = np.searchsorted(
            -lane_sizes[batch_lanes], -np.arange(lane_sizes[batch_lanes[0]])
        )
        columns = np.ascontiguousarray(lanes[batch_lanes].T)
        states, counts = np.zeros((2, len(automata), len(batch_lanes)), np.int32)
        for column, num_active in zip(columns, active_counts):
            input_bytes = column[:num_active].astype(np.intp)
            for (symbols, transitions), state, count in zip(
                automata, states[:, :num_active], counts[:, :num_active]
            ):
                transition = transitions.take(state + symbols.take(input_bytes))
                count += transition & 1
                np.right_shift(transition, 1, out=state)
        phrase_counts += [
            np.bincount(lane_to_text[batch_lanes], count, len(texts))
            for count in counts
        ]
        last_states[:, batch_lanes] = states

    continuation_lanes = np.flatnonzero(index_in_text)
    for totals, end_states, automaton in zip(phrase_counts, last_states, automata):
        np.add.at(
            totals,
            lane_to_text[continuation_lanes],
            _compute_lane_corrections(
                padded, continuation_lanes.tolist(), end_states.tolist(), automaton
            ),
        )
    return phrase_counts


def _iter_normalised_batches(texts: pa.Array) -> Iterator[list[bytes]]:
    """Yield normalised texts in input order, batched by approximate lane count."""
    batch, num_lanes = [], 0
    for text in texts:
        batch.append(normalise(text.as_py() or ""))
        num_lanes += len(batch[-1]) // _LANE_BYTES + 1
        if num_lanes >= 2 * _LANES_PER_BATCH:
            yield batch
            batch, num_lanes = [], 0
    yield batch


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identifier: sorted languages, their per-phrase costs in bits, and their broadcast automata."""

    languages: tuple[str, ...]
    phrase_bits: tuple[float, ...]
    automata: Broadcast

    @classmethod
    def of(cls, spark: SparkSession, references: Mapping[str, str]) -> "LanguageModel":
        """Build a model from one reference text per language. Raise ValueError if the automata could exceed 256 MiB."""
        texts = {
            language: normalise(references[language]) for language in sorted(references)
        }
        if (
            sum(8 * len(text) * len(set(text)) for text in texts.values())
            > _MAX_MODEL_BYTES
        ):
            raise ValueError(
                "the reference texts are too long for this many languages; lower reference_chars"
            )
        bits = tuple(
            _LENGTH_BITS + float(np.log2(len(text) + 1)) for text in texts.values()
        )
        return cls(
            tuple(texts),
            bits,
            spark.sparkContext.broadcast(list(map(parsing_automaton, texts.values()))),
        )

    def identify(self, text: Column | str) -> Column:
        """Identify the language of the full text, returning a struct (language, score, bits_per_byte).

        Selects the language that encodes the text in the fewest bits, breaking ties by language order. The score is
        the fraction of bits saved over the second-best language: 0 for a tie, 1 if there is only one language. Returns
        `und` with score 0 if the text is null or has no letters, or if the model has no languages.
        """
        undetermined = struct(
            lit(UNDETERMINED).alias("language"),
            lit(0.0).alias("score"),
            lit(None).cast("double").alias("bits_per_byte"),
        )
        if not self.languages:
            return undetermined
        languages = self.languages
        phrase_bits = np.array(self.phrase_bits)
        automata = self.automata

        def classify_batch(texts: list[bytes]) -> pa.StructArray:
            bits = (
                count_phrases(texts, automata.value)
                * phrase_bits[:, None]
                / [max(len(doc), 1) for doc in texts]
            )
            best, second_best = np.sort(
                np.vstack([bits, np.full(len(texts), np.inf)]), axis=0
            )[:2]
            score = 1 - np.divide(
                best, second_best, out=np.ones(len(texts)), where=second_best > 0
            )
            predictions = pa.array(languages).take(bits.argmin(axis=0))
            return pa.StructArray.from_arrays(
                [predictions, score, best], ["language", "score", "bits_per_byte"]
            )

        @arrow_udf("language string, score double, bits_per_byte double")
        def cross_parse(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [classify_batch(batch) for batch in _iter_normalised_batches(texts)]
            )

        return when(
            rlike(text, lit(_LETTER)), cross_parse(make_valid_utf8(text))
        ).otherwise(undetermined)


def _sample_passages(passages: DataFrame, sample_size: int) -> DataFrame:
    """Select the `sample_size` distinct passages with the lowest `draw` per language.

    Each task shuffles only its local top N.
    """

    def select_local_top_n(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_batches: list[pa.RecordBatch] = []
        for batch in batches:
            combined = pa.Table.from_batches([*top_batches, batch])
            draws = (
                combined.select(["language", "draw"])
                .to_pandas()
                .drop_duplicates()
                .sort_values("draw")
            )
            top_batches = combined.take(
                draws.groupby("language").head(sample_size).index.to_numpy()
            ).to_batches()
        yield from top_batches

    candidates = passages.mapInArrow(select_local_top_n, passages.schema).distinct()
    return get_top_n_per_group(candidates, sample_size, ["language"], ["draw"], "rank")


def fit_languages(
    labelled_docs: DataFrame,
    text: str = "text",
    language: str = "lang",
    reference_chars: int = 32_768,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model for up to 256 languages, sampling at most `reference_chars` characters per language.

    Short passages are sampled by hash from anywhere in any text, so the sample is independent of row order,
    partitioning and duplicate rows. Rows with a null language or no letters are ignored, as are other columns. Empty
    input produces a model with no languages.
    """
    examples = labelled_docs.select(
        col(language).alias("language"), make_valid_utf8(text).alias("text")
    )
    examples = examples.where(col("language").isNotNull() & col("text").rlike(_LETTER))
    chunks = regexp_extract_all("text", lit(f"(?s).{{1,{_PASSAGE_CHARS}}}"), 0)
    passages = examples.select("language", explode_outer(chunks).alias("passage"))

    hashed_passages = passages.withColumn(
        "draw", deterministic_uniform("passage", seed=seed)
    )
    sample = _sample_passages(
        hashed_passages, max(1, reference_chars // _PASSAGE_CHARS)
    )
    concatenated = concat_ws(" ", sort_array(collect_list("passage")))
    references = collect_bounded(
        sample.groupBy("language").agg(concatenated),
        _MAX_LANGUAGES,
        "the list of languages",
    )
    return LanguageModel.of(labelled_docs.sparkSession, dict(references))
