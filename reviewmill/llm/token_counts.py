"""Count greedy WordPiece tokens in linear time, without materializing them.

Based on Song, Salcianu, Song, Dopson and Zhou, "Fast WordPiece tokenization" (2021). Longest-match-first tokenization
backtracks whenever a long prefix turns out not to be a token. Here each node of the vocabulary trie stores how many
tokens greedy matching would emit at that point, and the node where matching would resume, so no byte is read twice.

A vocabulary is a collection of byte strings in which word-initial tokens begin with a space.
"""

import base64
import functools
import os
from collections import deque
from collections.abc import Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

# Per trie node: its children by byte, its failure link, and the number of tokens emitted when following that link.
Automaton = tuple[list[dict[int, int]], list[int], list[int]]

_ROOT, _STUCK = 0, -1
_DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
_MAX_VOCABULARY_BYTES = 4 * 1024 * 1024
_WORD_CACHE_SIZE = 200_000
_MAX_CACHED_WORD_BYTES = 64


def load_vocabulary(path: str | None = None) -> list[bytes]:
    """Load tokens from a local `.tiktoken` rank file, or from a WordPiece list in which `##` marks continuations.

    Defaults to the multilingual byte-level vocabulary in `TOKENIZER_DIR`.
    """
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"name a vocabulary file, or set TOKENIZER_DIR to the folder that holds {_DEFAULT_VOCABULARY}"
        )
    file = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], _DEFAULT_VOCABULARY)
    )
    entries = [
        line.split()[0] for line in file.read_bytes().splitlines() if line.strip()
    ]
    if file.suffix == ".tiktoken":
        return [base64.b64decode(entry) for entry in entries]
    return [entry[2:] if entry.startswith(b"##") else b" " + entry for entry in entries]


def build_automaton(vocabulary: Iterable[bytes]) -> Automaton:
    """Build the trie for `vocabulary` with its failure links and failure pop counts. Empty tokens are ignored."""
    children: list[dict[int, int]] = [{}]
    terminal_nodes = set()
    for token in vocabulary:
        node = _ROOT
        for byte in token:
            node = children[node].setdefault(byte, len(children))
            if node == len(children):
                children.append({})
        terminal_nodes.add(node)

    failure_links = [_STUCK] * len(children)
    pop_counts = [0] * len(children)
    # Traverse breadth-first, because a failure link always points to a shallower node.
    queue = deque([_ROOT])
    while queue:
        parent = queue.popleft()
        queue.extend(children[parent].values())
        for byte, node in children[parent].items():
            if node in terminal_nodes:
                failure_links[node], pop_counts[node] = _ROOT, 1
                continue
            fallback = failure_links[parent]
            n_tokens = pop_counts[parent]
            while fallback != _STUCK and byte not in children[fallback]:
                fallback, n_tokens = (
                    failure_links[fallback],
                    n_tokens + pop_counts[fallback],
                )
            if fallback != _STUCK:
                failure_links[node], pop_counts[node] = (
                    children[fallback][byte],
                    n_tokens,
                )
    return children, failure_links, pop_counts


def count_pieces(automaton: Automaton, word: bytes) -> int:
    """Return the number of longest-match-first tokens in `word`, or 0 if it cannot be tokenized."""
    children, failure_links, pop_counts = automaton
    node, n_tokens = _ROOT, 0
    for byte in b" " + word:
        while byte not in children[node]:
            node, n_tokens = failure_links[node], n_tokens + pop_counts[node]
            if node == _STUCK:
                return 0
        node = children[node][byte]
    while node > _ROOT:
        node, n_tokens = failure_links[node], n_tokens + pop_counts[node]
    return n_tokens if node == _ROOT else 0


def token_counts(
    spark: SparkSession, text: Column | str, vocabulary: Iterable[bytes]
) -> Column:
    """Return a struct column (n_words, n_tokens, n_unknown) for the full text; all 0 if it is empty or null.

    Words are split on ASCII whitespace. A word that cannot be tokenized counts as one unknown token. The automaton is
    broadcast, so the vocabulary is limited to 4 MiB.
    """
    tokens = list(vocabulary)
    if sum(map(len, tokens)) > _MAX_VOCABULARY_BYTES:
        raise ValueError(
            f"a vocabulary must not have more than {_MAX_VOCABULARY_BYTES} bytes"
        )
    automaton = spark.sparkContext.broadcast(build_automaton(tokens))
    counts_type = pa.struct(
        {"n_words": pa.int64(), "n_tokens": pa.int64(), "n_unknown": pa.int64()}
    )

    @arrow_udf("n_words long, n_tokens long, n_unknown long")
    def count_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count_word = functools.partial(count_pieces, automaton.value)
        count_cached = functools.lru_cache(_WORD_CACHE_SIZE)(count_word)

        def count_text(content: bytes) -> tuple[int, int, int]:
            lengths = [
                (
                    count_cached(word)
                    if len(word) <= _MAX_CACHED_WORD_BYTES
                    else count_word(word)
                )
                for word in content.split()
            ]
            return len(lengths), sum(lengths) + lengths.count(0), lengths.count(0)

        for batch in batches:
            yield pa.array(
                [count_text(content.as_py() or b"") for content in batch], counts_type
            )

    return count_batches((col(text) if isinstance(text, str) else text).cast("binary"))


def count_tokens(
    docs: DataFrame, vocabulary: Iterable[bytes], id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return one row (doc_id, n_words, n_tokens, n_unknown) per row of `docs`, as defined by `token_counts`.

    There is no shuffle, so null and duplicate ids pass through. Other columns are ignored, and empty input gives an
    empty result.
    """
    counts = token_counts(docs.sparkSession, text, vocabulary)
    return docs.select(col(id).alias("doc_id"), counts.alias("counts")).select(
        "doc_id", "counts.*"
    )
