"""Tests for the token-counting automaton against a brute-force reference and an independent WordPiece tokenizer."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from reviewmill.llm import reports
from reviewmill.llm.corpus import read_table
from reviewmill.llm.token_counts import (
    build_automaton,
    count_pieces,
    count_tokens,
    load_vocabulary,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text
from tests.support import assert_same_rows


def brute_force_piece_count(vocabulary: set[bytes], word: bytes) -> int:
    remaining, piece_count = b" " + word, 0
    while remaining:
        match_length = next(
            (
                size
                for size in range(min(len(remaining), 128), 0, -1)
                if remaining[:size] in vocabulary
            ),
            0,
        )
        if not match_length:
            return 0
        remaining, piece_count = remaining[match_length:], piece_count + 1
    return piece_count


def brute_force_token_counts(
    vocabulary: set[bytes], text: str | None
) -> tuple[int, int, int]:
    piece_counts = [
        brute_force_piece_count(vocabulary, word)
        for word in (text or "").encode().split()
    ]
    return (
        len(piece_counts),
        sum(max(count, 1) for count in piece_counts),
        piece_counts.count(0),
    )


@given(
    st.lists(st.from_regex(b" ?[ab]{0,5}", fullmatch=True), max_size=14),
    st.sampled_from([[], [b" ", b"a"], [b" ", b"a", b"b"]]),
    st.from_regex(b"[ab]{1,14}", fullmatch=True),
)
def test_automaton_count_matches_greedy_longest_match(pieces, single_bytes, word):
    vocabulary = pieces + single_bytes
    assert count_pieces(build_automaton(vocabulary), word) == brute_force_piece_count(
        set(vocabulary), word
    )


def test_counts_match_wordpiece_tokenizer(spark, tmp_path):
    pieces = "[UNK] ka kalo kalomin lo m mi ne su ta ##a ##i ##ka ##lo ##lomi ##m ##ne ##nesu ##su ##t ##ri".split()
    (tmp_path / "vocab.txt").write_text("\n".join(pieces))
    tokenizer = Tokenizer(
        models.WordPiece(
            {piece: token_id for token_id, piece in enumerate(pieces)},
            unk_token="[UNK]",
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    rows = [(n, random_text(n, 50)) for n in range(30)]
    encoded = [tokenizer.encode(text).tokens for _, text in rows]
    assert_same_rows(
        count_tokens(
            documents(spark, rows), load_vocabulary(str(tmp_path / "vocab.txt"))
        ),
        [
            (n, 50, len(tokens), tokens.count("[UNK]"))
            for n, tokens in enumerate(encoded)
        ],
    )


def test_edge_case_rows_match_brute_force(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (1, "twice"), (1, "twice")]
    vocabulary = set(load_vocabulary())
    expected = [
        (doc_id, *brute_force_token_counts(vocabulary, text)) for doc_id, text in rows
    ]
    assert_same_rows(count_tokens(documents(spark, rows), vocabulary), expected)
    assert count_tokens(documents(spark, []), []).isEmpty()


def test_long_word_with_many_partial_matches_takes_linear_time(spark):
    vocabulary = [b" ", b"a", b"a" * 5000 + b"b"]
    assert_same_rows(
        count_tokens(documents(spark, [(1, "a" * 2_000_000)]), vocabulary),
        [(1, 1, 2_000_001, 0)],
    )


def test_rejects_vocabulary_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="vocabulary"):
        count_tokens(documents(spark, []), [bytes(5_000_000)])


def test_report_matches_brute_force(spark, sample):
    vocabulary = set(load_vocabulary())
    docs = read_table(spark, sample, "documents").collect()
    expected = [
        (doc.doc_id, *brute_force_token_counts(vocabulary, doc.text)) for doc in docs
    ]
    assert_same_rows(reports.word_piece_counts(spark, sample), expected)
