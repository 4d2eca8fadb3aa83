"""Tests for deobfuscation (against exhaustive search) and toxicity (held-out accuracy). Toxic texts are synthetic."""

import itertools
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from reviewmill.llm import reports, toxicity
from reviewmill.llm.corpus import held_out, read_documents, read_table, training_labels
from reviewmill.llm.deobfuscation import (
    UNKNOWN_SYMBOL_COST,
    UNKNOWN_WORD_COST,
    Decoder,
    fit_character_model,
    build_lattice,
)
from reviewmill.llm.toxicity import drop_toxic, fit_toxicity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_rows_kept,
    documents,
    replace_random_words,
    random_text,
    with_held_out_labels_flipped,
)
from tests.support import assert_same_rows, make_df

COLUMNS_WITH_LABEL = "doc_id long, text string, toxic int"
INSULTS = ("idiot", "moron", "loser", "stupid")
DUPLICATED_TEXT = f"{random_text(0, 30)} a zebra crossed idiot {random_text(1, 30)}"
OBFUSCATION_CASES = {
    "1d10t": "idiot",
    "!D!OT!": "idiot!",
    "m0r0n,": "moron,",
    "$tup1d": "stupid",
    "st*pid": "stupid",
    "i d i o t": "idiot",
    "m.o.r.o.n": "moron",
    "l-0-s-3-r": "loser",
    "looooooser": "loser",
    "iiddiioott": "idiot",
    "stuuuup1d": "stupid",
    "id iot": "idiot",
    "st up id": "stupid",
    "i  d  i  o  t": "idiot",
    "i. d. i. o. t!": "idiot!",
    "i/d/i/o/t": "idiot",
    "m*o*r*o*n": "moron",
    "lo\N{ZERO WIDTH SPACE}ser": "loser",
    "iidiot": "idiot",
    "moronn": "moron",
    "s t u p i d   m o r o n": "stupid   moron",
}
OBFUSCATORS = {
    "leetspeak": lambda word: word.translate(str.maketrans("ioea", "1034")),
    "split": lambda word: f"{word[:2]} {word[2:]}",
    "echo": lambda word: word[0] + word,
    "drawn out": lambda word: word[0] * 3 + word,
    **{
        f"spelled with {separator!r}": separator.join
        for separator in (" ", ".", "  ", ". ", "/")
    },
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [
        f"{random_text(n, 20)} {INSULTS[n // 5 % 4] if n % 5 == 0 else 'friend'} {random_text(-n, 20)}"
        for n in range(600)
    ]
    labels = [int(n % 5 == 0 or rng.random() < 0.04) for n in range(600)]
    texts = texts + [
        replace_random_words(DUPLICATED_TEXT, seed, seed % 2) for seed in range(40)
    ]
    labels = labels + [1] * 40
    labels_df = make_df(
        spark,
        "doc_id long, toxic int",
        [*enumerate(labels), (0, 0), (1, None), (None, 1), (9999, 1)],
    )
    return fit_toxicity(
        documents(spark, [*enumerate(texts), (2, None), (None, "no id")]), labels_df
    )


def apply_to_texts(spark, column_fn, texts: list[str | None]) -> list:
    return [
        value
        for _, value in sorted(
            documents(spark, enumerate(texts))
            .select("doc_id", column_fn("text"))
            .collect()
        )
    ]


def test_restores_obfuscated_text_and_preserves_plain_text(spark, model):
    plain = ["kalo, 42 mine! 3 + 4 = 7", "a coffee in 2024", "ka-lo.", "émile", ""]
    assert apply_to_texts(spark, model.restore, [*OBFUSCATION_CASES, *plain, None]) == [
        *OBFUSCATION_CASES.values(),
        *plain,
        "",
    ]


def reference_cost(costs: np.ndarray, candidate: str) -> float:
    total = 0.0
    for word in re.findall("[a-z]+", candidate):
        symbols = [0, 0, 0, *(ord(letter) - ord("a") + 1 for letter in word), 0]
        known_word_cost = sum(
            float(costs.reshape([costs.shape[1]] * 4)[*symbols[i : i + 4]])
            for i in range(len(word) + 1)
        )
        total += min(
            known_word_cost, UNKNOWN_WORD_COST + UNKNOWN_SYMBOL_COST * (len(word) + 1)
        )
    return total


def test_viterbi_finds_minimum_cost_decoding():
    # With these costs the unknown-word fallback is never cheaper, so each path has a single cost.
    costs = (
        np.random.default_rng(0)
        .uniform(0, UNKNOWN_SYMBOL_COST, (32**3, 32))
        .astype(np.float32)
    )
    decoder, rng = Decoder(costs), random.Random(0)
    for _ in range(200):
        segment = rng.choice(["", " ", ". "]).join(
            ["o", *rng.choices([*"oor10$*", "ka"], k=4)]
        )
        min_costs: dict[str, float] = {}
        for path in itertools.product(*build_lattice(segment)):
            candidate = "".join(output for output, _ in path)
            path_cost = sum(penalty for _, penalty in path) + reference_cost(
                costs, candidate
            )
            min_costs[candidate] = min(path_cost, min_costs.get(candidate, path_cost))
        assert min_costs[decoder.decode(segment)] == pytest.approx(
            min(min_costs.values())
        )


def test_memoization_and_path_merging_preserve_minimum_cost_decoding():
    costs = (
        np.random.default_rng(1)
        .uniform(0, UNKNOWN_SYMBOL_COST, (32**3, 32))
        .astype(np.float32)
    )
    decoder = Decoder(costs)
    words = ("kalo", "mikalo", "terumi")
    for parts in itertools.product(
        words, ("***", "$$$", "1", "oo"), ("", " "), (*words, "")
    ):
        segment = "".join(parts)
        min_costs = defaultdict(lambda: math.inf)
        for path in itertools.product(*build_lattice(segment)):
            candidate = "".join(output for output, _ in path)
            min_costs[candidate] = min(
                min_costs[candidate],
                sum(penalty for _, penalty in path) + reference_cost(costs, candidate),
            )
        assert min_costs[decoder.decode(segment)] == pytest.approx(
            min(min_costs.values())
        )


def test_lattice_allows_deleting_separators_and_repeated_letters():
    candidates = {
        "".join(output for output, _ in path)
        for path in itertools.product(*build_lattice("too, far"))
    }
    assert candidates == {"too, far", "to, far", "toofar", "tofar"}


def test_pruned_decoding_matches_full_lattice_decoding(model):
    decoder = Decoder(model.characters.value)
    rng = random.Random(0)
    for seed in range(600):
        obfuscated = rng.choice(list(OBFUSCATORS.values()))(rng.choice(INSULTS))
        text = f"{random_text(seed, 3)}{rng.choice([' ', '! ', ' (', ' 42 '])}{obfuscated}, {random_text(-seed, 3)}"
        assert decoder.restore(text) == decoder.decode(text)


def test_restore_only_deletes_characters_or_substitutes_lookalikes(model):
    decoder = Decoder(model.characters.value)
    rng = random.Random(0)
    for _ in range(3000):
        text = "".join(
            rng.choices(
                [*"ooiirdté½٣😀   .-_*!10€\n", "kalomi", "mmoo"], k=rng.randint(0, 16)
            )
        )
        char_patterns = (
            f"[{re.escape(char)}{'aeioul' * (char in '*!10€')}]?" for char in text
        )
        assert re.fullmatch("".join(char_patterns), restored := decoder.restore(text))
        assert restored.count("kalom") == text.count("kalom")


def test_character_model_counts_full_texts_regardless_of_batching(spark, configure):
    texts = [random_text(n, 30) for n in range(20)] + [
        "ka " * 800_000 + "xyzzy " * 50,
        None,
    ]
    unbatched_costs = fit_character_model(
        documents(spark, [(0, " ".join(filter(None, texts)))])
    )
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    assert np.array_equal(
        fit_character_model(documents(spark, enumerate(texts))), unbatched_costs
    )
    assert (
        np.allclose(np.exp(-unbatched_costs).sum(axis=1), 1)
        and Decoder(unbatched_costs).decode("xy22y") == "xyzzy"
    )


def test_lexicon_learns_insults_but_not_other_words_of_duplicated_text(model):
    assert {term for term in model.lexicon.chances if not term.endswith("-")} == set(
        INSULTS
    )


def test_detects_obfuscated_insults_at_any_position(spark, model):
    toxic = [
        f"{random_text(7, 10)} {obfuscated} {random_text(8, 10)}"
        for obfuscated in OBFUSCATION_CASES
    ] + [f"{random_text(9, 200_000)} m0r0n"]
    toxic += [
        f"{random_text(7, 20)} {inflected}" for inflected in ("moronic", "stup1dity")
    ]
    clean = [
        *EDGE_CASE_TEXTS,
        random_text(9, 200_000),
        "a zebra crossed",
        "a" * 100_000,
        "k4" * 20_000,
        "a " * 20_000,
    ]
    scores = apply_to_texts(spark, model.score, toxic + clean)
    assert [score >= 0.5 for score in scores] == [True] * len(toxic) + [False] * len(
        clean
    )
    assert all(0 <= score <= 1 for score in scores)


def test_benign_word_sharing_prefix_with_insult_is_not_toxic(spark, model):
    benign_words = ["morocco", "idiom", "stupendous", "loses"]
    assert (
        max(apply_to_texts(spark, model.score, [*benign_words, " ".join(benign_words)]))
        < 0.5
    )


def test_toxic_stem_generalizes_to_unseen_suffix(spark):
    suffixes = [first + second for first in "abcdefgh" for second in "lmnop"]
    texts = [
        f"{random_text(n, 9)} grobl{suffix}" for n, suffix in enumerate(suffixes)
    ] + [random_text(n, 9) for n in range(400)]
    labels_df = make_df(
        spark,
        "doc_id long, toxic int",
        [(n, int(n < len(suffixes))) for n in range(len(texts))],
    )
    model = fit_toxicity(documents(spark, enumerate(texts)), labels_df)
    assert "grobl-" in model.lexicon.chances and all(
        term.startswith("grobl") for term in model.lexicon.chances
    )
    assert [
        score >= 0.5
        for score in apply_to_texts(spark, model.score, ["ka groblux", "ka grobian"])
    ] == [True, False]


def test_drop_toxic_filters_each_row_by_its_text(spark, model):
    docs = documents(
        spark,
        [(1, "you 1d10t"), (1, "hello"), (1, "hello"), (None, None), (None, "“loser”")],
    )
    assert_rows_kept(
        drop_toxic(docs, model), docs, [(1, "hello"), (1, "hello"), (None, None)]
    )


def reference_term_probabilities(examples: list[tuple[str, int]]) -> dict[str, float]:
    occurrences = set()
    for text, toxic in examples:
        words = [".", *text.split()]
        occurrences |= {
            (word, words[words.index(word) - 1], toxic) for word in words[1:]
        }
    term_counts = defaultdict(lambda: np.zeros(2, int))
    stem_counts = defaultdict(lambda: defaultdict(lambda: np.zeros(2, int)))
    for word, _, toxic in occurrences:
        for counts in (
            term_counts[word],
            *(
                stem_counts[word[:size]][word[size]]
                for size in range(3, min(len(word), 11))
            ),
        ):
            counts += toxic, 1
    term_counts |= {
        f"{stem}-": sum(sorted(by_next_char.values(), key=tuple)[:-1])
        for stem, by_next_char in stem_counts.items()
        if len(by_next_char) > 1
    }

    probabilities = {}
    base_rate = (sum(term_counts.values())[0] + 1) / (sum(term_counts.values())[1] + 2)
    for term, (toxic, total) in term_counts.items():
        term_rate = (toxic + 1) / (total + 2)
        odds = (
            10
            / len(term_counts)
            * (term_rate / base_rate) ** toxic
            * ((1 - term_rate) / (1 - base_rate)) ** (total - toxic)
        )
        if odds > 1 and (effect := (term_rate - base_rate) / (1 - base_rate)) > 0.5:
            probabilities[term] = effect * odds / (1 + odds)
    return probabilities


def test_terms_and_scores_match_reference_implementation(spark, monkeypatch):
    toxic_word_counts = Counter(zub=30, zubzab=12, zubfex=9, wix=6, jox=1)
    examples = [
        (f"{random_text(n, 4)} {word}", 1)
        for n, word in enumerate(toxic_word_counts.elements())
    ]
    examples += [(random_text(-n, 5), 0) for n in range(400)] + [
        (f"{random_text(1000, 4)} wix", 0)
    ]
    docs = documents(
        spark,
        [(n, text, toxic) for n, (text, toxic) in enumerate(examples)],
        COLUMNS_WITH_LABEL,
    )
    model = fit_toxicity(docs, docs)
    probabilities = reference_term_probabilities(examples)
    assert model.lexicon.chances == pytest.approx(probabilities) and {
        "zub",
        "zub-",
        "wix",
    } <= set(probabilities)

    def reference_score(words: list[str]) -> float:
        total = sum(
            probabilities.get(word, probabilities.get(f"{word[:3]}-", 0))
            for word in set(words)
        )
        logit = np.dot(
            model.weights,
            [1, math.log1p(total), math.sqrt(100 * total / len(set(words)))],
        )
        return max(
            [
                1 / (1 + math.exp(-logit)),
                *(
                    probabilities[word]
                    for word in words
                    if probabilities.get(word, 0) >= 0.95
                ),
            ]
        )

    texts = [
        "kalo wix",
        "wix kalo wix",
        f"{random_text(5, 300)} wix",
        f"{random_text(5, 300)} zub",
        "kalo zubka wix",
        "kalo",
    ]
    assert apply_to_texts(spark, model.score, texts) == pytest.approx(
        [reference_score(text.split()) for text in texts]
    )

    monkeypatch.setattr(toxicity, "_IMPLAUSIBLY_MANY_TERMS", 2)
    with pytest.raises(ValueError, match="offensive terms"):
        fit_toxicity(docs, docs)


def test_training_sample_is_capped_and_excludes_unmatched_labels(spark):
    rows = [
        (n, f"{random_text(n, 6)} zub", 1) if n % 4 == 0 else (n, random_text(n, 6), 0)
        for n in range(400)
    ]
    docs = documents(spark, rows, COLUMNS_WITH_LABEL)
    unmatched_labels = spark.range(1000, 100_000).selectExpr(
        "id AS doc_id", "0 AS toxic"
    )
    baseline, with_unmatched = (
        fit_toxicity(
            docs, docs.select("doc_id", "toxic").union(extra_labels), max_examples=100
        )
        for extra_labels in (unmatched_labels.limit(0), unmatched_labels)
    )
    assert (baseline.lexicon.chances, baseline.weights) == (
        with_unmatched.lexicon.chances,
        with_unmatched.weights,
    )
    assert (
        0.9
        < baseline.lexicon.chances["zub"]
        < fit_toxicity(docs, docs).lexicon.chances["zub"]
    )


def test_held_out_labels_do_not_affect_scores(spark, sample, tmp_path):
    flipped = with_held_out_labels_flipped(spark, sample, tmp_path)
    assert_same_rows(
        reports.toxicity_scores(spark, flipped), reports.toxicity_scores(spark, sample)
    )


def test_retains_90_percent_of_held_out_recall_under_each_obfuscation(
    spark, large_sample
):
    docs = read_documents(spark, large_sample)
    model = fit_toxicity(docs, training_labels(spark, large_sample))
    labels_df = read_table(spark, large_sample, "labels").where(held_out())
    toxic_rows = docs.join(labels_df, "doc_id").where("toxic = 1").collect()
    term_pattern = re.compile(
        rf"(?i)\b(?:{'|'.join(term.rstrip('-') for term in model.lexicon.chances)})\w*"
    )

    def compute_recall(obfuscate) -> float:
        texts = [
            term_pattern.sub(lambda match: obfuscate(match[0]), row.text)
            for row in toxic_rows
        ]
        return np.mean(
            [score >= 0.5 for score in apply_to_texts(spark, model.score, texts)]
        )

    baseline_recall = compute_recall(str)
    assert [
        name
        for name, obfuscate in OBFUSCATORS.items()
        if compute_recall(obfuscate) < 0.9 * baseline_recall
    ] == []


def test_empty_training_set_predicts_non_toxic(spark):
    model = fit_toxicity(
        documents(spark, []), make_df(spark, "doc_id long, toxic int", [])
    )
    assert apply_to_texts(spark, model.score, ["idiot", "1d10t"]) == pytest.approx(
        [0.047] * 2, abs=0.001
    )
    assert apply_to_texts(spark, model.score, []) == []


def test_held_out_recall_and_precision_meet_thresholds(spark, large_sample):
    scored = reports.toxicity_scores(spark, large_sample).toPandas()
    assert len(scored) == read_table(spark, large_sample, "documents").count()
    assert (scored.predicted == (scored.score >= 0.5)).all()
    eval_set = scored[scored.held_out].merge(
        read_table(spark, large_sample, "labels").toPandas()
    )
    assert (
        eval_set.predicted[eval_set.toxic == 1].mean() > 0.9
        and eval_set.toxic[eval_set.predicted == 1].mean() > 0.95
    )
