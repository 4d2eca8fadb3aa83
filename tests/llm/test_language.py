"""Test cross-parsing against brute-force substring search, and language identification accuracy on held-out data."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, crc32, when

from reviewmill.llm import reports
from reviewmill.llm.corpus import read_table
from reviewmill.llm.language import (
    LanguageModel,
    count_phrases,
    fit_languages,
    parsing_automaton,
)
from tests.llm.corpora import documents, random_text

SYLLABLES = {
    "ka": "ka lo mi ne su",
    "kz": "ka lo mz ne sr",
    "ru": "да не по ро ст",
    "ja": "の に は を た",
}


def brute_force_phrase_count(text: bytes, reference: bytes) -> int:
    phrase_count, start = 0, 0
    for end in range(len(text)):
        if end == 0 or text[start : end + 1] not in reference:
            phrase_count, start = phrase_count + 1, end
    return phrase_count


def byte_strings(alphabet: str) -> st.SearchStrategy[bytes]:
    return st.builds(
        lambda text, repeats: text.encode() * repeats,
        st.text(alphabet, max_size=60),
        st.sampled_from([1, 30]),
    )


@settings(deadline=None, max_examples=60)
@given(
    st.lists(byte_strings("abcd"), max_size=4),
    st.lists(byte_strings("abc"), min_size=1, max_size=2),
)
def test_automaton_finds_longest_matches(texts, references):
    counts = count_phrases(
        texts, [parsing_automaton(reference) for reference in references]
    )
    assert counts.tolist() == [
        [brute_force_phrase_count(text, reference) for text in texts]
        for reference in references
    ]


def test_matches_are_not_split_in_long_texts():
    references = [random_text(0, 3000).encode(), b"ab" * 701, b"a" * 512, b"z"]
    texts = [
        random_text(1, 20_000).encode(),
        references[0] * 2,
        b"ab" * 9000,
        b"a" * 2048,
        b"a" * 2049,
    ]
    counts = count_phrases(
        texts, [parsing_automaton(reference) for reference in references]
    )
    assert counts.tolist() == [
        [brute_force_phrase_count(text, reference) for text in texts]
        for reference in references
    ]
    assert counts[0, 1] == 2


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (random_text(n, 40, syllables), language)
        for language, syllables in SYLLABLES.items()
        for n in range(10)
    ]
    rows += [(random_text(n, 400, SYLLABLES["ka"]), "ka") for n in range(100)] * 2
    rows += [("unlabelled", None), (None, "none"), ("123", "digits")]
    return documents(spark, rows, "text string, lang string")


def predict_languages(
    spark, model: LanguageModel, texts: list[str | None]
) -> list[tuple[str, float]]:
    rows = (
        documents(spark, enumerate(texts))
        .select("doc_id", model.identify("text"))
        .collect()
    )
    return [(prediction.language, prediction.score) for _, prediction in sorted(rows)]


def test_identifies_languages_with_imbalanced_training_data(spark, labelled):
    model = fit_languages(labelled)
    assert model.languages == tuple(sorted(SYLLABLES))
    texts = [
        random_text(999, 20, syllables).upper() for syllables in SYLLABLES.values()
    ]
    mostly_russian = (
        random_text(1, 30_000, SYLLABLES["ka"])
        + " "
        + random_text(2, 120_000, SYLLABLES["ru"])
    )
    predictions = predict_languages(
        spark, model, [*texts, mostly_russian, None, "", "12 + 3 …"]
    )
    assert [language for language, _ in predictions] == [
        *SYLLABLES,
        "ru",
        "und",
        "und",
        "und",
    ]
    assert all(0 < score < 1 for _, score in predictions[:5]) and all(
        score == 0 for _, score in predictions[5:]
    )


def test_reference_sample_is_bounded_and_independent_of_partitioning_and_duplicates(
    labelled,
):
    model_a, model_b = (
        fit_languages(df, reference_chars=1024)
        for df in (labelled, labelled.distinct().repartition(5))
    )
    assert (
        model_a.phrase_bits == model_b.phrase_bits
        and model_a.phrase_bits[model_a.languages.index("ka")] < 8 + 10.01
    )
    assert all(
        (a[1] == b[1]).all()
        for a, b in zip(model_a.automata.value, model_b.automata.value)
    )


def test_ties_pick_first_language_and_single_language_is_always_predicted(spark):
    assert predict_languages(
        spark, LanguageModel.of(spark, {"b": "same", "a": "same"}), ["some"]
    ) == [("a", 0.0)]
    assert predict_languages(
        spark, LanguageModel.of(spark, {"only": "one"}), ["другой"]
    ) == [("only", 1.0)]


def test_empty_training_set_predicts_undetermined(spark, labelled):
    assert predict_languages(spark, fit_languages(labelled.limit(0)), ["words"]) == [
        ("und", 0.0)
    ]
    assert predict_languages(spark, LanguageModel.of(spark, {"a": "text"}), []) == []


def test_predicts_language_of_held_out_documents(spark, sample):
    docs = read_table(spark, sample, "documents")
    results = (
        reports.languages(spark, sample)
        .join(docs.select("doc_id", "lang"), "doc_id")
        .toPandas()
    )
    assert (
        len(results) == docs.count()
        and results.score.between(0, 1).all()
        and 0.15 < results.held_out.mean() < 0.25
    )
    assert (results.lang == results.lang_pred)[results.held_out].mean() > 0.97


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    is_held_out = crc32(col("id").cast("string")) % 5 == 0
    text = when(is_held_out, "zzz").otherwise("aaa").alias("text")
    lang = when(is_held_out, "z").otherwise("a").alias("lang")
    spark.range(30).select(col("id").alias("doc_id"), text, lang).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert {
        row.lang_pred for row in reports.languages(spark, str(tmp_path)).collect()
    } == {"a"}
