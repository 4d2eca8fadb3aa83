"""Tests for stemming, stop word removal and vocabulary building."""

import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from reviewmill.functions.stemming import porter_stem
from reviewmill.plans import text
from reviewmill.plans.brand import resolve_stop_words
from reviewmill.sources.inputs import read
from tests.support import assert_same_rows, make_inputs

# Examples from Porter's paper with all steps applied, plus cases where the reference implementation differs from it.
STEMS = """
caresses:caress ponies:poni ties:ti caress:caress cats:cat feed:feed agreed:agre plastered:plaster bled:bled
motoring:motor sing:sing conflated:conflat troubled:troubl sized:size hopping:hop tanned:tan falling:fall hissing:hiss
fizzed:fizz failing:fail filing:file happy:happi sky:sky relational:relat conditional:condit rational:ration
valenci:valenc hesitanci:hesit digitizer:digit conformabli:conform radicalli:radic differentli:differ vileli:vile
analogousli:analog vietnamization:vietnam predication:predic operator:oper feudalism:feudal decisiveness:decis
hopefulness:hope callousness:callous formaliti:formal sensitiviti:sensit sensibiliti:sensibl triplicate:triplic
formative:form formalize:formal electriciti:electr electrical:electr hopeful:hope goodness:good revival:reviv
allowance:allow inference:infer airliner:airlin gyroscopic:gyroscop adjustable:adjust defensible:defens irritant:irrit
replacement:replac adjustment:adjust dependent:depend adoption:adopt homologou:homolog communism:commun activate:activ
angulariti:angular homologous:homolog effective:effect bowdlerize:bowdler probate:probat rate:rate cease:ceas
controll:control roll:roll generalizations:gener oscillators:oscil
is:is as:as incredibly:incred technology:technolog treatments:treatment 1990s:1990 syzygy:syzygi opinion:opinion
"""


@pytest.mark.parametrize(("word", "stem"), [pair.split(":") for pair in STEMS.split()])
def test_known_stems(word, stem):
    assert porter_stem(word) == stem


@given(
    st.from_regex(r"[a-z0-9]{0,6}(s|ed|ing|y|e|ll|ation|ness|[a-z])", fullmatch=True)
)
def test_stem_is_non_empty_and_no_longer_than_input(word):
    assert 0 < len(porter_stem(word)) <= len(word)


@pytest.mark.parametrize("datasets", ["sample", "awkward"])
def test_batched_stemming_matches_per_word_stemming(
    spark, request, configure, datasets
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    data_dir = request.getfixturevalue(datasets)
    stop_words = resolve_stop_words(spark, data_dir)

    def stem_text(raw_text: str | None) -> list[str]:
        words = re.sub(r"[^a-z0-9\s]", "", (raw_text or "").lower()).split()
        return [porter_stem(word) for word in words if word not in stop_words]

    expected = [
        (review.review_id, stem_text(review.text))
        for review in read(spark, data_dir, "y_reviews").collect()
    ]
    assert_same_rows(text.stemmed_tokens(spark, data_dir), expected)


def test_custom_stop_words_override_lexicon_stop_words(spark):
    data = make_inputs(
        spark,
        y_reviews=[{"review_id": "r", "text": "The staff's THE best"}],
        lexicon=[{"term": "the", "weight": 0, "is_stop": True}],
    )
    assert text.content_tokens(spark, data).first().text_processed == "staffs best"
    assert (
        text.content_tokens(spark, data, ["best", "staff's"]).first().text_processed
        == "the staffs the"
    )
    assert text.content_tokens(spark, data, []).first().token_count == 4


def test_vocabulary_size_limit_is_optional_and_breaks_ties_alphabetically(spark):
    data = make_inputs(
        spark, g_reviews=[{"text": "cc bb aa cc"}], y_reviews=[{"text": "dd CC x 4u"}]
    )
    full_vocabulary = [
        ("cc", 0, 3, 2),
        ("aa", 1, 1, 1),
        ("bb", 2, 1, 1),
        ("dd", 3, 1, 1),
    ]
    assert_same_rows(text.build_vocabulary(spark, data, size=None), full_vocabulary)
    assert_same_rows(text.build_vocabulary(spark, data, size=2), full_vocabulary[:2])
