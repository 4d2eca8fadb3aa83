"""Score the toxicity of deobfuscated text.

A lexicon of offensive terms, both whole words and stems, is learned from labelled texts. A logistic regression then
scores each text on the weighted count and the density of those terms. A high-confidence offensive word makes a text
toxic regardless of the text's length.
"""

import math
import string
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    exp,
    explode,
    expr,
    length,
    lit,
    log,
    make_valid_utf8,
    split,
    struct,
    substring_index,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from reviewmill.llm.deobfuscation import Decoder, fit_character_model
from reviewmill.llm.logistic import fit_logistic, sigmoid
from reviewmill.llm.staging import Scratch
from reviewmill.session import collect_bounded

_TYPOGRAPHIC_PUNCTUATION = "¡¿«»‘’“”„–—…\N{NO-BREAK SPACE}"
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# A stem is a prefix of a longer word, stored with a trailing hyphen.
_STEM_LENGTHS = range(3, 11)
# An offensive word also matches with a suffix, unless it is short enough to be a prefix of harmless words.
_ENDING_LENGTHS = range(1, 5)
_SHORTEST_INFLECTED = 5
# The prior odds that a term is offensive are this value divided by the number of terms.
_EXPECTED_TERMS = 10
# Far more offensive terms than any language has. Exceeding this limit fails the fit instead of truncating the lexicon.
_IMPLAUSIBLY_MANY_TERMS = 1_000_000
_HIGH_CONFIDENCE = 0.95
# Prior weights for the intercept, and for the log count and density of offensive terms.
_PRIOR_WEIGHTS = (-3.0, 2.0, 2.0)


def _tokenize(restored: str) -> list[bytes]:
    for mark in _TYPOGRAPHIC_PUNCTUATION:
        restored = restored.replace(mark, " ")
    return restored.encode().translate(_PUNCTUATION_TO_SPACE).split()


def _first_occurrence_contexts(restored: str) -> bytes:
    """Return a `context word` line per distinct word, where the context is the word before its first occurrence."""
    words = _tokenize(restored)
    contexts = dict(zip(reversed(words), [*reversed(words[:-1]), b"."]))
    return b"\n".join(map(b" ".join, zip(contexts.values(), contexts)))


def _map_restored_text(
    text: Column | str, char_model: Broadcast, func: Callable, return_type: pa.DataType
) -> Column:
    """Apply `func` to the deobfuscated text in an Arrow UDF."""

    @arrow_udf(from_arrow_type(return_type))
    def restore_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(char_model.value)
        for batch in batches:
            yield pa.array(
                (func(decoder.restore(value.as_py())) for value in batch),
                return_type,
                size=len(batch),
            )

    return restore_batches(make_valid_utf8(text))


class Lexicon:
    """Offensive words and stems, each with its probability of making a text toxic."""

    def __init__(self, probabilities: Mapping[str, float]):
        self.chances = probabilities
        self._heads = {term.encode()[: min(_STEM_LENGTHS)] for term in probabilities}

    def _chance_by_any_form(self, word: str) -> float:
        stems = (word[:size] + "-" for size in _STEM_LENGTHS if size < len(word))
        uninflected = (
            word[:-size]
            for size in _ENDING_LENGTHS
            if len(word) - size >= _SHORTEST_INFLECTED
        )
        return max(self.chances.get(term, 0.0) for term in (word, *stems, *uninflected))

    def measure(self, words: Iterable[bytes]) -> tuple[float, float, float]:
        """The amount and the density of offensive terms among a text's distinct words, and its worst word's chance."""
        distinct = set(words)
        prefixes = self._heads
        prefix_len = min(_STEM_LENGTHS)
        get_prob = self.chances.get
        candidates = [
            word.decode() for word in distinct if word[:prefix_len] in prefixes
        ]
        total = math.fsum(map(self._chance_by_any_form, candidates))
        max_prob = max((get_prob(word, 0.0) for word in candidates), default=0.0)
        return (
            math.log1p(total),
            math.sqrt(100 * total / max(len(distinct), 1)),
            max_prob,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """The character model, the offensive terms, and the weights of the constant, their amount and their density."""

    characters: Broadcast
    lexicon: Lexicon
    weights: tuple[float, ...]

    def restore(self, text: Column | str) -> Column:
        """Lowercase the full text and undo leetspeak, spacing and repetition. Null is treated as empty."""
        return _map_restored_text(text, self.characters, str, pa.string())

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full deobfuscated text is toxic. Null or empty text scores as clean text."""
        lexicon, (intercept, count_weight, density_weight) = self.lexicon, self.weights

        def predict_probability(restored: str) -> float:
            log_count, density, max_word_prob = lexicon.measure(_tokenize(restored))
            model_prob = sigmoid(
                intercept + count_weight * log_count + density_weight * density
            )
            return (
                max(model_prob, max_word_prob)
                if max_word_prob >= _HIGH_CONFIDENCE
                else model_prob
            )

        return _map_restored_text(
            text, self.characters, predict_probability, pa.float64()
        )


def _count_stems(word_counts: DataFrame) -> DataFrame:
    """Aggregate `word_counts` (term, toxic, all) by stem, excluding the next-letter branch with the most toxic uses.

    A stem must therefore be offensive across continuations: "pathetic" being an insult says nothing about "pathway".
    """
    stem_lengths = F.filter(
        lit(list(_STEM_LENGTHS)), lambda size: size < length("term")
    )
    branches = (
        word_counts.select("*", explode(stem_lengths).alias("size"))
        .groupBy(expr("left(term, size + 1) AS branch"))
        .agg(F.sum("toxic").alias("toxic"), F.sum("all").alias("all"))
    )
    top_branch = F.max(struct("toxic", "all"))
    totals = (
        (F.sum(column) - top_branch[column]).alias(column)
        for column in ("toxic", "all")
    )
    return (
        branches.groupBy(expr("left(branch, length(branch) - 1) || '-' AS term"))
        .agg(*totals)
        .where("`all` > 0")
    )


def _fit_lexicon(examples: DataFrame, scratch: Scratch) -> Lexicon:
    """Learn the terms in `examples` (toxic, first_uses) that on their own make a text toxic more often than not.

    Evidence is counted per distinct context rather than per text, so that a heavily duplicated text does not skew the
    counts. Each term's effect is scaled by the posterior probability that it is not noise. Terms that are more likely
    noise are dropped, because their small probabilities would accumulate in a long text.
    """
    lines = examples.select(
        "toxic", explode(split("first_uses", "\n")).alias("line")
    ).where("line != ''")
    occurrences = lines.select(
        substring_index("line", " ", -1).alias("term"), F.hash("line"), "toxic"
    ).distinct()
    word_counts = scratch.save(
        occurrences.groupBy("term").agg(
            count_if("toxic").alias("toxic"), F.count("*").alias("all")
        )
    )
    term_counts = word_counts.unionByName(scratch.save(_count_stems(word_counts)))
    n_terms, toxic_count, total_count = term_counts.agg(
        F.count("*"), F.sum("toxic"), F.sum("all")
    ).first()
    if not n_terms:
        return Lexicon({})
    base_rate = (toxic_count + 1) / (total_count + 2)
    term_rate = (col("toxic") + 1) / (col("all") + 2)
    log_likelihood_ratio = col("toxic") * log(term_rate / base_rate) + (
        col("all") - col("toxic")
    ) * log((1 - term_rate) / (1 - base_rate))
    posterior = 1 / (1 + n_terms / _EXPECTED_TERMS * exp(-log_likelihood_ratio))
    effect = (term_rate - base_rate) / (1 - base_rate)
    scored = term_counts.where((effect > 0.5) & (posterior > 0.5)).select(
        "term", (effect * posterior).alias("chance")
    )
    return Lexicon(
        dict(
            collect_bounded(
                scored, _IMPLAUSIBLY_MANY_TERMS, "the list of offensive terms"
            )
        )
    )


def _fit_weights(examples: DataFrame, lexicon: Lexicon) -> tuple[float, ...]:
    """Fit the logistic regression weights. Examples are binned by log count and density, so few rows are collected."""

    @arrow_udf("array<double>")
    def extract_features(contexts: pa.Array) -> pa.Array:
        features = (
            lexicon.measure(value.as_py().encode().split()[1::2]) for value in contexts
        )
        return pa.array(
            [
                [1.0, round(log_count, 2), round(density, 1)]
                for log_count, density, _ in features
            ]
        )

    bins = sorted(
        examples.groupBy(extract_features("first_uses").alias("features"), "toxic")
        .count()
        .collect()
    )
    table = np.array(
        [[*values, toxic, count] for values, toxic, count in bins]
    ).reshape(-1, len(_PRIOR_WEIGHTS) + 2)
    return tuple(
        fit_logistic(
            table[:, :-2], table[:, -2], table[:, -1], np.array(_PRIOR_WEIGHTS)
        ).tolist()
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    max_examples: int = 30_000,
) -> ToxicityModel:
    """Learn the character model from all `docs`, and the offensive terms from `labels` (id, label; 1 is toxic).

    Terms and weights are learned from the whole texts of at most `max_examples` ids that have both a document and a
    label, chosen by their hash. Other labels, and those with a null id or value, change nothing, nor do other columns.
    An id that is labelled both ways counts as toxic. A repeated document adds no evidence for a term, but counts each
    time in the character model and the weights. Without any example, every text scores just under 0.05.
    """
    char_model = docs.sparkSession.sparkContext.broadcast(
        fit_character_model(docs, text)
    )
    valid_labels = labels.select(
        col(id).alias("id"), (col(label).cast("int") == 1).alias("toxic")
    ).dropna()
    deduped_labels = valid_labels.groupBy("id").agg(F.max("toxic").alias("toxic"))
    matched_labels = deduped_labels.join(
        docs.select(col(id).alias("id")).distinct(), "id", "left_semi"
    )
    sample = matched_labels.orderBy(xxhash64("id"), "id").limit(max_examples)
    training_docs = docs.select(col(id).alias("id"), col(text).alias("text")).join(
        broadcast(sample), "id"
    )
    contexts = _map_restored_text(
        "text", char_model, _first_occurrence_contexts, pa.binary()
    ).cast("string")

    with Scratch(docs.sparkSession) as scratch:
        examples = scratch.save(
            training_docs.select("toxic", contexts.alias("first_uses"))
        )
        lexicon = _fit_lexicon(examples, scratch)
        return ToxicityModel(char_model, lexicon, _fit_weights(examples, lexicon))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5, text: str = "text"
) -> DataFrame:
    """Return the rows that score below `threshold`, with all their columns. Each row is scored on its text alone."""
    return docs.where(model.score(text) < threshold)
