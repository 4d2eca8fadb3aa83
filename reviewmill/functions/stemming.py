"""Porter stemmer, based on M. F. Porter, "An algorithm for suffix stripping" (1980).

Includes the reference implementation's three departures from the paper: words of up to two characters are not stemmed,
and step 2 has the rules bli -> ble and logi -> log.
"""

import functools
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STEM_CACHE_SIZE = 200_000

# Suffix rules for steps 1a, 2, 3 and 4 of the paper.
_STEP_1A = {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}
_STEP_2 = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "bli": "ble",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
    "logi": "log",
}
_STEP_3 = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
_STEP_4 = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split(),
    "",
)


def _consonant_vowel_pattern(word: str) -> str:
    """Map each vowel to 'v' and each consonant to 'c'. A 'y' counts as a vowel when it follows a consonant."""
    pattern = []
    for letter in word:
        pattern.append(
            "v"
            if letter in "aeiou" or (letter == "y" and pattern[-1:] == ["c"])
            else "c"
        )
    return "".join(pattern)


def _measure(word: str) -> int:
    return _consonant_vowel_pattern(word).count("vc")


def _ends_in_short_syllable(word: str) -> bool:
    return _consonant_vowel_pattern(word).endswith("cvc") and word[-1] not in "wxy"


def _replace_suffix(word: str, rules: dict[str, str], min_measure: int) -> str:
    """Apply the rule with the longest matching suffix if the stem's measure is at least `min_measure`."""
    suffix = max(filter(word.endswith, rules), key=len, default="")
    stem = word.removesuffix(suffix)
    if (
        not suffix
        or _measure(stem) < min_measure
        or (suffix == "ion" and not stem.endswith(("s", "t")))
    ):
        return word
    return stem + rules[suffix]


def _strip_inflection(word: str) -> str:
    """Apply step 1b: remove -ed or -ing, then undouble a final consonant or restore a final 'e' where needed."""
    if word.endswith("eed"):
        return _replace_suffix(word, {"eed": "ee"}, 1)
    stem = _replace_suffix(word, {"ed": "", "ing": ""}, 0)
    if stem == word or "v" not in _consonant_vowel_pattern(stem):
        return word
    if stem.endswith(stem[-1] * 2) and _consonant_vowel_pattern(stem).endswith("c"):
        return stem if stem[-1] in "lsz" else stem[:-1]
    needs_final_e = stem.endswith(("at", "bl", "iz")) or (
        _measure(stem) == 1 and _ends_in_short_syllable(stem)
    )
    return stem + "e" if needs_final_e else stem


def porter_stem(word: str) -> str:
    """Return the stem of a lowercase word. Digits count as consonants."""
    if len(word) <= 2:
        return word
    word = _strip_inflection(_replace_suffix(word, _STEP_1A, 0))
    if word.endswith("y") and "v" in _consonant_vowel_pattern(word[:-1]):
        word = word[:-1] + "i"
    for rules, min_measure in ((_STEP_2, 1), (_STEP_3, 1), (_STEP_4, 2)):
        word = _replace_suffix(word, rules, min_measure)
    word = _replace_suffix(
        word, {"e": ""}, 2 if _ends_in_short_syllable(word[:-1]) else 1
    )
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word


def stem_words(words: Column | str) -> Column:
    """Stem every word in a non-null array column.

    Batches are dictionary-encoded and stems are cached, so a task stems each distinct word once, without a shuffle.
    """

    @arrow_udf("array<string>")
    def stem_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cached_stem = functools.lru_cache(_STEM_CACHE_SIZE)(porter_stem)
        for batch in batches:
            encoded = batch.values.dictionary_encode()
            stems = pa.array(
                [cached_stem(word) for word in encoded.dictionary.to_pylist()],
                batch.type.value_type,
            )
            yield pa.ListArray.from_arrays(batch.offsets, stems.take(encoded.indices))

    return stem_batches(words)
