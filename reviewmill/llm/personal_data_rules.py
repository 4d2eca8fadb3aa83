"""Personal data rules: candidate detectors, and the regex, gazetteer and context labelers that vote on their matches.

Patterns use possessive quantifiers and match only from the start of a run, so they take linear time and cannot overflow
the stack on any input.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    forall,
    isnotnull,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    transform,
    when,
)

from reviewmill.llm.expressions import let

# Frequent given names in English, French, German and Spanish.
GIVEN_NAMES = """
    Alejandro Alice Ana Andrea Andreas Andrew Anna Anne Antonio Barbara Brian Camille Carlos Carmen Catherine Charles
    Christian Christopher Claire Claudia Daniel David Elena Elizabeth Emily Emma Francisco François George Hans Helen
    Isabel Isabelle Jacques James Jane Javier Jean Jennifer Jessica John Jorge José Joseph Juan Julia Jürgen Karen Kevin
    Klaus Laura Linda Lisa Lucía Luis Manuel Margaret Maria María Marie Martin Mary Matthew Michael Michel Miguel Monika
    Nancy Nathalie Nicolas Olivia Pablo Patricia Paul Pedro Peter Petra Philippe Pierre Richard Robert Sabine Sandra
    Sarah Sofia Sophie Stefan Steven Susan Thomas Ursula William Wolfgang
""".split()
# Words that mark a name as that of an organisation, a place or a document.
NON_PERSONAL_WORDS = """
    Airport Bank Center City College Commons Company Corporation County Foundation Hospital Hotel Inc Institute Library
    License Ltd Museum Park Press River School Software Station University
""".split()
STREET_TYPES = "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Square Street St Terrace Way".split()
TITLES = "Dear Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra".split()
# Context words indicating that the following number or name is not personal data.
NON_PERSONAL_CUES = "build chapter invoice isbn model order part release section serial sku ticket version".split()
# Common placeholders used instead of a real value.
PLACEHOLDERS = (
    "changeme dummy false none null placeholder redacted required todo true".split()
)


def _any_of(words: list[str]) -> str:
    return f"(?:{'|'.join(words)})"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (1 + position % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    reversed_digits = regexp_extract_all(reverse(digits), lit("."), 0)
    return (
        aggregate(
            transform(reversed_digits, weight_digit), lit(0), lambda acc, x: acc + x
        )
        % 10
        == 0
    )


def _is_card(value: Column) -> Column:
    return let(
        _extract_digits(value),
        lambda digits: length(digits).between(14, 19) & _passes_luhn(digits),
    )


def _is_ip(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: octet.rlike("^0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})$"),
    )


def _matches(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(pattern)


@dataclass(frozen=True)
class Detector:
    """Proposes the leftmost non-overlapping matches of `pattern` as candidates for one `kind` of personal data.

    `check` validates a value's format, `known` is a regex of gazetteer values, and `cues` is a regex of context words
    that precede such a value. If the detector is `certain`, a match that passes `check` is personal data regardless of
    the votes. A `vague` pattern has low precision, so its matches need support from a gazetteer or a context cue.
    """

    kind: str
    pattern: str
    cues: str
    check: Callable[[Column], Column] | None = None
    known: str | None = None
    certain: bool = False
    vague: bool = False


_EMAIL_CUES = "contact|correo|courriel|e-?mail|mail|reach|write"
_EMAIL_TLD_PATTERN = r"(?i)\b(?:com|de|edu|es|fr|gov|net|org|uk)$"
_PHONE_CUES = "call|cell|fax|mobile|phone|tel|telefon|teléfono|téléphone"
_SECRET_CUES = "api_?key|key|passwd|password|pwd|secret|token"
_CAPITALISED_WORD_PATTERN = r"\p{Lu}\p{Ll}++"

DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _EMAIL_CUES,
        check=isnotnull,
        known=_EMAIL_TLD_PATTERN,
        certain=True,
    ),
    Detector(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        "address|client|host|ip|login",
        _is_ip,
        certain=True,
    ),
    Detector(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        "amex|card|carte|karte|mastercard|tarjeta|visa",
        check=_is_card,
        known=r"^(?:4[0-9]|5[1-5]|3[47]|6[05])(?:[\x20-]?[0-9]){11,17}$",
        certain=True,
    ),
    Detector(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        _PHONE_CUES,
        check=lambda value: length(_extract_digits(value)).between(10, 15),
        known=r"^\+(?:1|33|34|44|49|52)[\x20(.-]",
        certain=True,
    ),
    Detector(
        "phone",
        r"[(0-9](?<![0-9]{2})[0-9]{2,3}+(?:\)\x20?|[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
        _PHONE_CUES,
        check=_matches(
            r"^(?:\([2-9][0-9]{2}\)|[2-9][0-9]{2}[^0-9)]|0[0-9]{2,3}[^0-9)])"
        ),
    ),
    Detector(
        "email",
        r"(?<![\w.-])[\w.-]++\x20?[\[(]at[\])]\x20?[\w-]++(?:(?:\.|\x20?[\[(]dot[\])]\x20?)[\w-]++)++",
        _EMAIL_CUES,
        known=_EMAIL_TLD_PATTERN,
        vague=True,
    ),
    Detector(
        "national_id",
        r"[0-9](?<![0-9-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        "social security|ssn|taxpayer",
        check=_matches("^(?!000|666|9)...-(?!00)..-(?!0000)"),
    ),
    Detector(
        "credential",
        r"""(?:(?<=[=:"'])|(?<=[=:]\x20)|(?=AKIA|ghp_|sk-|xox))(?<!\w)\w[\w+/-]{7,}+""",
        _SECRET_CUES,
        check=_matches("^(?=[^0-9]*+[0-9])[^A-Za-z]*+[A-Za-z]"),
        known="^(?:AKIA|ghp_|sk-|xox[bp]-)",
        vague=True,
    ),
    Detector(
        "address",
        rf"[0-9](?<![0-9]{{2}})[0-9]{{0,4}}+(?:\x20{_CAPITALISED_WORD_PATTERN}){{2,4}}",
        "address|adresse|dirección|lives|resides",
        known=rf"\x20{_any_of(STREET_TYPES)}\b",
        vague=True,
    ),
    Detector(
        "name",
        rf"(?=\p{{Lu}})(?!{_any_of(TITLES)}\b){_CAPITALISED_WORD_PATTERN}\x20(?!{_any_of(GIVEN_NAMES + TITLES)}\.?\x20\p{{Lu}})"
        + _CAPITALISED_WORD_PATTERN,
        "|".join([*TITLES, "name", "nom", "nombre", "signed"]),
        known=rf"^{_any_of(GIVEN_NAMES)}\x20",
        vague=True,
    ),
)
KINDS = tuple(dict.fromkeys(detector.kind for detector in DETECTORS))

# Prior accuracy of each labeler, before fitting on the corpus. Labelers that rarely vote have the highest priors.
LABELERS = {
    "form": 0.7,
    "filler": 0.95,
    "fragment": 0.8,
    "listed": 0.8,
    "impersonal": 0.95,
    "cue": 0.8,
    "counter_cue": 0.95,
    "unsupported": 0.8,
}
SPAN_FEATURES = ("has_digit", "mixed_case", "long", "opens_sentence", "follows_colon")


def apply_labelers(
    detector: Detector, before: Column, value: Column, after: Column
) -> Column:
    """Return the votes of the `LABELERS` on a match: 1 for personal data, -1 against, 0 to abstain."""

    def is_preceded_by(cues: str) -> Column:
        return before.rlike(
            rf"(?iU)(?<!\p{{L}})(?:{cues})(?:\W++\w{{1,6}}+){{0,2}}\W*+$"
        )

    def vote(condition: Column, label: int) -> Column:
        return when(condition, label).otherwise(0)

    is_known = value.rlike(detector.known) if detector.known else lit(False)
    has_cue = is_preceded_by(detector.cues)
    votes = {
        "form": (
            when(detector.check(value), int(not detector.vague)).otherwise(-1)
            if detector.check
            else lit(0)
        ),
        "filler": vote(
            value.rlike(
                rf"(?i)^(?:\W*+(\w)(?:\1|\W)*+|(\S++)\x20\2|{_any_of(PLACEHOLDERS)})$"
            ),
            -1,
        ),
        "fragment": vote(before.rlike(r"(?U)\w\z") | after.rlike(r"(?U)^\w"), -1),
        "listed": vote(is_known, 1),
        "impersonal": vote(
            concat(value, after).rlike(
                rf"^(?:\S++\x20){{0,2}}{_any_of(NON_PERSONAL_WORDS)}\b"
            ),
            -1,
        ),
        "cue": vote(has_cue, 1),
        "counter_cue": vote(is_preceded_by("|".join(NON_PERSONAL_CUES)), -1),
        "unsupported": vote(~is_known & ~has_cue, -1) if detector.vague else lit(0),
    }
    return array(*(votes[labeler] for labeler in LABELERS)).cast("array<tinyint>")


def extract_span_features(before: Column, value: Column) -> Column:
    """Return a match's `SPAN_FEATURES` as 0 or 1. Labelers do not use them; the classifier learns their weights."""
    features = {
        "has_digit": value.rlike("[0-9]"),
        "mixed_case": value.rlike(r"\p{Lu}") & value.rlike(r"\p{Ll}"),
        "long": length(value) >= 16,
        "opens_sentence": before.rlike(r"(?:^|[.!?\n])\s*+\z"),
        "follows_colon": before.rlike(r"""[:=][\s"']*+\z"""),
    }
    return array(*(features[name] for name in SPAN_FEATURES)).cast("array<tinyint>")
