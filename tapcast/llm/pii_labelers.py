"""PII candidate recognizers and labeling functions, implemented with built-in Spark expressions."""

from collections.abc import Callable
from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    concat,
    conv,
    flatten,
    forall,
    isnotnull,
    left,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from tapcast.llm import gazetteers
from tapcast.llm.expressions import let, prefix_scan

CONTEXT_CHARS = 48

# Prior accuracy of each labeler, assumed before fitting on a corpus.
LABELER_PRIORS = {
    "regex_validity": 0.95,
    "regex_layout": 0.7,
    "gazetteer_known": 0.75,
    "gazetteer_surname": 0.8,
    "gazetteer_harmless": 0.9,
    "context_cue": 0.93,
    "context_counter_cue": 0.85,
    "context_fragment": 0.85,
}


class Recognizer(NamedTuple):
    """A candidate regex for one entity type, with the rules that labelers apply to its matches.

    `pattern` runs only on text that passes the `trigger` prefilter. Valid matches from a `certain` recognizer are
    treated as PII regardless of the other votes. `layout`, `known` and `harmless` are regexes applied to the match,
    and `cues` are context keywords that precede it.
    """

    kind: str
    trigger: str
    pattern: str
    cues: str
    certain: bool = False
    valid: Callable[[Column], Column] | None = None
    layout: str | None = None
    known: str | None = None
    harmless: str | None = None


def _regex_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, i: Column) -> Column:
        return (
            when(i % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    def passes_luhn(digits: Column) -> Column:
        return (
            aggregate(
                transform(split(reverse(digits), ""), luhn_term),
                lit(0),
                lambda acc, x: acc + x,
            )
            % 10
            == 0
        )

    return let(
        _extract_digits(value),
        lambda digits: length(digits).between(14, 19) & passes_luhn(digits),
    )


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(10, 15)


def _is_ssn(value: Column) -> Column:
    return ~value.rlike("^(?:000|666|9)|-00-|-0000")


def _is_iban(value: Column) -> Column:
    def update_mod97(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    rotated = regexp_replace(translate(value, " ", ""), "^(....)(.*)", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_mod97) == 1


_EMAIL_OPTIONS = {
    "cues": "contact correo courriel e-mail email mail reach write",
    "known": rf"(?i)\b{_regex_alternation(gazetteers.EMAIL_TLDS)}$",
    "harmless": rf"(?i)^{_regex_alternation(gazetteers.ROLE_MAILBOXES)}[^\w.]",
}
_GROUPED_CARD_PATTERN = r"\d{4}([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5})"
_CARD_OPTIONS = {
    "cues": "amex card carte karte kreditkarte mastercard tarjeta visa",
    "valid": _is_card,
    "layout": f"^{_GROUPED_CARD_PATTERN}$",
    "known": f"^{_regex_alternation(gazetteers.CARD_PREFIXES)}",
}
_PHONE_KEYWORDS = "call cell fax mobile phone tel telefon telephone teléfono téléphone"
_NAME_WORD_PATTERN = r"\p{Lu}\p{Ll}++"

# Lookbehinds and possessive quantifiers give the same matches as the plain patterns, but run in linear time without
# recursion on arbitrarily long runs of letters or digits. Recognizer order breaks ties on span start offset.
RECOGNIZERS = (
    Recognizer(
        "email",
        "at_sign",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        certain=True,
        valid=isnotnull,
        **_EMAIL_OPTIONS,
    ),
    Recognizer(
        "ip",
        "digit",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        "address client host ip login server",
        certain=True,
        valid=_is_ip,
        harmless=r"^(?:0|10|127|192\.168|255)\.",
    ),
    Recognizer(
        "card",
        "digit",
        r"[0-9](?:[ -]?[0-9]){13,}+",
        certain=True,
        harmless=r"^(?:\d[ -]?){20}",
        **_CARD_OPTIONS,
    ),
    Recognizer(
        "phone",
        "digit",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _PHONE_KEYWORDS,
        certain=True,
        valid=_is_phone,
        known=rf"^\+{_regex_alternation(gazetteers.CALLING_CODES)}",
    ),
    Recognizer(
        "phone",
        "digit",
        r"(?:\(\d{3}\) ?|\b\d{3}[ .-])\d{3}[ .-]\d{4}\b|\b0\d{1,4}[ /-]\d{3,4} ?\d{3,4}\b|\b0\d(?:[ .]\d\d){4}\b",
        _PHONE_KEYWORDS,
        layout=r"^\(|^\d{3}([.-])\d{3}\1|^0\d(?:[ .]\d\d){4}",
        harmless=r"^\(?0?8(?:00|66|77|88)\b",
    ),
    Recognizer(
        "email",
        "spelled_at",
        r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++",
        layout=r"[\[(]dot[\])]",
        **_EMAIL_OPTIONS,
    ),
    # Catches a card number adjacent to another number, which the `certain` recognizer matches as a single number.
    Recognizer(
        "card",
        "digit",
        rf"\b(?:\d{{14,19}}|{_GROUPED_CARD_PATTERN})\b",
        **_CARD_OPTIONS,
    ),
    Recognizer(
        "ssn", "digit", r"\b\d{3}-\d\d-\d{4}\b", "security ssn taxpayer", valid=_is_ssn
    ),
    Recognizer(
        "iban",
        "digit",
        r"\b[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
        "account compte cuenta iban konto",
        valid=_is_iban,
        known=f"^{_regex_alternation(gazetteers.IBAN_COUNTRIES)}",
    ),
    Recognizer(
        "secret",
        "digit",
        r"(?<![\w-])(?=[A-Za-z_-]*+\d)(?=[\d_-]*+[A-Za-z])[\w-]{20,}+",
        "apikey bearer key passwd password secret token",
        known=f"^{_regex_alternation(gazetteers.API_KEY_PREFIXES)}",
    ),
    Recognizer(
        "address",
        "digit",
        rf"\b\d{{1,5}}(?: {_NAME_WORD_PATTERN}){{1,3}} {_regex_alternation(gazetteers.STREET_SUFFIXES)}\b",
        "address deliver home lives resides ship",
        known=f"{_regex_alternation(gazetteers.STREET_SUFFIXES)}$",
    ),
    Recognizer(
        "name",
        "any",
        rf"(\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}++)(?= \p{{Lu}})(?! \1(?!\p{{L}}))(?<!\b{_regex_alternation(gazetteers.TITLES)})"
        rf"(?: \p{{Lu}}\.)?(?: {_NAME_WORD_PATTERN}(?!\p{{L}})){{1,2}}",
        f"{gazetteers.TITLES} name named nom nombre patient regards signed sincerely",
        known=rf"(?iu)(?:^| ){_regex_alternation(gazetteers.GIVEN_NAMES)} ",
        harmless=rf"(?i)\b{_regex_alternation(gazetteers.INSTITUTIONS)}\b|(?:^| )(\p{{L}}++) \1(?: |$)",
    ),
)

_CANDIDATES_TYPE = "array<struct<start: int, finder: int, end: int, value: string, before: string, after: string>>"


def find_candidates(text: Column) -> Column:
    """Return each recognizer's leftmost non-overlapping matches, sorted by start offset and then recognizer index.

    Each candidate has start and end offsets in code points, the recognizer index (`finder`), the matched value,
    and the context before and after it. `text` must not be null.
    """

    def run_recognizers(has_digit: Column) -> Column:
        triggers = {
            "digit": has_digit,
            "at_sign": text.contains("@"),
            "spelled_at": text.contains("[at") | text.contains("(at"),
            "any": lit(True),
        }
        matches = [
            when(triggers[recognizer.trigger], _find_matches(text, i))
            for i, recognizer in enumerate(RECOGNIZERS)
        ]
        return sort_array(flatten(array_compact(array(*matches)))).cast(
            _CANDIDATES_TYPE
        )

    return let(text.rlike("[0-9]"), run_recognizers)


def get_entity_type(candidate: Column) -> Column:
    """Return the entity type of the recognizer that produced the candidate."""
    return lit([recognizer.kind for recognizer in RECOGNIZERS])[candidate["finder"]]


def is_certain(candidate: Column, labeler_votes: Column) -> Column:
    """Return whether the candidate comes from a `certain` recognizer and has a positive validity vote."""
    return lit([recognizer.certain for recognizer in RECOGNIZERS])[
        candidate["finder"]
    ] & (labeler_votes[0] == 1)


def votes(candidate: Column) -> Column:
    """Return each labeler's vote in `LABELER_PRIORS` order: 1 for PII, -1 for non-PII, and 0 to abstain."""
    value, before, after, recognizer_idx = (
        candidate[field] for field in ("value", "before", "after", "finder")
    )

    def apply_rule(field: str, predicate: Callable) -> Column:
        rules = [
            (i, rule)
            for i, recognizer in enumerate(RECOGNIZERS)
            if (rule := getattr(recognizer, field))
        ]
        return reduce(
            lambda acc, case: acc.when(recognizer_idx == case[0], predicate(case[1])),
            rules,
            F,
        )

    def vote(condition: Column, label: int) -> Column:
        return when(condition, label).otherwise(0)

    is_name = get_entity_type(candidate) == "name"
    has_keyword = apply_rule(
        "cues", lambda keywords: before.rlike(_preceding_keyword_pattern(keywords))
    )
    # Any word is capitalized at the start of a sentence, so capitalization there does not indicate a name.
    starts_sentence = before.rlike(
        rf"(?:^|(?<!\b{_regex_alternation(gazetteers.TITLES)})[.!?\n|])\s*+\z"
    )
    labeler_votes = {
        "regex_validity": coalesce(
            2 * apply_rule("valid", lambda validator: validator(value)).cast("int") - 1,
            lit(0),
        ),
        "regex_layout": vote(apply_rule("layout", value.rlike), 1),
        "gazetteer_known": when(apply_rule("known", value.rlike), 1).otherwise(
            vote(is_name, -1)
        ),
        "gazetteer_surname": vote(
            is_name & value.rlike(rf"(?iu) {_regex_alternation(gazetteers.SURNAMES)}$"),
            1,
        ),
        "gazetteer_harmless": vote(apply_rule("harmless", value.rlike), -1),
        "context_cue": vote(has_keyword, 1),
        "context_counter_cue": vote(
            when(is_name, starts_sentence).otherwise(
                before.rlike(_preceding_keyword_pattern(gazetteers.NON_PII_KEYWORDS))
            ),
            -1,
        ),
        "context_fragment": vote(
            before.rlike(r"(?:[\p{L}\p{N}/]|\d[.-])\z")
            | after.rlike(r"^(?:\p{L}|[.-]?\d)"),
            -1,
        ),
    }
    return array(*(labeler_votes[name] for name in LABELER_PRIORS))


def extract_candidate_features(candidate: Column) -> Column:
    """Return the classifier features used alongside the votes: recognizer bias, span shape and adjacent words."""
    shape = left(candidate["value"], lit(CONTEXT_CHARS))
    for pattern, replacement in ((r"\p{Lu}+", "A"), (r"\p{Ll}+", "a"), (r"\d", "9")):
        shape = regexp_replace(shape, pattern, replacement)
    return array(
        lit(""),
        shape,
        lower(regexp_extract(candidate["before"], r"(?<!\p{L})(\p{L}++)\P{L}*+\z", 1)),
        lower(regexp_extract(candidate["after"], r"\p{L}+", 0)),
    )


def _preceding_keyword_pattern(keywords: str) -> str:
    """Build a regex for text ending in one of `keywords`, optionally followed by up to two linking words."""
    return rf"(?iu)(?<!\p{{L}}){_regex_alternation(keywords)}(?:\P{{L}}{{1,3}}(?:at|is|me|no|number|on|to|us)){{0,2}}\P{{L}}{{0,5}}\z"


def _find_matches(text: Column, recognizer_idx: int) -> Column:
    """Find a recognizer's matches, deriving offsets from the cumulative lengths of alternating gaps and matches."""
    pattern = lit(RECOGNIZERS[recognizer_idx].pattern)

    def build_candidates(values: Column, gaps: Column) -> Column:
        ends = prefix_scan(
            transform(values, lambda value, i: length(gaps[i]) + length(value)), add
        )
        return transform(
            ends,
            lambda end, i: struct(
                (end - length(values[i])).alias("start"),
                lit(recognizer_idx).alias("finder"),
                end.alias("end"),
                values[i].alias("value"),
                right(gaps[i], lit(CONTEXT_CHARS)).alias("before"),
                left(gaps[i + 1], lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    return let(
        regexp_extract_all(text, pattern, 0),
        lambda values: when(
            size(values) > 0,
            let(split(text, pattern), lambda gaps: build_candidates(values, gaps)),
        ),
    )
