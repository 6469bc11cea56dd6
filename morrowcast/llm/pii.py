"""Detect and redact PII and secrets using only built-in DataFrame functions, without a shuffle.

A regular expression finds candidate spans, a validator such as the Luhn or mod-97 checksum confirms them, and nearby
context words raise or lower their score. The patterns are possessive and anchored at the start of a run, so a long run
of letters or digits is matched in linear time and cannot overflow the stack.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    element_at,
    encode,
    exists,
    expr,
    forall,
    get,
    greatest,
    least,
    left,
    lit,
    log2,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
)

from morrowcast.functions.expressions import evaluate_once

CONTEXT_CHARS = 40
CONTEXT_BOOST = 0.3
NEGATIVE_CONTEXT_PENALTY = 0.2
SCORE_THRESHOLD = 0.5

# Context words suggesting that a number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = (
    "invoice",
    "isbn",
    "order",
    "serial",
    "sku",
    "tracking",
    "version",
)

# Countries whose IBANs end in a full group of four, keyed by IBAN length. Only the length tells where these end.
FULL_GROUP_COUNTRIES = {
    16: "BE",
    20: "AT BA EE KZ LT LU MN XK",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    32: "LC",
}

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, score: double>>"


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive scan of a non-empty array with doubling strides; appending one by one would be quadratic."""

    def step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        exponents = sequence(lit(0), log2(size(array)).cast("int"))
        return aggregate(
            transform(exponents, lambda exponent: F.pow(2, exponent).cast("int")),
            array,
            step,
        )

    return evaluate_once(values, scan)


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _digit_sum(digits: Column, term_fn: Callable[[Column, Column], Column]) -> Column:
    terms = transform(split(digits, ""), lambda digit, i: term_fn(digit.cast("int"), i))
    return aggregate(terms, lit(0), lambda acc, x: acc + x)


def is_card_number(match: Column) -> Column:
    """Check that the match has 13 to 19 digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, i: Column) -> Column:
        return (
            when(i % 2 == 0, digit).when(digit < 5, 2 * digit).otherwise(2 * digit - 9)
        )

    digits = _extract_digits(match)
    return when(
        F.length(digits).between(13, 19),
        _digit_sum(reverse(digits), luhn_term) % 10 == 0,
    ).otherwise(False)


def is_iban(match: Column) -> Column:
    """Check the length and ISO 7064 checksum of an IBAN.

    With the first four characters moved to the end and letters mapped to 10 to 35, the number must be 1 modulo 97.
    """

    def mod97_step(remainder: Column, character: Column) -> Column:
        return (
            remainder * when(character > "9", 100).otherwise(10)
            + conv(character, 36, 10).cast("int")
        ) % 97

    rotated = regexp_replace(replace(match, lit(" ")), "^(.{4})(.*)", "$2$1")
    return F.length(rotated).between(15, 34) & (
        aggregate(split(rotated, ""), lit(0), mod97_step) == 1
    )


def _iban_pattern() -> str:
    """Build the IBAN regex.

    Known lengths are tried first; otherwise a following word such as BIC would match as another group and fail the
    checksum.
    """
    group = "(?: ?[A-Z0-9]{4})"
    fixed_length_patterns = [
        f"(?:{'|'.join(countries.split())})[0-9]{{2}}{group}{{{length // 4 - 1}}}"
        for length, countries in FULL_GROUP_COUNTRIES.items()
    ]
    alternatives = "|".join(
        [*fixed_length_patterns, f".{{4}}{group}{{2,7}}(?: ?[A-Z0-9]{{1,3}})?"]
    )
    return f"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{alternatives})(?![A-Za-z0-9])"


def is_routing_number(match: Column) -> Column:
    """Check the ABA checksum: the nine digits, weighted by repeating 3, 7, 1, must sum to a multiple of 10."""
    return _digit_sum(match, lambda digit, i: digit * lit([3, 7, 1])[i % 3]) % 10 == 0


def is_ip_address(match: Column) -> Column:
    return forall(
        split(match, "[.]"),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def is_key_like(match: Column) -> Column:
    """Check that the match looks like a generated key: mixed letters and digits, with at least 8 distinct characters.

    The distinct count excludes placeholders such as a run of x and 0.
    """
    return match.rlike("[A-Za-z][0-9]|[0-9][A-Za-z]") & (
        size(array_distinct(split(match, ""))) >= 8
    )


@dataclass(frozen=True)
class Recogniser:
    """Detection rule for one kind of PII. Every match of ``pattern`` must contain a character in the class ``needs``."""

    kind: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    context: tuple[str, ...]
    needs: str = "0-9"


# The first five are reported regardless of context; the others only near one of their context words.
RECOGNISERS = (
    Recogniser(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: lit(True),
        0.9,
        ("contact", "email", "mail", "write"),
        needs="@",
    ),
    Recogniser(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        is_ip_address,
        0.7,
        ("address", "host", "ip", "server"),
    ),
    Recogniser(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        is_card_number,
        0.8,
        ("amex", "card", "credit", "debit", "mastercard", "visa"),
    ),
    Recogniser(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: F.length(_extract_digits(match)).between(9, 15),
        0.7,
        ("call", "fax", "mobile", "phone", "tel", "telephone"),
    ),
    Recogniser(
        "iban", _iban_pattern(), is_iban, 0.8, ("account", "bank", "iban", "transfer")
    ),
    Recogniser(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        lambda match: ~match.rlike("^(000|666|9)|-00-|-0000"),
        0.3,
        ("social security", "ssn", "taxpayer"),
    ),
    Recogniser(
        "routing",
        r"(?<![A-Za-z0-9])[0-9]{9}(?![A-Za-z0-9])",
        is_routing_number,
        0.3,
        ("aba", "routing"),
    ),
    Recogniser(
        "secret",
        r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z0-9_+/-]{20})[A-Za-z0-9_+/-]++={0,2}+",
        is_key_like,
        0.4,
        (
            "apikey",
            "auth",
            "bearer",
            "credential",
            "key",
            "passwd",
            "password",
            "secret",
            "token",
        ),
    ),
)


def _score_match(recogniser: Recogniser, context: Column) -> Column:
    def context_score(words: Sequence[str], weight: float) -> Column:
        pattern = rf"(?iU)(?:\b|_)(?:{'|'.join(map(re.escape, words))})(?:\b|_)"
        return (
            when(context.rlike(pattern), weight).otherwise(0.0) if words else lit(0.0)
        )

    score = (
        recogniser.score
        + context_score(recogniser.context, CONTEXT_BOOST)
        - context_score(NEGATIVE_CONTEXT_WORDS, NEGATIVE_CONTEXT_PENALTY)
    )
    return F.round(least(score, lit(1.0)), 6)


def _find_candidate_spans(text: Column, recogniser: Recogniser) -> Column:
    """Return the leftmost non-overlapping matches as spans. Matches that fail validation have a null score."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            width = lit(CONTEXT_CHARS)
            context = concat_ws("\n", right(gaps[i], width), left(gaps[i + 1], width))
            score = when(
                recogniser.confirm(matches[i]),
                evaluate_once(context, lambda ctx: _score_match(recogniser, ctx)),
            )
            return struct(lit(recogniser.kind), end - F.length(matches[i]), end, score)

        segment_lengths = transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return transform(
            _prefix_scan(segment_lengths, lambda a, b: a + b), build_span
        ).cast(_SPANS_SCHEMA)

    def locate_matches(matches: Column) -> Column:
        spans = evaluate_once(
            split(text, recogniser.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return when(exists(matches, recogniser.confirm), spans).otherwise(
            F.array().cast(_SPANS_SCHEMA)
        )

    return evaluate_once(
        regexp_extract_all(text, lit(recogniser.pattern), 0), locate_matches
    )


def find_spans(
    text: Column,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    threshold: float = SCORE_THRESHOLD,
) -> Column:
    """Return validated spans scoring at least ``threshold``, as an array of ``kind``, ``start``, ``end``, ``score``.

    Positions are zero-based code point offsets, with ``end`` exclusive. Spans are ordered by ``recognisers`` and then by
    position; spans of different kinds may overlap. The context window extends ``CONTEXT_CHARS`` to either side, but not
    past an adjacent match of the same pattern. A null or empty text has no spans.
    """
    required_chars = "".join(
        dict.fromkeys(recogniser.needs for recogniser in recognisers)
    )
    candidates = concat(
        *(_find_candidate_spans(text, recogniser) for recogniser in recognisers)
    )
    confirmed = F.filter(candidates, lambda span: span["score"] >= threshold)
    return when(text.rlike(f"[{required_chars}]"), confirmed).otherwise(
        F.array().cast(_SPANS_SCHEMA)
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder for its kind, such as ``<EMAIL>``.

    Overlapping spans are merged and take the kind of the earliest one, preferring the longest on a tie.
    """

    def rebuild_text(utf32: Column, sorted_spans: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips a leading byte order mark, so prepend one to preserve any in the text.
            return decode(
                concat(
                    lit(b"\0\0\xfe\xff"), utf32.substr(4 * start + 1, 4 * (end - start))
                ),
                "UTF-32",
            )

        def render_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            placeholder = concat(lit("<"), upper(span["kind"]), lit(">"))
            return when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"]), placeholder),
            )

        suffix = slice_text(element_at(max_ends, -1), F.length(text))
        return concat(array_join(transform(sorted_spans, render_segment), ""), suffix)

    def replace_spans(sorted_spans: Column) -> Column:
        # UTF-32 allows constant-time indexing, whereas UTF-8 would be rescanned from the start for every span.
        utf32 = encode(text, "UTF-32")
        max_ends = _prefix_scan(sorted_spans["end"], greatest)
        redacted = evaluate_once(
            utf32,
            lambda encoded: evaluate_once(
                max_ends, lambda ends: rebuild_text(encoded, sorted_spans, ends)
            ),
        )
        return when(size(sorted_spans) > 0, redacted).otherwise(text)

    def to_sort_key(span: Column) -> Column:
        fields = {
            "start": span["start"],
            "longest_first": -span["end"],
            "end": span["end"],
            "kind": span["kind"],
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    return evaluate_once(sort_array(transform(spans, to_sort_key)), replace_spans)


def redact_documents(
    docs: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    threshold: float = SCORE_THRESHOLD,
) -> DataFrame:
    """Redact PII in the ``text`` column of every row. Null texts stay null.

    If there is an ``n_chars`` column, it is recomputed for texts that change. All other columns pass through unchanged,
    and empty input gives empty output.
    """
    text = col("text")
    rows = docs.select(
        struct("*").alias("row"),
        redact(text, find_spans(text, recognisers, threshold)).alias("text"),
    )
    updated_cols = {
        "text": text,
        "n_chars": expr("IF(text <=> row.text, row.n_chars, length(text))"),
    }
    return rows.select(
        *(updated_cols.get(name, col("row")[name]).alias(name) for name in docs.columns)
    )
