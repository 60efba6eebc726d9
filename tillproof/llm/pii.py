"""PII detection and redaction using only built-in Spark expressions.

A regex finds candidate spans, a validator confirms them, and context words raise or lower each
span's score. All processing is per row, so there is no shuffle. Cost is roughly linear in the text
length, regardless of the number of matches or near misses.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillproof.llm.columns import let, powers_of_two

SPANS = "array<struct<kind: string, start: int, end: int, score: double>>"
MIN_SCORE = 0.5
CONTEXT_CHARACTERS = 40
SUPPORT_BONUS, DOUBT_PENALTY = 0.35, 0.2
CARD_WORDS = (
    "amex",
    "card",
    "carte",
    "credit",
    "debit",
    "karte",
    "mastercard",
    "tarjeta",
    "visa",
)
PHONE_WORDS = (
    "call",
    "fax",
    "mobile",
    "phone",
    "tel",
    "telefon",
    "teléfono",
    "téléphone",
)
# Words that suggest a number or address belongs to a thing rather than a person.
NEGATIVE_CONTEXT_WORDS = (
    "example",
    "invoice",
    "isbn",
    "order",
    "sample",
    "serial",
    "tracking",
    "version",
)


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one kind of PII. ``pattern`` must not match the empty string.

    ``clue`` is a much cheaper prefilter regex that occurs in every match. Texts without it are skipped.
    """

    kind: str
    pattern: str
    score: float
    supporting_words: Sequence[str]
    is_valid: Callable[[Column], Column] = F.isnotnull
    clue: str = ""


def passes_luhn(span: Column) -> Column:
    """Return whether the span's digits pass the Luhn (mod-10) checksum."""

    def luhn_term(digit: Column, index: Column) -> Column:
        product = digit * (1 + index % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    return _array_sum(F.transform(_digits_from_right(span), luhn_term)) % 10 == 0


def passes_mod97(span: Column) -> Column:
    """Return whether an IBAN equals 1 modulo 97 after moving its first four characters to the end."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    rotated = F.concat(F.substr(span, F.lit(5)), F.substring(span, 1, 4))
    return (
        F.aggregate(
            F.regexp_extract_all(rotated, F.lit("[A-Z0-9]"), 0),
            F.lit(0),
            update_remainder,
        )
        == 1
    )


def passes_mod11(span: Column) -> Column:
    """Return whether a tax id ends in the correct mod-11 check character."""
    digits = _digits_from_right(F.substring_index(span, "-", 1))
    total = _array_sum(
        F.transform(digits, lambda digit, index: digit * (2 + index % 6))
    )
    return F.upper(span).endswith(
        F.substring(F.lit("0123456789K"), F.pmod(-total, 11) + 1, 1)
    )


def _has_valid_octets(span: Column) -> Column:
    return F.forall(F.split(span, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _digit_count(span: Column) -> Column:
    return F.length(F.regexp_replace(span, "[^0-9]", ""))


_numeric_recognizer = partial(Recognizer, clue="[0-9]")

# The possessive quantifiers and lookbehinds do not change what matches. They keep the regex engine
# from rescanning a long run of characters at every offset, and from overflowing its stack.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        ("contact", "correo", "courriel", "e-mail", "email"),
        clue="@",
    ),
    _numeric_recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        0.7,
        ("address", "client", "host", "ip", "server"),
        _has_valid_octets,
    ),
    _numeric_recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]){15,}+",
        0.8,
        CARD_WORDS,
        lambda span: (_digit_count(span) <= 19) & passes_luhn(span),
    ),
    _numeric_recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.7,
        PHONE_WORDS,
        lambda span: _digit_count(span).between(8, 15),
    ),
)
"""High-confidence recognizers: negative context never lowers their score below ``MIN_SCORE``."""

RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    _numeric_recognizer(
        "iban",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        0.8,
        ("account", "bank", "compte", "cuenta", "iban", "konto"),
        passes_mod97,
    ),
    _numeric_recognizer(
        "short_card",
        r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,14}+(?![ -]?[0-9])",
        0.3,
        CARD_WORDS,
        passes_luhn,
    ),
    _numeric_recognizer(
        "tax_id",
        r"(?<![\w.-])[0-9]{1,2}\.?[0-9]{3}\.?[0-9]{3}-[0-9Kk](?![\w-])",
        0.4,
        ("cédula", "run", "rut", "tax"),
        passes_mod11,
    ),
    _numeric_recognizer(
        "ssn",
        r"(?<![\w-])(?!000|666)[0-8][0-9]{2}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![\w-])",
        0.3,
        ("social security", "ssn"),
    ),
    _numeric_recognizer(
        "local_phone",
        r"(?<![\w+])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        0.3,
        PHONE_WORDS,
    ),
)


def find_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return a text's PII spans (``kind``, ``start``, ``end``, ``score``), ordered by kind and start.

    Offsets are zero-based code points, with an exclusive end. Matches of one kind are leftmost and
    non-overlapping, and substrings of a match that fails validation are not retried. Different kinds
    may overlap. A null or empty text has no spans. Each text is scanned in full and independently,
    so duplicate rows get the same result and an empty table yields no rows.
    """
    span_arrays = (
        F.when(
            text.rlike(prefilter),
            F.concat(*(_find_validated_spans(text, r) for r in group)),
        )
        for prefilter, group in groupby(recognizers, lambda recognizer: recognizer.clue)
    )
    spans = F.flatten(F.array_compact(F.array(*span_arrays)))
    return F.filter(spans, lambda span: span["score"] >= min_score)


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder for its kind, such as ``[EMAIL]``. Null text stays null.

    Overlapping spans are merged and labelled with the kind of the span that starts first.
    """
    fields = ("start", "end", "kind")
    sortable_spans = F.transform(
        spans, lambda span: F.struct(*(span[f].alias(f) for f in fields))
    )

    def rebuild_text(sorted_spans: Column, max_ends: Column, utf32: Column) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            mask = F.format_string("[%s]", F.upper(span["kind"]))
            preceding_text = _slice_utf32(utf32, max_ends[index], span["start"])
            return F.when(
                span["start"] >= max_ends[index], F.concat(preceding_text, mask)
            )

        suffix = _slice_utf32(utf32, F.element_at(max_ends, -1), F.length(text))
        return F.concat(
            F.array_join(F.transform(sorted_spans, build_segment), ""), suffix
        )

    def mask_spans(sorted_spans: Column) -> Column:
        max_ends = _prefix_scan(F.array_prepend(sorted_spans["end"], 0), F.greatest)
        return let(
            max_ends,
            lambda ends: let(
                _encode_utf32(text), lambda u: rebuild_text(sorted_spans, ends, u)
            ),
        )

    return F.when(
        F.size(spans) > 0, let(F.sort_array(sortable_spans), mask_spans)
    ).otherwise(text)


def _find_validated_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return scored spans for the matches that pass the recognizer's validator.

    Spark does not report match offsets, so they are computed from cumulative match and gap lengths.
    """

    def score_match(match: Column, end: Column, utf32: Column) -> Column:
        start = end - F.length(match)
        before = _slice_utf32(
            utf32, F.greatest(start - CONTEXT_CHARACTERS, F.lit(0)), start
        )
        context = F.concat_ws(
            " ", before, _slice_utf32(utf32, end, end + CONTEXT_CHARACTERS)
        )
        score = let(context, lambda words: _score_context(words, recognizer))
        span = F.struct(F.lit(recognizer.kind), start, end, score)
        return F.when(recognizer.is_valid(match), span)

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, recognizer.pattern), 1, F.size(matches))
        ends = _prefix_scan(
            F.zip_with(gaps, matches, lambda a, b: F.length(a) + F.length(b)), add
        )
        return let(
            _encode_utf32(text),
            lambda u: F.zip_with(matches, ends, lambda m, e: score_match(m, e, u)),
        )

    def build_spans_if_matched(matches: Column) -> Column:
        return F.when(F.size(matches) > 0, F.array_compact(build_spans(matches)))

    spans = let(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), build_spans_if_matched
    )
    return F.coalesce(spans.cast(SPANS), F.array().cast(SPANS))


def _score_context(context: Column, recognizer: Recognizer) -> Column:
    def contains_any(words: Sequence[str]) -> Column:
        alternation = "|".join(rf"\Q{word}\E" for word in words) or "(?!)"
        return context.rlike(rf"(?iU)\b(?:{alternation})\b").cast("int")

    score = (
        recognizer.score
        + SUPPORT_BONUS * contains_any(recognizer.supporting_words)
        - DOUBT_PENALTY * contains_any(NEGATIVE_CONTEXT_WORDS)
    )
    return F.round(F.least(score, F.lit(1.0)), 2)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima by stride doubling, to avoid an array copy on every append."""

    def scan_step(totals: Column, stride: Column) -> Column:
        def combine_at_stride(total: Column, index: Column) -> Column:
            return F.coalesce(combine(total, F.get(totals, index - stride)), total)

        return F.transform(totals, combine_at_stride)

    def scan(items: Column) -> Column:
        return F.aggregate(powers_of_two(F.size(items)), items, scan_step)

    return let(values.cast("array<int>"), scan)


def _encode_utf32(text: Column) -> Column:
    """Encode text as fixed-width UTF-32 so it can be sliced without scanning from the start."""
    return F.encode(text, "UTF-32")


def _slice_utf32(utf32: Column, start: Column, end: Column) -> Column:
    # The decoder strips one leading byte-order mark, so prepend one to preserve any in the text.
    slice_with_bom = F.concat(
        F.lit(b"\0\0\xfe\xff"), F.substring(utf32, 4 * start + 1, 4 * (end - start))
    )
    return F.decode(slice_with_bom, "UTF-32")


def _digits_from_right(span: Column) -> Column:
    digits = F.regexp_extract_all(F.reverse(span), F.lit("[0-9]"), 0)
    return digits.cast("array<int>")


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda acc, x: acc + x)
