"""Detect and mask personal data (PII) using only built-in Spark functions.

A regex finds candidate spans, a validator such as a checksum confirms them, and context words
raise or lower their score. No shuffle is required. The patterns use possessive quantifiers and
start only where a match can begin, so they run in linear time and constant stack depth on any text.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    encode,
    forall,
    greatest,
    least,
    left,
    length,
    lit,
    log2,
    make_valid_utf8,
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
    substr,
    substring,
    transform,
    upper,
    when,
)

from shelfwave.llm.spans import let

_CONTEXT_CHARS = 40
_CONTEXT_BONUS = 0.35
_NEGATIVE_CONTEXT_PENALTY = 0.2
# Words that suggest placeholder data or a non-personal identifier.
_NEGATIVE_CONTEXT_WORDS = (
    "example",
    "sample",
    "dummy",
    "version",
    "order",
    "invoice",
    "serial",
    "isbn",
)
_CARD_CONTEXT_WORDS = ("card", "credit", "debit", "visa", "mastercard", "amex")
_PHONE_CONTEXT_WORDS = ("phone", "telephone", "tel", "mobile", "call", "fax")

_MARK, _MARK_STAND_IN = "\x00", "\x01"


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one type of PII.

    A match of ``pattern`` that passes ``validate`` gets ``score`` as its base score. ``hint`` is a
    cheap prefilter regex that must match every text that ``pattern`` matches.
    """

    kind: str
    pattern: str
    hint: str
    score: float
    context: Sequence[str]
    validate: Callable[[Column], Column] = lambda match: lit(True)


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Validate a payment card number's Luhn checksum, ignoring non-digit characters."""

    def weight_digit(digit: Column, position: Column) -> Column:
        value = digit.cast("int") * (1 + position % 2)
        return when(value > 9, value - 9).otherwise(value)

    digits = regexp_extract_all(reverse(number), lit("[0-9]"), 0)
    return (
        aggregate(
            transform(digits, weight_digit), lit(0), lambda acc, x: (acc + x) % 10
        )
        == 0
    )


def passes_mod_97(account: Column) -> Column:
    """Validate an IBAN's mod-97 checksum (ISO 7064), ignoring spaces."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = conv(char, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = concat(substr(account, lit(5)), left(account, lit(4)))
    return (
        aggregate(
            regexp_extract_all(rotated, lit("[0-9A-Z]"), 0), lit(0), update_remainder
        )
        == 1
    )


def _has_valid_octets(address: Column) -> Column:
    return forall(split(address, r"\."), lambda octet: octet.try_cast("int") <= 255)


RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        score=0.85,
        context=("email", "e-mail", "mail", "contact"),
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        hint=r"[0-9]\.[0-9]",
        score=0.75,
        context=("ip", "address", "host", "client", "server"),
        validate=_has_valid_octets,
    ),
    Recognizer(
        "card",
        r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
        hint=r"[0-9](?:[ -]?[0-9]){11}",
        score=0.8,
        context=_CARD_CONTEXT_WORDS,
        validate=passes_luhn,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        hint=r"\+[0-9]",
        score=0.75,
        context=_PHONE_CONTEXT_WORDS,
        validate=lambda match: length(_extract_digits(match)).between(9, 15),
    ),
    # The card and phone recognizers above read adjacent numbers as one and reject it as too long.
    Recognizer(
        "adjoined_card",
        r"(?<=[0-9][ -])[0-9]{13,19}+(?![0-9])|(?<![0-9])[0-9]{13,19}+(?=[ -][0-9])",
        hint=r"[0-9]{13}",
        score=0.6,
        context=_CARD_CONTEXT_WORDS,
        validate=passes_luhn,
    ),
    Recognizer(
        "adjoined_phone",
        r"\+[0-9]{1,3} \(?[0-9]{3}\)?[ -][0-9]{3}[ -][0-9]{4}(?=[ ().-]++[0-9])",
        hint=r"\+[0-9]",
        score=0.6,
        context=_PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9+.-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        hint=r"[0-9][ .-][0-9]{4}",
        score=0.3,
        context=_PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        hint=r"-[0-9]{2}-",
        score=0.4,
        context=("ssn", "social security", "taxpayer"),
        validate=lambda match: ~match.rlike("^(?:000|666|9)|-00-|0000$"),
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        hint=r"[A-Z][A-Z][0-9]{2}",
        score=0.8,
        context=("iban", "bank", "account", "transfer"),
        validate=passes_mod_97,
    ),
)

# Every recognizer above requires a digit or "@", and most texts contain neither.
_PREFILTER_PATTERN = "[0-9@]"
_SPANS_TYPE = "array<struct<start:int, rank:int, end:int, kind:string, score:double>>"


def find_personal_data(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Return each document's ``doc_id``, detected PII ``spans`` and masked ``text``.

    Texts are never truncated. A null or empty text has no spans and is returned unchanged. Each
    input row produces one output row, even if its id is null or duplicated. Empty input produces
    empty output, and extra columns are ignored.
    """
    detected = docs.select(
        "doc_id", "text", detect_pii_spans(col("text"), min_score).alias("spans")
    )
    return detected.select(
        "doc_id", "spans", mask_spans(col("text"), col("spans")).alias("text")
    )


def detect_pii_spans(text: Column, min_score: float = 0.5) -> Column:
    """Return ``(kind, start, end, score)`` for each validated span scoring at least ``min_score``.

    Offsets are zero-based code point positions with exclusive ends. Spans are sorted by start, then
    by ``RECOGNIZERS`` order. Spans of different kinds may overlap. Context never lowers an email,
    ip, card, phone or iban score below 0.5; a local phone or ssn needs context words to reach 0.5.
    """
    empty_spans = array().cast(_SPANS_TYPE)
    spans_by_kind = [
        when(
            text.rlike(recognizer.hint), _score_matches(text, recognizer, rank)
        ).otherwise(empty_spans)
        for rank, recognizer in enumerate(RECOGNIZERS)
    ]
    all_spans = when(text.rlike(_PREFILTER_PATTERN), concat(*spans_by_kind)).otherwise(
        empty_spans
    )
    return transform(
        sort_array(F.filter(all_spans, lambda span: span.score >= min_score)),
        lambda span: struct(
            *(span[f].alias(f) for f in ("kind", "start", "end", "score"))
        ),
    )


def _score_matches(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return one recognizer's scored spans, with nulls for non-matching text and invalid matches."""
    delimited = regexp_replace(
        replace(text, lit(_MARK), lit(_MARK_STAND_IN)),
        recognizer.pattern,
        f"{_MARK}$0{_MARK}",
    )

    def build_spans(parts: Column, ends: Column) -> Column:
        """Build spans from ``parts``, which alternates between surrounding text and matches."""

        def build_span(part: Column, i: Column) -> Column:
            context_chars = lit(_CONTEXT_CHARS)
            context = concat_ws(
                " ",
                right(parts[i - 1], context_chars),
                left(parts[i + 1], context_chars),
            )
            score = (
                recognizer.score
                + _CONTEXT_BONUS * _contains_any_word(context, recognizer.context)
                - _NEGATIVE_CONTEXT_PENALTY
                * _contains_any_word(context, _NEGATIVE_CONTEXT_WORDS)
            )
            span = struct(
                ends[i - 1].alias("start"),
                lit(rank).alias("rank"),
                ends[i].alias("end"),
                lit(recognizer.kind).alias("kind"),
                F.round(least(score, lit(1.0)), 2).alias("score"),
            )
            return when(i % 2 == 1, when(recognizer.validate(part), span))

        return transform(parts, build_span)

    def locate_spans(parts: Column) -> Column:
        lengths = transform(parts, lambda part: length(part))
        return let(
            let(lengths, _cumulative_sums), lambda ends: build_spans(parts, ends)
        )

    return let(split(delimited, _MARK), locate_spans)


def _contains_any_word(text: Column, words: Sequence[str]) -> Column:
    return text.rlike(rf"(?i)\b(?:{'|'.join(words)})\b").cast("int")


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan by stride doubling, as appending to an array is quadratic."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    steps = sequence(lit(0), log2(size(values) + 1).cast("int"))
    return aggregate(steps, values, scan_step)


def _cumulative_sums(values: Column) -> Column:
    return _prefix_scan(values, lambda a, b: a + b)


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with ``<KIND>``. Overlapping spans get the first span's tag."""

    def build_masked_text(
        pii_spans: Column, max_ends: Column, utf32_bytes: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # Prepend a space so the decoder does not treat a leading U+FEFF as a byte order mark.
            segment = concat(
                lit(b"\0\0\0 "),
                substring(utf32_bytes, 4 * start + 1, 4 * (end - start)),
            )
            return substr(decode(segment, "UTF-32"), lit(2))

        def build_tagged_segment(span: Column, i: Column) -> Column:
            tag = concat(lit("<"), upper(span.kind), lit(">"))
            return when(
                span.start >= max_ends[i],
                concat(slice_text(max_ends[i], span.start), tag),
            )

        suffix = substr(text, max_ends[size(pii_spans)] + 1)
        return concat(
            array_join(transform(pii_spans, build_tagged_segment), ""), suffix
        )

    def apply_mask(pii_spans: Column) -> Column:
        ends = array_prepend(pii_spans.getField("end"), 0)
        max_ends = let(ends, lambda values: _prefix_scan(values, greatest))
        # UTF-32 is fixed-width, so a segment can be sliced by offset without scanning the text.
        utf32_bytes = encode(make_valid_utf8(text), "UTF-32")
        masked = let(
            max_ends,
            lambda e: let(utf32_bytes, lambda b: build_masked_text(pii_spans, e, b)),
        )
        return when(size(pii_spans) > 0, masked).otherwise(text)

    return let(spans, apply_mask)
