"""PII detection and redaction using regex matching, checksum validation and context-based scoring.

Both operators work row by row without a shuffle, in time linear in the text length. Null or empty
text has no spans, and duplicate rows are processed independently with identical results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.llm import checksums
from lanewise.llm.texts import TextBatch, apply_text_udf

DEFAULT_THRESHOLD = 0.5
CONTEXT_CHARS = 40
CONTEXT_BOOST = 0.3
CONTEXT_PENALTY = 0.2

_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "score": pa.float64()}
)
_CONTEXT_WORD = regex.compile(r"\p{L}+")


class Span(NamedTuple):
    """A detected PII entity. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Recognizer:
    """A pattern-based detector for one PII entity type.

    The leftmost non-overlapping matches of ``pattern`` that pass the ``confirm`` validator get the base ``score``.
    Nearby ``support`` words raise it and ``doubt`` words lower it. Texts containing none of the characters
    in ``needs`` are skipped. If ``fallback`` is set, matches fully covered by earlier recognizers are suppressed.
    """

    kind: str
    pattern: str
    confirm: Callable[[str], bool]
    score: float
    support: str
    doubt: str = "isbn sku serial version build order invoice tracking"
    needs: str = "0123456789"
    fallback: bool = True

    @cached_property
    def _compiled(self) -> regex.Pattern:
        return regex.compile(self.pattern)

    def spans(self, text: str) -> Iterator[Span]:
        if any(character in text for character in self.needs):
            for match in self._compiled.finditer(text):
                if self.confirm(match[0]):
                    yield Span(
                        self.kind,
                        *match.span(),
                        self._score_in_context(text, *match.span()),
                    )

    def _score_in_context(self, text: str, start: int, end: int) -> float:
        context = f"{text[max(0, start - CONTEXT_CHARS) : start]} {text[end : end + CONTEXT_CHARS]}"
        words = set(_CONTEXT_WORD.findall(context.lower()))
        boost = 0 if words.isdisjoint(self.support.split()) else CONTEXT_BOOST
        penalty = 0 if words.isdisjoint(self.doubt.split()) else CONTEXT_PENALTY
        return round(min(1.0, max(0.0, self.score + boost - penalty)), 6)


def _with_boundaries(pattern: str) -> str:
    """Add lookarounds so the pattern cannot match within a longer word, decimal or hyphenated number."""
    return rf"(?<!\w|[0-9][.-])(?:{pattern})(?!\w|[.-][0-9])"


_CARD_WORDS = (
    "card credit debit visa mastercard amex cvv karte kreditkarte carte tarjeta"
)
_PHONE_WORDS = "phone telephone tel mobile cell call fax whatsapp telefon handy téléphone teléfono móvil"
_IP_ADDRESS_WORDS = "ip ipv address host server client login adresse dirección"

# These patterns are specific enough to pass the default threshold in any context. The lookbehinds do not
# affect the matches; they only prevent the search from restarting at every character of a long run.
CORE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        bool,
        0.9,
        support="email mail contact write kontakt courriel correo",
        doubt="placeholder dummy",
        needs="@",
        fallback=False,
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        checksums.is_ipv4,
        0.7,
        _IP_ADDRESS_WORDS,
        fallback=False,
    ),
    Recognizer(
        "card",
        r"[0-9]++(?:[ -][0-9]++)*+",
        checksums.is_card,
        0.8,
        _CARD_WORDS,
        fallback=False,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        checksums.is_phone,
        0.7,
        _PHONE_WORDS,
        needs="+",
        fallback=False,
    ),
)

# The first two fallbacks detect card and phone numbers adjacent to other digits, where the core patterns
# overmatch and fail validation. Recognizers with a base score below the threshold require a supporting context word.
RECOGNIZERS = (
    *CORE_RECOGNIZERS,
    Recognizer(
        "delimited_card",
        _with_boundaries(
            r"[2-6][0-9]{14,15}|[2-6][0-9]{3}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}"
        ),
        checksums.is_card,
        0.6,
        _CARD_WORDS,
    ),
    Recognizer(
        "bracketed_phone",
        _with_boundaries(r"(?:\+[0-9]{1,3} ?)?\([0-9]{2,4}\) ?[0-9]{3,4}[ .-][0-9]{4}"),
        checksums.is_phone,
        0.6,
        _PHONE_WORDS,
        needs="(",
    ),
    Recognizer(
        "iban",
        _with_boundaries(
            r"[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}| [A-Z0-9]{4}(?: (?![A-Z]+\b)[A-Z0-9]{4}){1,6}(?: [0-9]{1,3})?)"
        ),
        checksums.is_iban,
        0.8,
        "iban bank account transfer konto compte cuenta",
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        checksums.is_ipv6,
        0.6,
        _IP_ADDRESS_WORDS,
        needs=":",
    ),
    Recognizer(
        "us_ssn",
        _with_boundaries(r"[0-9]{3}-[0-9]{2}-[0-9]{4}"),
        checksums.is_us_ssn,
        0.5,
        "ssn social security",
    ),
    Recognizer(
        "es_dni",
        _with_boundaries(r"[0-9]{8}-?[A-Z]"),
        checksums.is_spanish_dni,
        0.5,
        "dni nif identidad documento",
    ),
    Recognizer(
        "fr_nir",
        _with_boundaries(r"[12](?: ?[0-9]{2}){3}(?: ?[0-9]{3}){2} ?[0-9]{2}"),
        checksums.is_french_nir,
        0.5,
        "nir insee sécurité sociale vitale",
    ),
    Recognizer(
        "ca_sin",
        _with_boundaries(r"[0-9]{3}(?:[ -]?[0-9]{3}){2}"),
        checksums.passes_luhn,
        0.3,
        "sin insurance",
    ),
    Recognizer(
        "uk_nhs",
        _with_boundaries(r"(?:[0-9]{3}[ -]?){2}[0-9]{4}"),
        checksums.is_nhs_number,
        0.3,
        "nhs patient",
    ),
    Recognizer(
        "local_phone",
        _with_boundaries(r"[0-9]{2,11}(?:[ ./-][0-9]{2,8}){0,4}"),
        checksums.is_phone,
        0.3,
        _PHONE_WORDS,
    ),
)


def _find_spans(
    text: str, recognizers: Sequence[Recognizer], threshold: float
) -> list[Span]:
    spans, covered = [], bytearray(len(text))
    for recognizer in recognizers:
        for span in recognizer.spans(text):
            if span.score >= threshold and not (
                recognizer.fallback and all(covered[span.start : span.end])
            ):
                covered[span.start : span.end] = b"\1" * (span.end - span.start)
                spans.append(span)
    return spans


def _replace(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def with_pii_spans(
    docs: DataFrame,
    text: str = "text",
    threshold: float = DEFAULT_THRESHOLD,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Add or replace a ``pii`` column of spans scoring at least ``threshold``, ordered by recognizer, then by start.

    Spans of different entity types may overlap. Other columns are unchanged, and empty input produces empty output.
    """

    def detect_spans(texts: TextBatch) -> pa.Array:
        return pa.array(
            [_find_spans(string, recognizers, threshold) for string in texts.strings()],
            pa.list_(_SPAN_TYPE),
        )

    spans = apply_text_udf(
        detect_spans,
        text,
        "array<struct<kind: string, start: bigint, end: bigint, score: double>>",
    )
    return docs.withColumn("pii", spans)


def redact_pii(
    docs: DataFrame,
    text: str = "text",
    threshold: float = DEFAULT_THRESHOLD,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Replace each PII span in ``text`` with an entity type placeholder such as ``[EMAIL]``, preserving nulls.

    Overlapping spans are merged and use the placeholder of the first span.
    """

    def redact(texts: TextBatch) -> pa.Array:
        return pa.array(
            [
                _replace(string, _find_spans(string, recognizers, threshold))
                for string in texts.strings()
            ]
        )

    return docs.withColumn(
        text, F.when(F.col(text).isNotNull(), apply_text_udf(redact, text, "string"))
    )
