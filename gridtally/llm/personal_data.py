"""PII detection and masking: regexes find candidate spans, validators check them, and context adjusts the scores."""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.llm.words import iter_batch_slices

SPANS_SCHEMA = "array<struct<kind string, start int, end int, score double>>"
CONTEXT_CHARACTERS = 48
POSITIVE_CONTEXT_BOOST = 0.3
NEGATIVE_CONTEXT_PENALTY = 0.2


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if "0" <= character <= "9"]


def is_card_number(text: str) -> bool:
    """Return whether ``text`` has 13 to 19 digits that pass the Luhn check."""
    digits = _extract_digits(text)
    doubled = (2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
    return 13 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def is_iban(text: str) -> bool:
    """Return whether ``text`` has 15 to 34 non-space characters that pass the IBAN mod-97 check."""
    compact = text.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def is_routing_number(text: str) -> bool:
    """Return whether a nine-digit number passes the ABA routing checksum (weights 3, 7, 1, modulo 10)."""
    return (
        sum(
            weight * digit
            for weight, digit in zip((3, 7, 1) * 3, _extract_digits(text))
        )
        % 10
        == 0
    )


def _is_ip(text: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(text: str) -> bool:
    try:
        return ipaddress.IPv6Address(text).is_global and bool(_extract_digits(text))
    except ValueError:
        return False


def _is_phone(text: str) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15


def _is_social_security_number(text: str) -> bool:
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _looks_random(text: str) -> bool:
    return len(set(text)) >= 10 and 0 < len(_extract_digits(text)) < len(text)


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    ``pattern`` matches candidate spans, using its ``value`` group if it has one. ``clue`` is an RE2 prefilter
    applied to whole batches, and must match every text that ``pattern`` does. If matches begin with a run of the
    characters in ``run``, no search starts inside such a run, which keeps matching linear in the text length.
    ``support`` and ``doubt`` are the context words that raise and lower ``score``.
    """

    kind: str
    pattern: str
    clue: str
    score: float
    confirms: Callable[[str], bool] = bool
    support: str = ""
    doubt: str = ""
    run: str = ""

    def spans(self, text: str) -> Iterator[tuple[str, int, int, float]]:
        """Yield the leftmost non-overlapping matches that pass validation, with their scores."""
        for match in self._matches(text):
            start, end = match.span("value" if "value" in match.re.groupindex else 0)
            if self.confirms(text[start:end]):
                context = f"{text[max(0, start - CONTEXT_CHARACTERS) : start]} {text[end : end + CONTEXT_CHARACTERS]}"
                context_words = set(re.findall(r"[^\W\d_]+", context.lower()))
                has_positive, has_negative = (
                    not context_words.isdisjoint(words.split())
                    for words in (self.support, self.doubt)
                )
                score = (
                    self.score
                    + POSITIVE_CONTEXT_BOOST * has_positive
                    - NEGATIVE_CONTEXT_PENALTY * has_negative
                )
                yield self.kind, start, end, round(min(score, 1.0), 2)

    def _matches(self, text: str) -> Iterator[re.Match]:
        match_regex = re.compile(self.pattern)
        search_regex = (
            re.compile(f"(?<!{self.run}){self.pattern}") if self.run else match_regex
        )
        end = 0
        while match := match_regex.match(text, end) or search_regex.search(text, end):
            yield match
            end = match.end()


# These four are reported in any context: even with the penalty, they meet the default minimum score.
CORE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
        clue="@",
        score=0.8,
        support="email mail contact courriel correo",
        run="[A-Za-z0-9._%+-]",
    ),
    Recognizer(
        "ip",
        r"[0-9]+(?:\.[0-9]+){3}",
        clue=r"[0-9]\.[0-9]+\.[0-9]",
        score=0.7,
        confirms=_is_ip,
        support="ip address host client server",
        doubt="version release section",
        run="[0-9]",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        clue=r"(?:[0-9][ -]?){13}",
        score=0.7,
        confirms=is_card_number,
        support="card credit debit visa mastercard amex karte carte tarjeta",
        doubt="isbn order serial tracking",
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        clue=r"\+[0-9]",
        score=0.7,
        confirms=_is_phone,
        support="phone tel call mobile fax telefon téléphone teléfono",
    ),
)
# Kinds with a base score below 0.5 are reported only near a positive context word.
RECOGNIZERS = (
    *CORE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        clue=r"[A-Z]{2}[0-9]{2}",
        score=0.8,
        confirms=is_iban,
        support="iban account bank konto compte cuenta",
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        clue=r"[0-9A-Fa-f]{4}:[0-9A-Fa-f]{0,4}:",
        score=0.6,
        confirms=_is_ipv6,
        support="ip address host client server",
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        clue=r"[0-9]-[0-9]{2}-[0-9]",
        score=0.4,
        confirms=_is_social_security_number,
        support="ssn social security",
        doubt="order part serial",
    ),
    Recognizer(
        "routing",
        r"\b[0-9]{9}\b",
        clue=r"[0-9]{9}",
        score=0.3,
        confirms=is_routing_number,
        support="routing",
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+(.-])(?<![0-9] )\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![\w-])",
        clue=r"[0-9]{3}[ .-][0-9]{4}",
        score=0.3,
        support="phone tel call mobile fax",
        doubt="order part serial",
    ),
    Recognizer(
        "secret",
        r"""[=:] ?["']?(?P<value>[A-Za-z0-9_+-][A-Za-z0-9_+/-]{19,})""",
        clue=r"""[=:] ?["']?[A-Za-z0-9_+/-]{20}""",
        score=0.3,
        confirms=_looks_random,
        support="token secret key apikey password passwd",
        doubt="checksum commit",
    ),
)


def find_personal_data(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add a ``spans`` column with the kind, start, end and score of each PII match in ``text``.

    Offsets are zero-based code points, and the end is exclusive. Spans are ordered by recognizer, then by
    start; those of different kinds may overlap. A match that fails validation is dropped entirely. Null and
    empty texts have no spans. Rows are processed independently, without a shuffle, so duplicates are preserved.
    An existing ``spans`` column is replaced.
    """
    fields = [
        ("kind", pa.string()),
        ("start", pa.int32()),
        ("end", pa.int32()),
        ("score", pa.float64()),
    ]

    @F.arrow_udf(SPANS_SCHEMA)
    def detect_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_batch_slices(batch, 8 << 20)
        ):
            row_spans = [[] for _ in range(len(texts))]
            for recognizer in recognizers:
                for row in pc.indices_nonzero(
                    pc.match_substring_regex(texts, recognizer.clue)
                ).to_pylist():
                    row_spans[row] += [
                        span
                        for span in recognizer.spans(texts[row].as_py())
                        if span[-1] >= min_score
                    ]
            yield pa.array(row_spans, pa.list_(pa.struct(fields)))

    return documents.withColumn(
        "spans", detect_spans(F.make_valid_utf8(F.coalesce("text", F.lit(""))))
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with its kind in angle brackets. Overlapping spans are merged into one mask."""

    @F.arrow_udf("string")
    def mask(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                _mask_text(doc.as_py(), doc_spans.as_py() or [])
                for doc, doc_spans in zip(texts, span_lists)
            ],
            pa.string(),
        )

    return mask(F.make_valid_utf8(text), spans)


def _mask_text(text: str | None, spans: list[dict]) -> str | None:
    parts, offset = [], 0
    for span in sorted(spans, key=lambda span: span["start"]):
        if span["start"] >= offset:
            parts += [text[offset : span["start"]], f"<{span['kind']}>"]
        offset = max(offset, span["end"])
    return text and "".join(parts) + text[offset:]
