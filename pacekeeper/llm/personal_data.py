"""Detect and redact personally identifiable information (PII) by expanding anchor matches.

A single Aho-Corasick pass finds the anchors for all PII types: at-signs, digits, URL schemes and
context keywords. Parsers run only at those matches, so the work is linear in the text length and
requires no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacekeeper.llm.identifiers import PII_TYPES
from pacekeeper.llm.texts import Batches, apply_text_udf, to_utf8_bytes

Span = tuple[str, int, int]

_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
)


def find_pii_spans(text: Column | str) -> Column:
    """Return PII spans as (kind, start, end), sorted by start and then by ``PII_TYPES`` order.

    Offsets are zero-based code point indices, and ends are exclusive. Spans of the same type are
    leftmost, non-overlapping matches; spans of different types may overlap. Null or empty text has
    no spans, and any other text is scanned in full. Rows are processed independently, so duplicate
    rows get identical spans, other columns have no effect, and empty input produces empty output.
    """

    def compute(batches: Batches) -> Iterator[pa.Array]:
        for results in _scan(batches):
            yield pa.array([spans for _, spans in results], pa.list_(_SPAN_TYPE))

    return apply_text_udf(
        compute,
        "array<struct<kind: string, start: int, end: int>>",
        to_utf8_bytes(text),
    )


def redact_text(text: Column | str) -> Column:
    """Replace each PII span with a tag such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's tag. Text without PII, including null and
    empty text, is returned unchanged.
    """

    def compute(batches: Batches) -> Iterator[pa.Array]:
        for results in _scan(batches):
            yield pa.array(
                [
                    _replace_spans_with_tags(*result) if result[1] else None
                    for result in results
                ],
                pa.string(),
            )

    return F.coalesce(apply_text_udf(compute, "string", to_utf8_bytes(text)), text)


def redact_documents(documents: DataFrame) -> DataFrame:
    """Redact PII in the ``text`` column, preserving all rows and other columns."""
    return documents.withColumn("text", redact_text("text"))


class PiiScanner:
    """Scans text for PII using one Aho-Corasick automaton over the anchors of all PII types."""

    def __init__(self) -> None:
        type_ids_by_anchor = defaultdict(list)
        for type_id, pii_type in enumerate(PII_TYPES):
            for anchor in pii_type.anchors:
                type_ids_by_anchor[anchor].append(type_id)
        self._automaton = ahocorasick.Automaton()
        for anchor, type_ids in type_ids_by_anchor.items():
            self._automaton.add_word(anchor, (len(anchor), type_ids))
        self._automaton.make_automaton()

    def spans(self, text: str) -> list[Span]:
        """Return the PII spans in a single text, as described in ``find_pii_spans``."""
        # Lowercase only ASCII characters so that code point offsets are preserved.
        lowercased = text.encode("ascii", "replace").lower().decode()
        min_starts, matches = [0] * len(PII_TYPES), []
        for last_index, (anchor_length, type_ids) in self._automaton.iter(lowercased):
            anchor_start = last_index + 1 - anchor_length
            for type_id in type_ids:
                if anchor_start < min_starts[type_id]:
                    continue
                if candidate := PII_TYPES[type_id].expand(
                    text, anchor_start, last_index + 1, min_starts[type_id]
                ):
                    start, min_starts[type_id], is_valid = candidate
                    if is_valid:
                        matches.append((start, type_id, min_starts[type_id]))
        return [
            (PII_TYPES[type_id].name, start, end)
            for start, type_id, end in sorted(matches)
        ]


def _scan(batches: Batches) -> Iterator[list[tuple[str, list[Span]]]]:
    scanner = PiiScanner()
    for batch in batches:
        texts = (text.decode(errors="replace") for text in batch["text"].to_pylist())
        yield [(text, scanner.spans(text)) for text in texts]


def _replace_spans_with_tags(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
