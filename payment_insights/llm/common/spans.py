"""Half-open word spans: `start` is zero-based and `end` is exclusive."""

import re
from collections.abc import Iterable

import pyarrow as pa

Span = tuple[int, int]

SPANS_DDL = "array<struct<start: long, end: long>>"
SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

_SPACED_WORD = re.compile(rb"\S+\s*")


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping and adjacent spans, and return them sorted."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def covered(spans: Iterable[Span]) -> int:
    """Return the number of words covered by the spans, which must not overlap."""
    return sum(end - start for start, end in spans)


def without(text: bytes | None, spans: list[Span]) -> bytes | None:
    """Remove already merged spans from a text, including each word's trailing whitespace."""
    if not spans:
        return text
    words = _SPACED_WORD.findall(text)
    parts = [text[: len(text) - len(text.lstrip())]]
    position = 0
    for start, end in spans:
        parts += words[position:start]
        position = end
    return b"".join(parts + words[position:])
