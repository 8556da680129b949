"""Tokenise batches of texts into words or characters. A null text has no tokens."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from payment_insights.llm.common.arrays import (
    to_list_array,
    counts_to_offsets,
    concat_ranges,
    span_hashes,
)


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and each text's offset into them."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_byte_strings(texts: pa.Array) -> list[bytes | None]:
    """Return the texts as undecoded bytes, since Spark strings may contain invalid UTF-8."""
    return texts.cast(pa.binary()).to_pylist()


def to_string_array(texts: list[bytes | None]) -> pa.Array:
    return pa.array(texts, pa.binary()).view(pa.string())


@dataclass(frozen=True)
class Tokens:
    """The flattened tokens of a batch of texts, with each text's offset into them."""

    flat: pa.Array
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


class Words(Tokens):
    """Word tokens, split on ASCII whitespace."""

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        trimmed = pc.ascii_trim_whitespace(texts.cast(pa.string()))
        words = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        return cls(
            words.flatten(),
            counts_to_offsets(words.value_lengths().fill_null(0).to_numpy()),
        )

    def hashes(self) -> np.ndarray:
        data, offsets = raw_bytes(self.flat)
        return span_hashes(data, offsets[:-1], offsets[1:])

    def phrases(self, starts: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Return phrases of `counts[i]` space-joined words, starting at `starts[i]` in `flat`."""
        phrase_words = self.flat.take(concat_ranges(starts, counts))
        return pc.binary_join(
            to_list_array(counts_to_offsets(counts), phrase_words), " "
        )


class Characters(Tokens):
    """Code point tokens, after trimming leading and trailing ASCII whitespace."""

    @classmethod
    def of(cls, texts: pa.Array) -> "Characters":
        decoded = [
            (text or b"").strip().decode(errors="replace")
            for text in to_byte_strings(texts)
        ]
        code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4")
        return cls(
            pa.array(code_points), counts_to_offsets([len(text) for text in decoded])
        )

    def hashes(self) -> np.ndarray:
        return self.flat.to_numpy()
