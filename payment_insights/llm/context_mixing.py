"""A byte-level language model using online logistic context mixing (Mahoney, 2005).

Text is predicted bit by bit. Each predictor hashes the last few bytes and the current byte's bit
prefix to a slot, which counts how often a 0 and a 1 followed in training. A mixer takes a weighted
sum of the predictors' log odds. A gate selects the weights from the bit's position and how much
evidence the predictors have. The weights are learned online in one pass, and keep adapting to each
document while it is scored. Documents are scored independently of each other.

An event is a byte together with its longest context. Events repeat so often that training on their
counts, and caching their predictions across batches, saves most of the work.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit, pmod, xxhash64

from payment_insights.llm.common.arrays import (
    to_list_array,
    counts_to_offsets,
    concat_ranges,
    splitmix64,
)
from payment_insights.llm.common.counting import count_values
from payment_insights.llm.common.tokens import Words, raw_bytes
from payment_insights.sources.scratch import delete_staged, stage_and_count

_END_MARKER = "\n"
_PRIOR_COUNT = 0.4
_SATURATION_COUNT = 16
_MAX_LOG_ODDS = 15.0

_PAGE_SLOTS = 4096
_EVENTS_PER_SHARD = 200_000
_EVENTS_PER_STEP = 128
_LOOKUP_EVENTS = 4096
_INTERLEAVE_WIDTH = 48
_CACHE_BATCH_EVENTS = 32_768
_REMEMBERED_EVENTS = 400_000
_ALIGNMENT_BYTES = 128
_HASH_BITS = 21
_HASH_FACTOR = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class MixerConfig:
    """Model hyperparameters.

    There is one predictor for each context length in `orders`, up to 7 bytes. They share
    2 ** `slot_bits` slots of 8 bytes, which bounds the model's size for any corpus. `learning_rate`
    is used to train the mixer. While a document is scored, the weights adapt at `adaptation_rate`
    after every `block_bytes` bytes.
    """

    orders: tuple[int, ...] = (1, 2, 3, 4)
    slot_bits: int = 22
    learning_rate: float = 0.1
    adaptation_rate: float = 0.001
    block_bytes: int = 128

    def __post_init__(self) -> None:
        if not self.orders or not all(0 <= order <= 7 for order in self.orders):
            raise ValueError(
                "there must be a context, and none may be longer than 7 bytes"
            )
        if not 12 <= self.slot_bits <= 27:
            raise ValueError("slot_bits must be from 12 to 27")

    def events(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened events and text offsets. The predicted byte is the most significant.

        Each text is normalised to its space-joined words, terminated by a line feed.
        """
        max_order = max(self.orders)
        joined = pc.binary_join(to_list_array(words.offsets, words.flat), " ")
        data, offsets = raw_bytes(
            pc.binary_join_element_wise(
                _END_MARKER * max_order, joined, _END_MARKER, ""
            )
        )
        windows = np.ndarray(
            len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), 0, 1
        )
        is_event = np.ones(len(data), bool)
        is_event[
            concat_ranges(offsets[1:] - max_order, np.full(len(joined), max_order))
        ] = False
        events = windows[is_event]
        events &= 256 ** (max_order + 1) - 1
        return events.view(np.int64), counts_to_offsets(np.diff(offsets) - max_order)

    def cells(self, events: np.ndarray) -> np.ndarray:
        """Return the count table indices of the events' bits, shaped (predictor, event, bit).

        A slot has one cell per bit value, so the opposite value's count is at `cell ^ 1`.
        """
        max_order = max(self.orders)
        events = events.view(np.uint64)
        byte = (events >> 8 * max_order).astype(np.int64)
        history = events & (256**max_order - 1)
        bit_prefixes = (byte[:, None] + 256) >> np.arange(7, -1, -1)
        contexts = [
            ((history >> 8 * (max_order - order)) << 3) + order for order in self.orders
        ]
        base_slots = (splitmix64(np.stack(contexts)) >> (64 - self.slot_bits)).astype(
            np.int64
        )
        return (2 * base_slots[:, :, None] + bit_prefixes) & (self.cell_count - 1)

    @property
    def cell_count(self) -> int:
        return 2 << self.slot_bits

    @property
    def gate_count(self) -> int:
        return 8 * (2 * len(self.orders) + 1)


@dataclass(frozen=True)
class ContextMixer:
    """A trained model: the `counts` of all cells, and `weights` shaped (predictor, gate)."""

    design: MixerConfig
    counts: np.ndarray
    weights: np.ndarray

    def code_lengths(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's code length in bits and its normalised length in bytes."""
        return Coder(self).code_lengths(words)

    def predict(
        self, events: np.ndarray, own_count: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each predictor's log odds for the events' observed bits, and each bit's gate.

        `own_count` is subtracted from the counts to give leave-one-out predictions in training.
        """
        cells = self.design.cells(events)
        observed = self.counts.take(cells) - own_count
        opposite = self.counts.take(cells ^ 1)
        total = observed + opposite
        evidence = (total > 0).sum(axis=0, dtype=np.int8) + (
            total >= _SATURATION_COUNT
        ).sum(axis=0)
        logits = np.log((observed + _PRIOR_COUNT) / (opposite + _PRIOR_COUNT))
        return logits, 8 * evidence + np.arange(8)


class Coder:
    """Scores successive batches with one model, caching each event's weighted log odds.

    Events are looked up by hash. A collision evicts the older entry, and a full cache is cleared.
    Evicted entries are recomputed on demand, so caching never changes a result.
    """

    def __init__(self, model: ContextMixer):
        self._model = model
        self._forget(0)

    def code_lengths(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's code length in bits and its normalised length in bytes."""
        events, offsets = self._model.design.events(words)
        ids, lengths = self._ids(events), np.diff(offsets)
        bits = np.zeros(len(lengths))
        longest_first = np.argsort(-lengths)
        for start in range(0, len(lengths), _INTERLEAVE_WIDTH):
            indices = longest_first[start : start + _INTERLEAVE_WIDTH]
            bits[indices] = self._adaptive_bits(ids, offsets[indices], lengths[indices])
        return bits, lengths

    def _forget(self, min_capacity: int) -> None:
        """Reset the cache. ID 0 has zero log odds and is reserved to pad a text's last block."""
        capacity = max(min_capacity, _REMEMBERED_EVENTS) + 1
        self._id_by_hash = np.zeros(1 << _HASH_BITS, np.int32)
        self._events = np.full(capacity, -1)
        self._votes = _aligned_zeros((capacity, 8, len(self._model.weights)))
        self._used = 1

    def _ids(self, events: np.ndarray) -> np.ndarray:
        """Return each event's cache index, adding any missing events to the cache."""
        ids = np.empty(len(events), np.int32)
        is_miss = np.empty(len(events), bool)
        for start in range(0, len(events), _CACHE_BATCH_EVENTS):
            chunk = slice(start, start + _CACHE_BATCH_EVENTS)
            ids[chunk] = cached_ids = self._id_by_hash.take(
                _short_hashes(events[chunk])
            )
            is_miss[chunk] = (cached_ids == 0) | (
                self._events.take(cached_ids) != events[chunk]
            )
        misses = pc.dictionary_encode(events[is_miss])
        if self._used + len(misses.dictionary) > len(self._events):
            is_miss[:] = True
            misses = pc.dictionary_encode(events)
            self._forget(len(misses.dictionary))
        ids[is_miss] = self._used + misses.indices.to_numpy()
        self._remember(misses.dictionary.to_numpy())
        return ids

    def _remember(self, events: np.ndarray) -> None:
        for start in range(0, len(events), _LOOKUP_EVENTS):
            chunk = events[start : start + _LOOKUP_EVENTS]
            logits, gates = self._model.predict(chunk)
            ids = slice(self._used, self._used + len(chunk))
            self._votes[ids] = (
                logits * self._model.weights.take(gates, axis=1)
            ).transpose(1, 2, 0)
            self._events[ids] = chunk
            self._id_by_hash[_short_hashes(chunk)] = np.arange(ids.start, ids.stop)
            self._used = ids.stop

    def _adaptive_bits(
        self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Score a batch of texts sorted longest first. Each block is scored before adapting to it."""
        config = self._model.design
        num_predictors = len(self._model.weights)
        block_size = config.block_bytes
        gains = np.ones((len(starts), num_predictors, 1), np.float32)
        bits = -8.0 * (-lengths % block_size)
        for offset in range(0, lengths[0], block_size):
            num_active = np.count_nonzero(lengths > offset)
            positions = np.arange(offset, offset + block_size)
            event_ids = ids.take(starts[:num_active, None] + positions, mode="clip")
            if lengths[num_active - 1] < offset + block_size:
                event_ids[positions >= lengths[:num_active, None]] = 0
            inputs = self._votes.take(event_ids, axis=0).reshape(
                num_active, -1, num_predictors
            )

            # In-place operations keep each step's arrays in the CPU cache.
            inv_probs = (inputs @ -gains[:num_active]).reshape(num_active, 1, -1)
            np.exp(
                inv_probs.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS, out=inv_probs),
                out=inv_probs,
            )
            inv_probs += 1
            # A product of four factors can't overflow, and saves three logarithms.
            products = inv_probs.reshape(num_active, 4, -1).prod(axis=1)
            bits[:num_active] += np.log2(products, out=products).sum(axis=1)
            errors = np.subtract(
                1, np.divide(1, inv_probs, out=inv_probs), out=inv_probs
            )
            gradient = (errors @ inputs).transpose(0, 2, 1)
            gains[:num_active] = (
                gains[:num_active] + config.adaptation_rate * gradient
            ).clip(0, 4)
        return bits


def _short_hashes(events: np.ndarray) -> np.ndarray:
    return ((events.view(np.uint64) * _HASH_FACTOR) >> (64 - _HASH_BITS)).view(np.int64)


def _aligned_zeros(shape: tuple[int, ...]) -> np.ndarray:
    """Allocate cache-line-aligned float32 zeros, so a row spans as few cache lines as possible."""
    num_bytes = 4 * math.prod(shape)
    buffer = np.zeros(num_bytes + _ALIGNMENT_BYTES, np.uint8)
    start = -buffer.ctypes.data % _ALIGNMENT_BYTES
    return buffer[start : start + num_bytes].view(np.float32).reshape(shape)


def train_context_mixer(
    docs: DataFrame, design: MixerConfig = MixerConfig()
) -> ContextMixer:
    """Train a model on every byte of the `text` column, after ASCII lowercasing.

    Null texts are treated as empty. With no input rows, the model scores 8 bits per byte.
    """

    def extract_events(texts: pa.Array) -> pa.Array:
        return pa.array(design.events(Words.of(pc.ascii_lower(texts)))[0])

    event_counts, num_distinct = stage_and_count(
        count_values(docs, extract_events, "long")
    )
    num_predictors = len(design.orders)
    uniform_weights = np.full(
        (num_predictors, design.gate_count), 1 / num_predictors, np.float32
    )
    model = ContextMixer(design, _count_cells(event_counts, design), uniform_weights)
    if num_distinct:
        model = replace(model, weights=_fit_weights(event_counts, num_distinct, model))
    delete_staged(event_counts)
    return model


def _count_cells(events: DataFrame, design: MixerConfig) -> np.ndarray:
    """Aggregate bit counts by cell. Only the final, fixed-size table is collected to the driver."""
    cells_per_page = 2 * _PAGE_SLOTS

    def count_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(design.cell_count)
        for batch in batches:
            cells = design.cells(batch["value"].to_numpy())
            counts = np.broadcast_to(batch["count"].to_numpy()[:, None], cells.shape)
            np.add.at(table, cells.ravel(), counts.astype(float).ravel())
        for page, counts in enumerate(table.reshape(-1, cells_per_page)):
            yield pa.record_batch({"page": [page], "counts": [counts.tobytes()]})

    def merge_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            np.frombuffer(page.as_buffer())
            for batch in batches
            for page in batch["counts"]
        )
        yield pa.record_batch(
            {"page": [key[0]], "counts": [total.astype(np.float32).tobytes()]}
        )

    schema = "page long, counts binary"
    pages = (
        events.mapInArrow(count_bits, schema)
        .groupBy("page")
        .applyInArrow(merge_counts, schema)
    )
    table = np.zeros((design.cell_count // cells_per_page, cells_per_page), np.float32)
    for page, counts in pages.collect():
        table[page] = np.frombuffer(counts, np.float32)
    return table.ravel()


def _fit_weights(
    events: DataFrame, num_distinct: int, base_model: ContextMixer
) -> np.ndarray:
    """Shard the events by hash, run online gradient descent per shard, and average the weights."""
    config = base_model.design
    model_bc = events.sparkSession.sparkContext.broadcast(
        (base_model.counts, base_model.weights)
    )

    def fit_shard(shard: pa.Table) -> pa.Table:
        model = ContextMixer(config, *model_bc.value)
        values = shard["value"].to_numpy()
        counts = shard["count"].to_numpy()
        permutation = np.argsort(splitmix64(values.view(np.uint64)))
        weights, sum_sq_grads = model.weights.astype(float), np.ones(
            model.weights.shape
        )
        for start in range(0, len(permutation), _EVENTS_PER_STEP):
            batch_indices = permutation[start : start + _EVENTS_PER_STEP]
            logits, gates = model.predict(values[batch_indices], own_count=1)
            mixed = (
                (logits * weights[:, gates])
                .sum(axis=0)
                .clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS)
            )
            bit_grads = logits * (counts[batch_indices, None] / (1 + np.exp(mixed)))
            gradient = np.stack(
                [
                    np.bincount(gates.ravel(), grad.ravel(), weights.shape[1])
                    for grad in bit_grads
                ]
            )
            # Scale steps as in AdaGrad, so a very frequent event can't destabilise the weights.
            sum_sq_grads += gradient**2
            weights += config.learning_rate * gradient / np.sqrt(sum_sq_grads)
        return pa.table({"index": np.arange(weights.size), "weight": weights.ravel()})

    num_shards = math.ceil(num_distinct / _EVENTS_PER_SHARD)
    avg_weights = (
        events.withColumn("lane", pmod(xxhash64("value"), lit(num_shards)))
        .groupBy("lane")
        .applyInArrow(fit_shard, "index long, weight double")
        .groupBy("index")
        .agg(avg(col("weight").cast("decimal(20,9)")))
        .collect()
    )
    model_bc.destroy()
    weights = np.array([weight for _, weight in sorted(avg_weights)], np.float32)
    return weights.reshape(base_model.weights.shape)
