"""Pack documents into training windows that each match the target source mixture.

Each source is a token queue, and each window is one round of deficit round-robin (Shreedhar and
Varghese, 1996): a queue is credited its quantum, a fractional number of tokens, emits whole tokens,
and carries the deficit to the next window. Since documents can be split at any token, a queue's
cumulative output after any number of rounds has a closed form. Each task can therefore resume a
queue with the exact deficit left by all earlier windows, regardless of partitioning.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import accumulate, chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    expr,
    isnull,
    lit,
    repeat,
    unhex,
    xxhash64,
)

from tallyhouse.llm.batches import batch_slices
from tallyhouse.llm.ordering import deterministic_random, with_offsets
from tallyhouse.llm.tokenizing import Encoder
from tallyhouse.operators.windows import with_running_sum
from tallyhouse.session import checkpoint, repartition_if_few_splits

_POSITION_COLUMNS = ("start", "length", "sequence_id", "offset")
_PASSTHROUGH_COLUMNS = ("doc_id", "source", "doc_tokens", "queue_offset")
_MAX_BATCH_TOKENS = 1 << 20
_WEIGHT_SCALE = 1 << 48
# Its multiples modulo 1 form a low-discrepancy sequence, so any number of them are well spaced.
_INVERSE_GOLDEN_RATIO = (5**0.5 - 1) / 2


class Phase(NamedTuple):
    """A range of consecutive windows in which each queue's quantum is constant."""

    first_window: int
    windows: int
    # Tokens per window.
    size: int
    # Cumulative queue weights, starting at 0.
    edges: list[int]
    # Tokens emitted by each queue in earlier phases.
    before: list[int]

    def sent_ahead_of(self, queue: int, rounds: int) -> int:
        """Count the tokens emitted by queues preceding ``queue`` in the first ``rounds`` rounds."""
        return rounds * self.size * self.edges[queue] // self.edges[-1]

    def sent_by(self, queue: int, rounds: int) -> int:
        """Count all tokens ``queue`` has emitted after ``rounds`` rounds (rounding error < 1)."""
        phase_tokens = self.sent_ahead_of(queue + 1, rounds) - self.sent_ahead_of(
            queue, rounds
        )
        return self.before[queue] + phase_tokens

    def rounds_within(self, queue: int, tokens: int) -> int:
        """Count the full rounds that the first ``tokens`` tokens of ``queue`` can supply."""
        return bisect_right(
            range(1, self.windows + 1), tokens, key=partial(self.sent_by, queue)
        )

    def turns(self, queue: int, tokens: int) -> Iterator[tuple[int, int, int]]:
        """Yield the round-robin turns of ``queue`` after its first ``tokens`` tokens.

        Each turn is (window index, end offset in the window, total tokens emitted by the queue).
        """
        rounds = self.rounds_within(queue, tokens)
        total_weight = self.edges[-1]
        prior_tokens = self.before[queue]
        lower_edge, upper_edge = (
            self.size * edge for edge in self.edges[queue : queue + 2]
        )
        filled = rounds * upper_edge // total_weight
        for rounds in range(rounds + 1, self.windows + 1):
            prev_filled = filled
            filled = rounds * upper_edge // total_weight
            emitted = prior_tokens + filled - rounds * lower_edge // total_weight
            yield self.first_window + rounds - 1, filled - prev_filled, emitted


def pack_documents(
    documents_df: DataFrame,
    tokenizer_path: str,
    length: int = 1024,
    weights: Mapping[str | None, float] | None = None,
    end_id: int = 0,
    seed: int = 0,
) -> DataFrame:
    """Split ``(doc_id, source, text)`` rows into pieces that fill windows of ``length`` tokens.

    Returns one row per piece: ``start`` and ``length`` in its document, ``sequence_id`` and
    ``offset`` in its window, and ``ids`` as little-endian 32-bit integers. Rows also include the
    document's ``doc_id``, ``source``, ``doc_tokens`` and ``queue_offset``. Each token belongs to
    exactly one piece, and every window except the last is full.

    A source's allocation in each window is within two tokens of its share of ``weights``. Once a
    source is exhausted, its share is redistributed. Weights default to source token counts, so
    every window matches the corpus mixture. To bound the number of queues, sources missing from
    ``weights`` (by default, those with under two tokens per window) share a single queue. Every
    queue gets at least one token per window, so all queues eventually drain.

    Null or empty text encodes to just ``end_id``, and long text spans multiple windows. A null
    source is treated like any other source. Rows with a duplicate ``doc_id``, such as upsampled
    documents, are each packed and spaced far apart in their queue; ``queue_offset`` distinguishes
    their pieces. Other columns are ignored, and empty input produces empty output. The result is
    deterministic.
    """
    encoder = Encoder(tokenizer_path, end_id)
    texts_df = repartition_if_few_splits(
        documents_df.select("doc_id", "source", "text"), "doc_id"
    )
    encoded_df = texts_df.select("doc_id", "source", encoder.ids("text").alias("ids"))
    encoded_df = checkpoint(
        encoded_df.withColumn(
            "doc_tokens", expr(f"length(ids) div {encoder.dtype.itemsize}")
        )
    )

    sources, token_counts, queue_weights = _collect_queue_stats(
        encoded_df, weights, length
    )
    source_names = array(*(array(lit(source).cast("string")) for source in sources))
    queue = array_position(
        source_names.cast("array<array<string>>"), expr("array(string(source))")
    )
    queued_df = with_offsets(
        _with_copy_numbers(encoded_df).withColumn("queue", queue),
        ["queue"],
        (
            deterministic_random(seed, "doc_id")
            + (col("copy") - 1) * _INVERSE_GOLDEN_RATIO
        )
        % 1,
        ["doc_id", "copy"],
        size="doc_tokens",
        name="queue_offset",
    )
    schema_df = queued_df.select(
        *_PASSTHROUGH_COLUMNS,
        *(expr(f"bigint(NULL) AS {n}") for n in _POSITION_COLUMNS),
        "ids",
    )
    split_batches = partial(
        _split_into_pieces,
        plan_phases(token_counts, queue_weights, length),
        encoder.dtype,
    )
    return queued_df.mapInArrow(split_batches, schema_df.schema)


def assemble_sequences(
    pieces_df: DataFrame, length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into ``(sequence_id, n_tokens, piece_offsets, ids)`` rows.

    ``ids`` is padded to ``length``, unless the number of tokens is a power of two.
    ``piece_offsets`` marks the document boundaries for attention masking.
    """
    pad_length = expr(f"if(bit_count(n_tokens) = 1, 0, int({length:d} - n_tokens))")
    padding = unhex(repeat(lit(pad_id.to_bytes(4, "little").hex()), pad_length))
    concatenated_ids = expr(
        "aggregate(pieces.ids, X'', (ids, more) -> concat(ids, more))"
    )
    return (
        pieces_df.groupBy("sequence_id")
        .agg(
            expr("sum(length) AS n_tokens"),
            expr("sort_array(collect_list(struct(offset, ids))) AS pieces"),
        )
        .withColumns(
            {
                "piece_offsets": col("pieces.offset"),
                "ids": concat(concatenated_ids, padding),
            }
        )
        .drop("pieces")
    )


def plan_phases(
    token_counts: Sequence[int], weights: Sequence[int], length: int
) -> list[Phase]:
    """Plan the phases that drain queues of ``token_counts`` tokens, at most a few per queue."""
    if len(token_counts) >= length:
        raise ValueError(
            f"a window of {length} tokens is too short for {len(token_counts)} queues"
        )
    queues = range(len(token_counts))
    phases, window, emitted = [], 0, [0] * len(token_counts)
    while any(
        remaining := [
            total - consumed for total, consumed in zip(token_counts, emitted)
        ]
    ):
        active_weight = sum(weights[queue] for queue in queues if remaining[queue])
        min_weight = active_weight // (length - len(token_counts)) + 1
        phase_weights = [
            max(weights[queue], min_weight) if remaining[queue] else 0
            for queue in queues
        ]
        phase = Phase(
            window,
            sum(remaining) // length,
            length,
            [0, *accumulate(phase_weights)],
            emitted,
        )
        if rounds := min(
            phase.rounds_within(queue, token_counts[queue]) for queue in queues
        ):
            phase = phase._replace(windows=rounds)
        else:
            allocations = _allocate_last_round(remaining, phase_weights, length)
            phase = Phase(
                window, 1, sum(allocations), [0, *accumulate(allocations)], emitted
            )
        phases.append(phase)
        window += phase.windows
        emitted = [phase.sent_by(queue, phase.windows) for queue in queues]
    return phases


def _allocate_last_round(
    remaining: Sequence[int], weights: Sequence[int], length: int
) -> list[int]:
    """Allocate the window in which a queue is exhausted, redistributing its unused capacity."""
    allocations = [0] * len(remaining)
    while capacity := min(length, sum(remaining)) - sum(allocations):
        active_weights = (
            weight * (count < limit)
            for weight, count, limit in zip(weights, allocations, remaining)
        )
        refill = Phase(0, 1, capacity, [0, *accumulate(active_weights)], allocations)
        allocations = [
            min(refill.sent_by(queue, 1), limit)
            for queue, limit in enumerate(remaining)
        ]
    return allocations


def _collect_queue_stats(
    encoded_df: DataFrame, weights: Mapping[str | None, float] | None, length: int
) -> tuple[list[str | None], list[int], list[int]]:
    """Return the sources with a dedicated queue, and the token counts and weights of all queues.

    Queue 0 is the shared queue; dedicated queues are numbered from 1.
    """
    source_sizes = encoded_df.groupBy(expr("string(source) AS source"))
    source_sizes = checkpoint(source_sizes.agg(F.sum("doc_tokens").alias("tokens")))
    total_tokens = source_sizes.agg(F.sum("tokens")).first()[0] or 0
    if weights is None:
        has_queue = col("tokens") >= 2 * total_tokens / length
    elif weights and min(weights.values()) > 0:
        has_weight = col("source").isin(
            [source for source in weights if source is not None]
        )
        has_queue = has_weight | (isnull("source") & lit(None in weights))
    else:
        raise ValueError("weights must be positive")

    tokens_by_source = dict(
        source_sizes.filter(has_queue).orderBy("source").take(length)
    )
    token_counts = [
        total_tokens - sum(tokens_by_source.values()),
        *tokens_by_source.values(),
    ]
    if weights is None:
        return list(tokens_by_source), token_counts, token_counts
    scale = _WEIGHT_SCALE / max(weights.values())
    return (
        list(tokens_by_source),
        token_counts,
        [0, *(round(weights[source] * scale) for source in tokens_by_source)],
    )


def _with_copy_numbers(encoded_df: DataFrame) -> DataFrame:
    """Add ``copy``, a 1-based row number per ``doc_id``. Skip the row shuffle if IDs are unique."""
    if encoded_df.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return encoded_df.withColumn("copy", lit(1))
    hashed_df = encoded_df.withColumn("digest", xxhash64("ids"))
    numbered_df = with_running_sum(
        hashed_df, ["doc_id"], ["source", "digest"], "copy", lit(1)
    )
    return numbered_df.drop("digest")


def _piece_positions(
    phases: Sequence[Phase], queue: int, first: int, tokens: int
) -> Iterator[tuple]:
    """Yield ``_POSITION_COLUMNS`` tuples for ``tokens`` tokens from queue offset ``first``."""
    offset, end = first, first + tokens
    first_phase_idx = (
        bisect_right(phases, offset, key=lambda phase: phase.before[queue]) - 1
    )
    for phase in islice(phases, first_phase_idx, None):
        for window, turn_end, emitted in phase.turns(queue, offset):
            if emitted > offset:
                yield offset - first, min(emitted, end) - offset, window, turn_end - (
                    emitted - offset
                )
            if (offset := emitted) >= end:
                return


def _split_into_pieces(
    phases: Sequence[Phase], dtype: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in batch_slices(
            batch["doc_tokens"].to_numpy(), _MAX_BATCH_TOKENS
        ):
            yield _pieces(phases, dtype, batch[row_slice])


def _pieces(
    phases: Sequence[Phase], dtype: np.dtype, documents: pa.RecordBatch
) -> pa.RecordBatch:
    spans = (
        documents[name].to_pylist() for name in ("queue", "queue_offset", "doc_tokens")
    )
    positions = chain.from_iterable(map(partial(_piece_positions, phases), *spans))
    position_matrix = np.fromiter(chain.from_iterable(positions), np.int64).reshape(
        -1, len(_POSITION_COLUMNS)
    )
    position_cols = dict(zip(_POSITION_COLUMNS, position_matrix.T))
    doc_indices = np.cumsum(position_cols["start"] == 0) - 1
    passthrough_cols = {
        name: documents[name].take(doc_indices) for name in _PASSTHROUGH_COLUMNS
    }

    # Pieces are contiguous in the documents' token IDs, so only the offsets need to be rebuilt.
    ids = np.frombuffer(b"".join(documents["ids"].to_pylist()), dtype).astype("<u4")
    byte_offsets = np.append(
        0, np.cumsum(position_cols["length"]) * ids.itemsize
    ).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
    piece_token_ids = pa.Array.from_buffers(pa.binary(), len(doc_indices), buffers)
    return pa.record_batch(passthrough_cols | position_cols | {"ids": piece_token_ids})
