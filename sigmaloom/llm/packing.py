"""Pack examples into training sequences using vector bin packing with the dot-product heuristic.

Each example consumes tokens, one segment and loss tokens, and a sequence has a limit on each. Sequences are
filled one at a time by greedily choosing, among the examples that fit, the one whose demand vector has the largest
dot product with the remaining capacity (Panigrahy et al., 2011). A sequence with little loss-token capacity left
therefore favours examples that are mostly prompt, and vice versa.
"""

import math
from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from sigmaloom.llm.corpus import text_or_empty
from sigmaloom.llm.ragged import Ragged
from sigmaloom.llm.tokens import Encoder, broadcast_tokenizer
from sigmaloom.operators.arrow import extend_schema, append_arrays
from sigmaloom.session import checkpoint, get_shuffle_partitions

_CHUNK_SCHEMA = "doc_id bigint, start bigint, length bigint, loss_tokens bigint, doc_tokens bigint, ids binary"
_PLACEMENT_SCHEMA = pa.struct({"sequence_id": pa.int64(), "offset": pa.int64()})


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("Every limit must be at least 1")


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer_json: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    prompt: str | None = None,
) -> DataFrame:
    """Tokenize documents, splitting only those that exceed the limits of a single sequence.

    Each document is encoded as its optional `prompt` column, then its text, then `end_id`. All tokens except the
    prompt count towards the loss. Each chunk has its `start` in the document, `length`, `loss_tokens`, the document's
    total `doc_tokens`, and its `ids` as little-endian uint32. Every row is treated as a document, even if its id is
    null or duplicated. An empty document yields one chunk containing only `end_id`.
    """
    tokenizer = broadcast_tokenizer(documents.sparkSession, tokenizer_json)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(tokenizer.value)
            ids = encoder.encode(batch["text"], end_id)
            prompt_lengths = np.zeros(batch.num_rows, np.int64)
            if prompt:
                prompts = encoder.encode(batch["prompt"])
                prompt_lengths = prompts.lengths
                combined_ids = np.insert(
                    ids.values,
                    np.repeat(ids.offsets[:-1], prompt_lengths),
                    prompts.values,
                )
                ids = Ragged(combined_ids, ids.offsets + prompts.offsets)
            yield _split_into_chunks(batch["doc_id"], ids, prompt_lengths, limits)

    input_cols = {"text": "text", "prompt": prompt} if prompt else {"text": "text"}
    text_cols = [
        make_valid_utf8(text_or_empty(column)).alias(name)
        for name, column in input_cols.items()
    ]
    return documents.select(col("doc_id").cast("long"), *text_cols).mapInArrow(
        tokenize_batches, _CHUNK_SCHEMA
    )


def pack_examples(
    examples: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    pool_size: int = 4096,
) -> DataFrame:
    """Assign each example a `sequence_id` and token `offset` based on its `length` and `loss_tokens`.

    Examples are hash-partitioned on all columns into pools of about `pool_size`, which are packed independently,
    so the result is deterministic. Duplicate rows are all packed. Nulls count as 0, and an example that exceeds
    the limits fails the job. Sequence ids are unique but may have gaps.
    """
    examples = examples.drop(*_PLACEMENT_SCHEMA.names, "_copies", "_pool")
    columns = [f"`{name}`" for name in examples.columns]
    row_counts = checkpoint(examples.groupBy(*columns).agg(count("*").alias("_copies")))
    n_pools = max(
        math.ceil(row_counts.agg(zeroifnull(F.sum("_copies"))).first()[0] / pool_size),
        1,
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("_copies")
        tokens, loss_tokens = (
            pool[name].fill_null(0).to_numpy() for name in ("length", "loss_tokens")
        )
        local_ids, offsets = pack_by_dot_product(
            np.stack([tokens, np.ones_like(tokens), loss_tokens]), limits
        )
        sequence_ids = local_ids * n_pools + pool["_pool"][0].as_py()
        return append_arrays(
            pool.drop_columns(["_copies", "_pool"]),
            [sequence_ids, offsets],
            _PLACEMENT_SCHEMA,
        )

    # Salt duplicate rows with a copy number to spread them across pools. The hash is also the pool's sort key.
    salted = row_counts.withColumn("_copies", explode(sequence(lit(1), "_copies")))
    pooled = salted.withColumn("_copies", xxhash64(*columns, "_copies")).withColumn(
        "_pool", pmod("_copies", n_pools)
    )
    by_pool = pooled.repartition(
        get_shuffle_partitions(examples.sparkSession), "_pool"
    ).groupBy("_pool")
    return by_pool.applyInArrow(pack_pool, extend_schema(examples, _PLACEMENT_SCHEMA))


def pack_by_dot_product(
    demands: np.ndarray, limits: SequenceLimits
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequence id and token offset of each example (a column of `demands`). Ties go to the earlier example.

    Demands and remaining capacity are normalised by their limits, and each dimension is weighted by its total demand.
    """
    capacity = np.array(astuple(limits))
    n_examples = demands.shape[1]
    if (demands < 0).any() or (demands > capacity[:, None]).any():
        raise ValueError(f"An example does not fit an empty sequence with {limits}")
    normalised = demands / capacity[:, None]
    weighted = normalised * (normalised.sum(axis=1) / capacity)[:, None]
    sequence_ids, offsets = np.zeros((2, n_examples), np.int64)
    unassigned = np.ones(n_examples, bool)
    sequence_id = 0
    while unassigned.any():
        remaining = capacity.copy()
        candidates = unassigned.copy()
        while candidates.any():
            best = np.where(candidates, remaining @ weighted, -1).argmax()
            sequence_ids[best], offsets[best] = (
                sequence_id,
                limits.tokens - remaining[0],
            )
            remaining -= demands[:, best]
            unassigned[best] = candidates[best] = False
            candidates &= (demands <= remaining[:, None]).all(axis=0)
        sequence_id += 1
    return sequence_ids, offsets


def _split_into_chunks(
    doc_ids: pa.Array, ids: Ragged, prompt_lengths: np.ndarray, limits: SequenceLimits
) -> pa.RecordBatch:
    """Greedily split each document into the longest chunks that fit within `limits`."""
    doc_lengths = ids.lengths
    active_rows = np.arange(len(ids))
    starts = np.zeros(len(ids), np.int64)
    boundaries = [ids.offsets[-1:]]
    while len(active_rows):
        boundaries.append(ids.offsets[active_rows] + starts)
        starts = np.minimum(
            starts + limits.tokens,
            np.maximum(starts, prompt_lengths[active_rows]) + limits.loss_tokens,
        )
        has_more = starts < doc_lengths[active_rows]
        active_rows = active_rows[has_more]
        starts = starts[has_more]
    chunks = Ragged(
        ids.values.astype("<u4", copy=False), np.sort(np.concatenate(boundaries))
    )
    doc_indices = np.searchsorted(ids.offsets, chunks.offsets[:-1], side="right") - 1
    starts = chunks.offsets[:-1] - ids.offsets[doc_indices]
    lengths = chunks.lengths
    loss_tokens = np.clip(starts + lengths - prompt_lengths[doc_indices], 0, lengths)
    columns = [
        doc_ids.take(doc_indices),
        starts,
        lengths,
        loss_tokens,
        doc_lengths[doc_indices],
        chunks.to_binary(),
    ]
    return pa.record_batch(
        columns, ["doc_id", "start", "length", "loss_tokens", "doc_tokens", "ids"]
    )
