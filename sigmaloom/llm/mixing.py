"""Mix sources to target weights by Sainte-Lague apportionment of fixed-size blocks, entirely in Spark SQL.

Each source is a token stream: its documents in a seeded order, repeated once per allowed epoch and split into
fixed-size blocks. Block positions in the output ("seats") are allocated to sources by descending quotient and fill
the shards in that order, so each shard has a whole number of blocks from each source, and every prefix of the shards
is itself a Sainte-Lague apportionment. Seeded sampling then selects which of a source's blocks fill its seats.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from sigmaloom.functions.numbers import integer_divide
from sigmaloom.llm.corpus import (
    ROW_KEY,
    WHITESPACE_CHARS,
    size_aware_join,
    row_key,
    text_or_empty,
    with_exclusive_prefix_sum,
)
from sigmaloom.session import checkpoint, get_shuffle_partitions

# The block size is reduced until sources average this many blocks, which limits rounding error on small corpora.
_LEAST_BLOCKS_PER_SOURCE = 1024

# Number of independently sorted buckets for each source, and for the global seat ranking.
_SORT_BUCKETS = 4096


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix. Tokens are whitespace-separated words.

    Attributes:
        weights: A mapping from source to weight, where unlisted sources get 0, or a sequence that is cycled over
            the sources in code point order. Null is a separate source and sorts last.
        budget: The size of the mix, as a multiple of the size of the corpus.
        max_epochs: Maximum times a token may be sampled. A source's shortfall is redistributed by weight.
        block_tokens: Maximum block size in tokens.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 1
    block_tokens: int = 2048
    blocks_per_shard: int = 4096
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.budget < 0:
            raise ValueError(
                "A recipe needs weights, and neither they nor the budget may be negative"
            )
        if min(self.max_epochs, self.block_tokens, self.blocks_per_shard) < 1:
            raise ValueError("Epochs, block size and shard size must be at least 1")


@dataclass(frozen=True)
class MixPlan:
    """A planned mix. Sources are keyed by `source_no`, and documents by `source_no` and their `start` offset.

    Attributes:
        sources: Each `source` with its `source_size`, `weight` and `target`.
        sizes: Each input row's key, `size` and `start`.
        seats: One row per output block: its position (`seat`), `shard`, and index within its source (`turn`).
        spans: One row per document span in a seat: its `epoch`, token offset (`skipped`) and length (`tokens`).
    """

    sources: DataFrame
    sizes: DataFrame
    seats: DataFrame
    spans: DataFrame
    block_tokens: int

    def quotas(self) -> DataFrame:
        """Return the number of `blocks` per `shard` and `source`."""
        block_counts = self.seats.groupBy("shard", "source_no").agg(
            F.count("*").alias("blocks")
        )
        return size_aware_join(block_counts, self.sources, "source_no").select(
            "shard", "source", "blocks"
        )

    def takings(self) -> DataFrame:
        """Return each input row's `size`, its source's size and `target`, and its sampled token count (`taken`)."""
        sampled_tokens = self.spans.groupBy(*self.sizes.columns).agg(
            F.sum("tokens").alias("taken")
        )
        doc_stats = size_aware_join(
            self.sizes.join(sampled_tokens, self.sizes.columns, "left"),
            self.sources,
            "source_no",
        )
        return doc_stats.select(
            f"{ROW_KEY}.doc_id",
            "size",
            "source_size",
            "target",
            zeroifnull("taken").alias("taken"),
            "source",
        )


def plan_mix(documents: DataFrame, config: MixConfig) -> MixPlan:
    """Plan a mix of documents by their `source` column. The plan is deterministic for the same rows and config.

    Every row is a separate document, even if its id is null or duplicated. Documents without words are never sampled.
    Each source meets its target to within about one block. Ties between quotients are broken by source name.
    """
    token_count = regexp_count(text_or_empty(), lit(f"[^{WHITESPACE_CHARS}]+")).cast(
        "long"
    )
    doc_sizes = checkpoint(
        documents.select(row_key(), "source", token_count.alias("size"))
    )
    sources = checkpoint(_compute_source_targets(doc_sizes, config))
    num_sources, total_tokens = sources.agg(
        F.count("*"), zeroifnull(F.sum("target"))
    ).first()
    block_size = int(
        min(
            max(total_tokens // (_LEAST_BLOCKS_PER_SOURCE * max(num_sources, 1)), 1),
            config.block_tokens,
        )
    )

    # Wrap the join key in a struct to make the join null-safe.
    source_ids = sources.select(struct("source").alias("name"), "source_no")
    with_source_ids = size_aware_join(
        doc_sizes.select(ROW_KEY, "size", struct("source").alias("name")),
        source_ids,
        "name",
    )
    doc_offsets = checkpoint(
        _with_shuffled_prefix_sum(
            with_source_ids.drop("name"),
            "start",
            col("size"),
            [lit(config.seed), ROW_KEY],
        )
    )
    seats = apportion(sources, block_size, config)
    doc_epochs = _expand_epochs(doc_offsets, sources, config)
    # Force sort-merge joins: Spark estimates the size of `seats` from the small sources table and would broadcast it.
    sampled_blocks = _sample_blocks(doc_epochs, block_size, config).join(
        seats.hint("merge"), ["source_no", "turn"]
    )
    spans = (
        _split_at_block_boundaries(doc_epochs, block_size)
        .join(sampled_blocks.hint("merge"), ["source_no", "block"])
        .drop("block", "turn")
    )
    return MixPlan(sources, doc_offsets, seats, spans, block_size)


def mix_documents(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mix as unmodified input rows, with one copy per sampled block containing the document's middle word.

    A document therefore appears 0 to `max_epochs` times under the same id. See `plan_mix` for edge cases.
    """
    plan = plan_mix(documents, config)
    join_keys = [ROW_KEY, "source_no"]
    midpoint_spans = plan.spans.where(
        "size div 2 BETWEEN skipped AND skipped + tokens - 1"
    )
    copy_counts = midpoint_spans.groupBy(*join_keys).agg(F.count("*").alias("copies"))
    copy_counts = copy_counts.join(
        plan.sizes.groupBy(*join_keys).agg(F.count("*").alias("rows")), join_keys
    )
    composite_key = struct(ROW_KEY, "source").alias(ROW_KEY)
    copy_counts = checkpoint(
        size_aware_join(copy_counts, plan.sources, "source_no").select(
            composite_key, "copies", "rows"
        )
    )

    keyed_docs = documents.select(row_key(), "source", struct("*").alias("row")).select(
        composite_key, "row"
    )
    sampled_docs = size_aware_join(keyed_docs, copy_counts.where("rows = 1"), ROW_KEY)
    if not (duplicate_keys := copy_counts.where("rows > 1")).isEmpty():
        sampled_docs = sampled_docs.unionByName(
            size_aware_join(keyed_docs, duplicate_keys, ROW_KEY).dropDuplicates(
                [ROW_KEY]
            )
        )
    return sampled_docs.select("row", explode(sequence(lit(1), "copies"))).select(
        "row.*"
    )


def apportion(sources: DataFrame, block_size: int, config: MixConfig) -> DataFrame:
    """Allocate output blocks to sources, returning `source_no`, a zero-based `turn`, and its `seat` and `shard`.

    A source's `votes` are its target size in blocks, and its quotient at turn t is votes / (2t + 1).
    """
    available_blocks = ceil(col("source_size") * config.max_epochs / block_size)
    is_exhausted = col("target") >= col("source_size") * config.max_epochs
    source_quotas = sources.where("target > 0").select(
        "source_no",
        available_blocks.alias("supply"),
        when(is_exhausted, available_blocks)
        .otherwise(col("target") / block_size)
        .alias("votes"),
    )
    num_sources, total_seats = source_quotas.agg(
        F.count("*"), zeroifnull(F.round(F.sum("votes")))
    ).first()

    # Rounding down loses less than one seat per source, so this factor yields enough candidates to fill every seat.
    oversample_factor = 1 + num_sources / max(total_seats, 1)
    num_candidates = least("supply", ceil(col("votes") * oversample_factor))
    candidates = _explode_range(source_quotas, "turn", num_candidates)
    quotient = col("votes") / (2 * col("turn") + 1)
    # Reciprocals of the quotients are uniformly distributed from 0 to about 2.
    sort_bucket = floor(
        least(1 / quotient, lit(2 * oversample_factor)) * _SORT_BUCKETS / 2
    )
    ranked = with_exclusive_prefix_sum(
        candidates, "seat", lit(1), [], sort_bucket, [quotient.desc(), "source_no"]
    )
    shard = integer_divide(col("seat"), config.blocks_per_shard)
    return ranked.where(col("seat") < total_seats).select(
        "source_no", "turn", "seat", shard.alias("shard")
    )


def _compute_source_targets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's token target by water-filling: proportional to its weight, up to its cap."""
    name_window = Window.orderBy(col("source").asc_nulls_last())
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn(
        "source_no", row_number().over(name_window) - 1
    ).withColumn("weight", _source_weight(config))

    # Each row's level assumes only the sources that saturate earlier are capped. The maximum is the true level.
    cap = col("source_size") * config.max_epochs
    weight = col("weight")
    global_window = Window.partitionBy()
    saturation_window = Window.orderBy(
        try_divide(cap, weight).asc_nulls_last(), "source_no"
    )
    remaining_budget = config.budget * F.sum("source_size").over(global_window) - (
        F.sum(cap).over(saturation_window) - cap
    )
    level = try_divide(
        remaining_budget,
        F.sum(weight).over(saturation_window.rowsBetween(0, Window.unboundedFollowing)),
    )
    with_level = sources.withColumn("level", level).withColumn(
        "level", zeroifnull(F.max("level").over(global_window))
    )
    return with_level.withColumn(
        "target", least(cap.cast("double"), col("level") * weight)
    ).drop("level")


def _source_weight(config: MixConfig) -> Column:
    if not isinstance(config.weights, Mapping):
        return get(
            lit([float(weight) for weight in config.weights]),
            col("source_no") % len(config.weights),
        )
    weight = when(col("source").isNull(), float(config.weights.get(None, 0)))
    for source, value in config.weights.items():
        weight = weight.when(col("source") == source, float(value))
    return weight.otherwise(0.0)


def _expand_epochs(
    doc_offsets: DataFrame, sources: DataFrame, config: MixConfig
) -> DataFrame:
    """Repeat each document for every epoch its source's target needs, adding the offset of its `first` token."""
    num_epochs = least(
        floor(col("target") / col("source_size")) + 1, lit(config.max_epochs)
    )
    active_sources = sources.where("target > 0").select(
        "source_no", "source_size", num_epochs.alias("epochs")
    )
    doc_epochs = size_aware_join(
        doc_offsets.where("size > 0"), active_sources, "source_no"
    )
    doc_epochs = doc_epochs.withColumn(
        "epoch", explode(sequence(lit(0), col("epochs") - 1))
    )
    stream_offset = col("epoch") * col("source_size") + col("start")
    return doc_epochs.select(
        ROW_KEY, "source_no", "start", "size", "epoch", stream_offset.alias("first")
    )


def _sample_blocks(
    doc_epochs: DataFrame, block_size: int, config: MixConfig
) -> DataFrame:
    """Assign each `block` its sampling order (`turn`) within its source, exhausting each epoch before the next.

    Blocks that start in the same document are sampled consecutively, so small blocks do not fragment documents.
    """
    first_block = integer_divide(col("first") + block_size - 1, block_size)
    num_blocks = (
        integer_divide(col("first") + col("size") + block_size - 1, block_size)
        - first_block
    )
    block_ranges = doc_epochs.select(
        "source_no", "epoch", first_block.alias("opened"), num_blocks.alias("count")
    ).where("count > 0")
    ordered = _with_shuffled_prefix_sum(
        block_ranges, "turn", col("count"), [lit(config.seed), "opened"], col("epoch")
    )
    blocks = ordered.withColumn("step", explode(sequence(lit(0), col("count") - 1)))
    return blocks.selectExpr(
        "source_no", "opened + step AS block", "turn + step AS turn"
    )


def _split_at_block_boundaries(doc_epochs: DataFrame, block_size: int) -> DataFrame:
    """Split each document into one span per block that it overlaps."""
    block_bounds = (
        integer_divide(offset, block_size)
        for offset in (col("first"), col("first") + col("size") - 1)
    )
    spans = doc_epochs.withColumn("block", explode(sequence(*block_bounds)))
    span_start = greatest(col("block") * block_size - col("first"), lit(0))
    span_end = least((col("block") + 1) * block_size - col("first"), "size")
    return spans.withColumns(
        {"skipped": span_start, "tokens": span_end - span_start}
    ).drop("first")


def _with_shuffled_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    hash_cols: list[Column | str],
    epoch: Column | int = 0,
) -> DataFrame:
    """Add the exclusive prefix sum of `value` per source, ordered by `epoch` and then by a hash of `hash_cols`."""
    sort_hash = xxhash64("source_no", *hash_cols)
    sort_bucket = epoch * _SORT_BUCKETS + pmod(sort_hash, _SORT_BUCKETS)
    return with_exclusive_prefix_sum(
        df, output_col, value, ["source_no"], sort_bucket, [sort_hash, *hash_cols]
    )


def _explode_range(
    df: DataFrame, output_col: str, count: Column, batch_size: int = 256
) -> DataFrame:
    """Explode each row over the range [0, `count`), repartitioning so that even small inputs expand in parallel."""
    batches = df.withColumn(
        "_from", explode(sequence(lit(0), count - 1, lit(batch_size)))
    )
    repartitioned = batches.repartition(
        get_shuffle_partitions(df.sparkSession), "source_no", "_from"
    )
    indices = sequence("_from", least(col("_from") + batch_size, count) - 1)
    return repartitioned.withColumn(output_col, explode(indices)).drop("_from")
