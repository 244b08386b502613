"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size word blocks.

Each source's documents are concatenated in a seeded random order, repeated once per allowed epoch, and split into
blocks. Block ``j`` has the quotient ``target / (2j + 1)``, and shards are filled in descending quotient order. The
method is house-monotone (increasing the total never reduces a source's allocation), so each shard gets integer quotas
and the first ``n`` shards form an exact apportionment for every ``n``. Training can therefore stop after any shard.

Sources, candidate blocks and documents are never collected to the driver, so their number is not limited by its memory.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.llm.columns import WORD_PATTERN, row_key, sanitise_text, split_words
from tapewatch.llm.staging import stage
from tapewatch.scaling.lookup import join_lookup
from tapewatch.scaling.running import with_offsets

# Maps a source's name and zero-based index (in code point order, nulls last) to its weight.
WeightFunction = Callable[[Column, Column], Column]


def cyclic_weights(cycle: Sequence[float]) -> WeightFunction:
    """Assign the weights in ``cycle`` to the sorted sources in round-robin order."""
    return lambda _, source_index: F.lit([float(weight) for weight in cycle])[
        source_index % len(cycle)
    ]


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> WeightFunction:
    """Look up weights by source name, using ``default`` for unlisted and null sources."""

    def get_weight(source: Column, _: Column) -> Column:
        names = F.lit(list(weights)).cast("array<string>")
        values = F.lit([float(w) for w in weights.values()])
        return F.coalesce(
            F.try_element_at(F.map_from_arrays(names, values), source), F.lit(default)
        )

    return get_weight


@dataclass(frozen=True)
class MixConfig:
    """Settings for splitting ``budget`` times the corpus word count by weight, up to ``max_epochs`` per source."""

    weights: WeightFunction
    budget: float = 1.0
    max_epochs: int = 1
    block_words: int = 128
    shards: int = 16
    seed: int = 0

    def __post_init__(self):
        if self.budget < 0 or min(self.max_epochs, self.block_words, self.shards) < 1:
            raise ValueError(
                "the budget can't be negative, and epochs, block size and shards must be positive"
            )


@dataclass(frozen=True)
class MixPlan:
    """The result of ``plan_mix``.

    ``documents`` has one row per input row: ``doc_id``, ``source``, ``size`` (word count), ``source_size``, ``target``
    (the source's target word count), ``taken`` (words selected, including repeats) and ``offset`` (the document's word
    offset within one epoch of its source).

    ``blocks`` has one row per selected block: ``seat`` (its position in the mix), ``shard``, ``source`` and ``block``.
    """

    recipe: MixConfig
    documents: DataFrame
    blocks: DataFrame

    def quotas(self) -> DataFrame:
        """Return the number of ``blocks`` per ``shard`` and ``source``."""
        return self.blocks.groupBy("shard", "source").agg(F.count("*").alias("blocks"))

    def spans(self) -> DataFrame:
        """Return each block's spans: ``n_words`` of ``doc_id`` starting at ``first_word``, placed at ``position``."""
        block_words = self.recipe.block_words
        doc_start = F.col("begin")
        doc_end = doc_start + F.col("size")
        block_start = F.col("block") * block_words
        block_index = F.explode(
            F.sequence(
                _int_div(doc_start, block_words), _int_div(doc_end - 1, block_words)
            )
        ).alias("block")
        doc_blocks = _explode_epochs(self.documents, self.recipe).select(
            "source_no", "doc_id", "size", "begin", block_index
        )
        span_start = F.greatest(doc_start, block_start)
        span_end = F.least(doc_end, block_start + block_words)
        return doc_blocks.join(self.blocks, ["source_no", "block"]).select(
            "shard",
            "seat",
            (span_start - block_start).alias("position"),
            "source",
            "doc_id",
            (span_start - doc_start).alias("first_word"),
            (span_end - span_start).alias("n_words"),
        )


def plan_mix(docs: DataFrame, config: MixConfig) -> MixPlan:
    """Select the words of ``docs`` (``doc_id``, ``text``, ``source``) to include in the mix.

    Targets are capped at the epoch limit, and the excess is redistributed to the other sources by weight. Each source
    then meets its target to within about one block. At most one document per source is truncated; the others are
    included a whole number of times. The result is deterministic for the same rows and seed, regardless of partitioning.

    Null is treated as a regular source. Null or blank texts contribute no words, nor do sources with a null or
    non-positive weight. Quotient ties are broken by source order. Every row counts as a document, regardless of its id
    and length. Other columns are ignored, and empty input produces an empty mix.
    """
    word_count = F.size(split_words(sanitise_text())).cast("long").alias("size")
    doc_sizes = stage(
        docs.select(
            "doc_id", "source", _source_key().alias("source_key"), row_key(), word_count
        )
    )
    sources = _with_targets(_compute_source_weights(doc_sizes, config), config)
    shuffled = join_lookup(doc_sizes, sources, ["source_key"]).withColumn(
        "lot", _shuffle_key(config)
    )
    doc_offsets = stage(
        with_offsets(shuffled, ["source_no"], ["lot", "doc_id"], "size").drop("lot")
    )

    total_target = (
        sources.agg(F.sum(F.col("target").cast("decimal(38, 6)"))).first()[0] or 0
    )
    blocks = stage(
        _allocate_blocks(doc_offsets, round(total_target / config.block_words), config)
    )
    allocations = stage(
        blocks.groupBy("source_no").agg(
            (F.count("*") * config.block_words).alias("won")
        )
    )

    allocated_words = F.least(
        F.zeroifnull("won"), config.max_epochs * F.col("source_size")
    )
    epoch_size = F.greatest("source_size", F.lit(1))
    partial_epoch_words = F.least(
        F.greatest(allocated_words % epoch_size - F.col("offset"), F.lit(0)), "size"
    )
    words_taken = (
        _int_div(allocated_words, epoch_size) * F.col("size") + partial_epoch_words
    )
    return MixPlan(
        config,
        join_lookup(doc_offsets, allocations, ["source_no"], "left")
        .withColumn("taken", words_taken)
        .drop("won"),
        blocks,
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the rows of ``docs`` with all columns, each repeated as many times as the mix includes it.

    Texts are never truncated: the one partially selected document per source is rounded to the nearest number of
    copies. Rows with the same id, text and source split their copies evenly, rounded to the nearest integer.

    In a source's document order, the copy count drops by one where the last epoch ends. The texts are therefore joined
    to one cutoff row per source rather than one row per document, which avoids shuffling them unless the cutoff table
    is too large to broadcast.
    """
    planned = (
        plan_mix(docs, config)
        .documents.filter(F.col("size") > 0)
        .withColumn("lot", _shuffle_key(config))
    )
    rounded_copies = F.round(F.sum("taken") / F.sum("size")).cast("int").alias("copies")
    by_source = (
        planned.groupBy("source_key", "lot").agg(rounded_copies).groupBy("source_key")
    )
    cutoffs = stage(by_source.agg(F.max(F.struct("copies", "lot")).alias("end")))

    non_blank_docs = docs.filter(sanitise_text().rlike(WORD_PATTERN))
    rows = non_blank_docs.select(
        F.struct("*").alias("document"), row_key(), _source_key().alias("source_key")
    )
    rows = join_lookup(rows, cutoffs, ["source_key"], keys_like=planned)
    copies = F.col("end.copies") - (_shuffle_key(config) > F.col("end.lot")).cast("int")
    return rows.withColumn(
        "copy", F.explode(F.array_repeat(F.lit(True), copies))
    ).select("document.*")


def _shuffle_key(config: MixConfig) -> Column:
    """Return the seeded hash used to order documents within a source."""
    return F.xxhash64(F.lit(config.seed), "row_key")


def _source_key() -> Column:
    """Return a non-null join key for the source that sorts by code point, with the null source last."""
    return F.coalesce(F.concat(F.lit("a"), F.col("source").cast("string")), F.lit("b"))


def _int_div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _compute_source_weights(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    totals = stage(
        doc_sizes.groupBy("source_key", "source").agg(
            F.sum("size").alias("source_size"), F.lit(1).alias("one")
        )
    )
    numbered = with_offsets(totals, [], ["source_key"], "one").withColumnRenamed(
        "offset", "source_no"
    )
    weight = F.greatest(
        config.weights(F.col("source"), F.col("source_no")).cast("double"), F.lit(0.0)
    )
    return stage(
        numbered.select(
            "source_key", "source_no", "source_size", weight.alias("weight")
        )
    )


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until uncapped sources absorb the excess."""
    weight = F.col("weight")
    max_words = F.col("source_size") * float(config.max_epochs)
    level, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * level >= max_words
        remaining_budget = config.budget * F.sum("source_size") - F.zeroifnull(
            F.sum(F.when(is_capped, max_words))
        )
        uncapped_weight = F.sum(F.when(~is_capped, weight))
        n_capped, next_level = sources.agg(
            F.count_if(is_capped), F.try_divide(remaining_budget, uncapped_weight)
        ).first()
        if n_capped == prev_n_capped or next_level is None:
            return sources.withColumn(
                "target", F.least(weight * level, max_words)
            ).drop("weight")
        level = max(level, next_level)
        prev_n_capped = n_capped


def _explode_epochs(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Repeat each non-empty document once per epoch, adding its word offset in the source stream as ``begin``."""
    starts = [
        F.col("offset") + epoch * F.col("source_size")
        for epoch in range(config.max_epochs)
    ]
    return documents.filter(F.col("size") > 0).withColumn(
        "begin", F.explode(F.array(*starts))
    )


def _allocate_blocks(
    documents: DataFrame, n_blocks: int, config: MixConfig
) -> DataFrame:
    """Select the ``n_blocks`` blocks with the highest quotients and assign them to shards.

    Each document generates the candidate blocks that start in it, so no row has to list all blocks of a large source.
    """
    block_words = config.block_words
    first_block = _int_div(F.col("begin") + block_words - 1, block_words)
    last_block = _int_div(F.col("begin") + F.col("size") - 1, block_words)
    candidates = _explode_epochs(documents, config).filter(
        (first_block <= last_block) & (F.col("target") > 0)
    )
    candidates = candidates.select(
        "source_no",
        "source",
        "target",
        F.explode(F.sequence(first_block, last_block)).alias("block"),
    )
    candidates = candidates.withColumns(
        {"priority": -F.col("target") / (2 * F.col("block") + 1), "one": F.lit(1)}
    ).drop("target")
    selected = with_offsets(
        stage(candidates), [], ["priority", "source_no", "block"], "one"
    ).filter(F.col("offset") < n_blocks)
    shard = _int_div(F.col("offset") * config.shards, max(n_blocks, 1)).cast("int")
    return selected.select(
        F.col("offset").alias("seat"),
        shard.alias("shard"),
        "source_no",
        "source",
        "block",
    )
