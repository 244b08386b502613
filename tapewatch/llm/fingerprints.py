"""SimHash fingerprints (Charikar, STOC 2002) and similarity search with permuted block tables (Manku et al., WWW 2007).

Uses only built-in Spark expressions; no Python runs on the executors.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import batched, combinations, count, pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapewatch.llm.columns import row_key, sanitise_text, split_words
from tapewatch.llm.staging import stage, staged_result, task_count
from tapewatch.scaling.components import find_connected_components
from tapewatch.scaling.lookup import join_lookup

FINGERPRINT_BITS = 64

# Texts that share 75% of their five-word shingles are nearly always within this Hamming distance. So are some
# unrelated texts; a second fingerprint filters out those false positives.
HAMMING_RADIUS = 12

# A term's weight is its length, capped at this value. Length is a proxy for rarity and, unlike document frequency,
# doesn't depend on the corpus, so fingerprints are comparable across runs.
MAX_WEIGHT = 12

MAX_TABLES = 128

# If more than this fraction of all pairs are candidates, the tables cost more in rows than they save in comparisons.
MAX_COLLISION_RATE = 1 / 16

# Buckets with more fingerprints than this are split into tiles and compared across multiple tasks. Each tile is
# replicated once for every tile it is paired with.
TILE_SIZE = 16_384

# Approximate number of fingerprints sampled per tile to detect skewed buckets. Affects partitioning only.
SAMPLES_PER_TILE = 64

# Number of tables shuffled and sorted per pass, which bounds disk and memory usage. A pass takes more tables if it
# would otherwise have fewer than MIN_PASS_ENTRIES entries.
TABLES_PER_PASS = 24
MIN_PASS_ENTRIES = 1_500_000

ADVISORY_PARTITION_SIZE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

NODE_COLUMNS = ("node", "fingerprint", "confirmation")


def simhash(docs: DataFrame, confirmed: bool = False) -> DataFrame:
    """Return ``doc_id`` and the 64-bit SimHash ``fingerprint`` of each document's full ``text``.

    Each distinct lower-case word casts a weighted vote for the bits set in its hash, and against the others. A bit is
    set only on a strict majority, so ties give 0, and null or blank text has fingerprint 0. Rows with the same id and
    text are deduplicated; a null id is treated like any other id. Other columns are ignored.

    If ``confirmed`` is true, add ``confirmation``, a second 64-bit fingerprint computed with a different hash.
    """
    terms = F.explode_outer(
        F.array_distinct(split_words(F.lower(sanitise_text())))
    ).alias("term")
    doc_terms = docs.select("doc_id", row_key(), "text").select(
        "doc_id", "row_key", terms
    )
    weight = F.least(F.zeroifnull(F.length("term")), F.lit(MAX_WEIGHT)).cast("long")
    hashes = {"fingerprint": F.xxhash64("term")} | (
        {"confirmation": F.xxhash64("term", F.lit(1))} if confirmed else {}
    )
    weighted_terms = doc_terms.withColumns({**hashes, "weight": weight})

    # Each sum packs the counters for two bits into its lower and upper halves. Neither can overflow: a text's total
    # weight is bounded by its length, which is below 2^31.
    half = FINGERPRINT_BITS // 2
    pair_mask = F.lit(1 << half | 1)

    def sum_bit_weights(name: str) -> Column:
        sums = [
            F.sum(F.shiftright(name, bit).bitwiseAND(pair_mask) * F.col("weight"))
            for bit in range(half)
        ]
        return F.array(*sums).alias(name)

    def compute_majority_bit(name: str, bit: int) -> Column:
        bit_weight = F.shiftright(
            F.col(name)[bit % half], bit // half * half
        ).bitwiseAND(F.lit(2**half - 1))
        return F.shiftleft((2 * bit_weight > F.col("total")).cast("long"), bit)

    def build_fingerprint(name: str) -> Column:
        bits = F.array(
            *[compute_majority_bit(name, bit) for bit in range(FINGERPRINT_BITS)]
        )
        return F.aggregate(
            bits, F.lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        ).alias(name)

    totals = weighted_terms.groupBy("doc_id", "row_key").agg(
        F.sum("weight").alias("total"), *map(sum_bit_weights, hashes)
    )
    return totals.select("doc_id", *map(build_fingerprint, hashes))


def hamming_distance(left: Column, right: Column) -> Column:
    """Return the number of bits in which two fingerprints differ."""
    return F.bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, and about 0.5 for unrelated ones."""
    return 1 - hamming_distance(left, right) / FINGERPRINT_BITS


def as_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), FINGERPRINT_BITS // 4, "0"))


def build_table_masks(radius: int, n_fingerprints: int) -> list[int]:
    """Return a signed 64-bit key mask per LSH table. Fingerprints within ``radius`` collide in at least one table.

    Block masks are used unless they cause too many random collisions and covering masks do better. Once those saturate
    too, the candidates are a fixed fraction of all pairs: 1 in 200 for random bits and a radius of 12. If tables would
    prune too little, fall back to a single zero mask, which compares all pairs. The choice of masks doesn't affect the
    search result.
    """
    masks = _block_masks(radius, n_fingerprints)
    if _expected_collision_rate(masks) * n_fingerprints > len(masks):
        masks = min(masks, _covering_masks(radius), key=_expected_collision_rate)
    if _expected_collision_rate(masks) > MAX_COLLISION_RATE:
        return [0]
    return [
        mask - 2**FINGERPRINT_BITS if mask >> (FINGERPRINT_BITS - 1) else mask
        for mask in masks
    ]


def _expected_collision_rate(masks: Sequence[int]) -> float:
    """Return the expected number of tables in which two random fingerprints collide."""
    return sum(2.0 ** -mask.bit_count() for mask in masks)


def _block_masks(radius: int, n_fingerprints: int) -> list[int]:
    """Split the bits into ``b`` blocks and build a mask for each combination of ``b - radius`` blocks.

    Two fingerprints within ``radius`` agree in at least that many blocks, and masking the blocks is equivalent to
    permuting them to the front. More blocks mean more tables with longer keys, so ``b`` grows until random collisions
    are rare, as far as ``MAX_TABLES`` allows.
    """
    for n_blocks in count(radius + 1):
        key_bits = FINGERPRINT_BITS * (n_blocks - radius) // n_blocks
        if (
            2**key_bits >= 16 * n_fingerprints
            or n_blocks == FINGERPRINT_BITS
            or math.comb(n_blocks + 1, radius) > MAX_TABLES
        ):
            break
    bounds = [FINGERPRINT_BITS * block // n_blocks for block in range(n_blocks + 1)]
    return list(
        map(
            sum,
            combinations(
                [2**high - 2**low for low, high in pairwise(bounds)], n_blocks - radius
            ),
        )
    )


def _covering_masks(radius: int) -> list[int]:
    """Build covering LSH masks, which keep long keys at a large radius with no false negatives (Pagh, SODA 2016).

    The bits are split into parts whose ranks sum to ``radius + 1``, so some part has fewer differing bits than its
    rank. A part's bits and tables are labelled with non-zero vectors of ``rank`` bits, and a table's mask includes the
    bits whose label has an odd dot product with its own. Any set of fewer than ``rank`` labels has even dot products
    with some table, which therefore masks those bits out. Any labelling is correct; labels are assigned greedily to
    minimise comparisons.
    """
    n_parts = math.ceil((radius + 1) / (MAX_TABLES.bit_length() - 1))
    all_masks = []
    for low, high in pairwise(
        (radius + 1) * part // n_parts for part in range(n_parts + 1)
    ):
        masks = dict.fromkeys(range(1, 2 ** (high - low)), 0)
        tables_by_label = [
            [table for table in masks if (table & label).bit_count() % 2]
            for label in masks
        ]
        for bit in range(
            FINGERPRINT_BITS * low // (radius + 1),
            FINGERPRINT_BITS * high // (radius + 1),
        ):
            for table in max(
                tables_by_label,
                key=lambda tables: _expected_collision_rate(
                    [masks[table] for table in tables]
                ),
            ):
                masks[table] |= 1 << bit
        all_masks += masks.values()
    return all_masks


def _with_node_id(fingerprints: DataFrame) -> DataFrame:
    """Add ``node``, a hash of ``fingerprint`` and ``confirmation``. A missing ``confirmation`` column defaults to 0."""
    if "confirmation" not in fingerprints.columns:
        fingerprints = fingerprints.withColumn("confirmation", F.lit(0).cast("long"))
    return fingerprints.withColumn(
        "node", F.col("fingerprint").bitwiseXOR(F.xxhash64("confirmation"))
    )


def _tile_id() -> Column:
    return F.pmod(F.xxhash64("node"), F.col("tiles")).alias("tile")


@contextmanager
def _halve_advisory_partition_size(spark: SparkSession) -> Iterator[None]:
    """Temporarily halve AQE's target partition size. It counts shuffle bytes, and sorting entries takes more memory."""
    original_size = spark.conf.get(ADVISORY_PARTITION_SIZE_CONF)
    spark.conf.set(
        ADVISORY_PARTITION_SIZE_CONF,
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            original_size
        )
        // 2,
    )
    try:
        yield
    finally:
        spark.conf.set(ADVISORY_PARTITION_SIZE_CONF, original_size)


class _LshTables:
    """LSH tables over distinct fingerprints. Skewed buckets are split into tiles that are compared pairwise.

    Other buckets keep only the fingerprints that have a match in the bucket. Near-duplicates collide in most tables,
    so their pairs are not materialised per table. Instead, ``heads`` clusters them under a matching representative,
    their ``head``, and ``touching`` holds the (``head``, ``other_head``) pairs with a match between their clusters,
    including a self-loop for each head.
    """

    ENTRY = ("fingerprint", "confirmation", "table")

    def __init__(self, distinct: DataFrame, radius: int, tile_size: int):
        if not 0 <= radius < FINGERPRINT_BITS:
            raise ValueError(f"the radius must be between 0 and {FINGERPRINT_BITS - 1}")
        self.distinct = distinct
        self.radius = radius
        self.tile_size = tile_size
        self.n_nodes = distinct.count()
        self.masks = build_table_masks(radius, self.n_nodes)
        with _halve_advisory_partition_size(distinct.sparkSession):
            entries = self._kept_entries()
            self.heads = stage(self._heads(entries))
            self.touching = stage(self._touching(entries))

    def matches(self) -> DataFrame:
        """Return rows of a fingerprint (``one``) and an array of matches (``others``), as structs of the input columns.

        A fingerprint may span several rows, but each of its neighbours appears exactly once across them.
        """
        tile_counts = stage(
            self.heads.groupBy("head").agg(
                F.ceil(F.count("*") / self.tile_size).alias("tiles")
            )
        )
        members = (
            join_lookup(self.heads, tile_counts, ["head"])
            .join(self.distinct, "node")
            .groupBy("head", _tile_id())
        )
        tiles = members.agg(F.collect_list(F.struct(*self.distinct.columns)))
        tile_pairs = self.touching.join(tiles.toDF("head", "row", "ones"), "head")
        tile_pairs = tile_pairs.join(
            tiles.toDF("other_head", "column", "others"), "other_head"
        )
        tile_pairs = tile_pairs.repartition(
            task_count(tile_pairs), "head", "row", "other_head", "column"
        )
        neighbours = F.filter(
            "others", lambda candidate: self._is_link(F.col("one"), candidate)
        )
        return tile_pairs.withColumn("one", F.explode("ones")).select(
            "one", neighbours.alias("others")
        )

    def _is_link(self, left: Column, right: Column) -> Column:
        distance = hamming_distance(left["fingerprint"], right["fingerprint"])
        total_distance = distance + hamming_distance(
            left["confirmation"], right["confirmation"]
        )
        return (
            (distance <= self.radius)
            & (total_distance <= 2 * self.radius)
            & (total_distance > 0)
        )

    def _bucket(
        self, table_col: str = "table", fingerprint_col: str = "fingerprint"
    ) -> Column:
        """Hash an entry's table and key into a bucket id. Hash collisions only cost a few extra comparisons."""
        mask = F.lit(self.masks).cast("array<bigint>")[F.col(table_col)]
        return F.xxhash64(table_col, F.col(fingerprint_col).bitwiseAND(mask))

    def _entries(self, nodes: DataFrame, table_ids: Sequence[int]) -> DataFrame:
        entries = nodes.select(
            "fingerprint",
            "confirmation",
            F.explode(F.lit(list(table_ids))).alias("table"),
        )
        return entries.withColumn("bucket", self._bucket())

    def _kept_entries(self) -> DataFrame:
        table_ids = range(len(self.masks))
        fraction = min(1.0, SAMPLES_PER_TILE / self.tile_size)
        sampled = self._entries(
            self.distinct.sample(fraction, seed=0), table_ids
        ).groupBy("bucket")
        tile_counts = sampled.agg(
            F.ceil(F.count("*") / fraction / self.tile_size).alias("tiles")
        )
        skewed_buckets = stage(tile_counts.filter(F.col("tiles") > 1))

        entry_dfs = []
        if has_skew := not skewed_buckets.isEmpty():
            tiled = _with_node_id(
                join_lookup(
                    self._entries(self.distinct, table_ids), skewed_buckets, ["bucket"]
                )
            ).select("*", _tile_id())
            entry_dfs.append(
                self._with_choice(tiled, "bucket", "tile").select(
                    *self.ENTRY, "choice", "tiles"
                )
            )
        for table_batch in batched(
            table_ids, max(TABLES_PER_PASS, MIN_PASS_ENTRIES // max(self.n_nodes, 1))
        ):
            entries = self._entries(self.distinct, table_batch)
            matched = self._linked(
                join_lookup(entries, skewed_buckets, ["bucket"], "anti")
                if has_skew
                else entries
            )
            # The join output is already partitioned and sorted by bucket, so this window needs no shuffle or sort.
            assigned = self._with_choice(_with_node_id(matched), self._bucket()).select(
                *self.ENTRY, "choice"
            )
            entry_dfs.append(stage(assigned).withColumn("tiles", F.lit(1).cast("long")))
        return _with_node_id(reduce(DataFrame.unionByName, entry_dfs))

    def _linked(self, entries: DataFrame) -> DataFrame:
        """Keep the entries that have a match in their bucket.

        Both sides of the self-join have the same plan, so Spark reuses one shuffle. The bucket id is recomputed rather
        than shuffled.
        """
        entries = entries.select(*self.ENTRY)
        sides = ("one", "other")
        left, right = (
            F.struct(f"{side}.fingerprint", f"{side}.confirmation") for side in sides
        )
        left_bucket, right_bucket = (
            self._bucket(f"{side}.table", f"{side}.fingerprint") for side in sides
        )
        # Force a sort-merge join: Spark estimates the size from before the explode and might broadcast the entries.
        right_df = entries.alias("other").hint("merge")
        return entries.alias("one").join(
            right_df, [left_bucket == right_bucket, self._is_link(left, right)], "semi"
        )

    def _with_choice(
        self, entries: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        """Add ``choice``: the maximum node in the window partition if it matches the entry, else the entry's node."""
        with_max = entries.withColumn(
            "top",
            F.max(F.struct(*NODE_COLUMNS)).over(Window.partitionBy(*partition_cols)),
        )
        choice = F.when(
            self._is_link(F.struct(*NODE_COLUMNS), F.col("top")), F.col("top.node")
        ).otherwise(F.col("node"))
        return with_max.withColumn("choice", choice).drop("top")

    def _heads(self, entries: DataFrame) -> DataFrame:
        """Assign each node a ``head``: the largest of its tiles' maximum nodes that it matches, or else itself."""
        return entries.groupBy("node").agg(F.max("choice").alias("head"))

    def _touching(self, entries: DataFrame) -> DataFrame:
        groups = entries.join(self.heads, "node").groupBy(
            self._bucket().alias("bucket"), "tiles", _tile_id(), "head"
        )
        groups = groups.agg(
            F.collect_list(F.struct("fingerprint", "confirmation")).alias("members")
        )
        groups = groups.withColumn(
            "faced", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
        )
        # The join key is symmetric in the two tiles, so both sides share a shuffle and group pairs are compared once.
        join_keys = {
            "bucket": F.col("bucket"),
            "row": F.least("tile", "faced"),
            "column": F.greatest("tile", "faced"),
        }
        groups = groups.withColumns(join_keys).select(
            *join_keys, "tile", "head", "members"
        )
        pairs = groups.alias("one").join(
            groups.alias("other").hint("merge"), list(join_keys)
        )
        pairs = pairs.toDF(
            *join_keys, "tile", "head", "ones", "other_tile", "other_head", "others"
        )
        pairs = pairs.filter(
            (F.col("tile") != F.col("other_tile")) | (F.col("row") == F.col("column"))
        )

        has_match = F.exists(
            "ones",
            lambda left: F.exists("others", lambda right: self._is_link(left, right)),
        )
        edges = pairs.filter((F.col("head") < F.col("other_head")) & has_match)
        reverse_edge = F.struct(
            F.col("other_head").alias("head"), F.col("head").alias("other_head")
        )
        symmetric_edges = edges.select(
            F.inline(F.array(F.struct("head", "other_head"), reverse_edge))
        )
        return symmetric_edges.union(self.heads.select("head", "head")).distinct()


@staged_result
def near_fingerprints(
    fingerprints: DataFrame, radius: int = HAMMING_RADIUS, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return each pair of ``fingerprint`` values within ``radius`` bits once, as ``left < right`` and ``distance``.

    Fingerprints are deduplicated first, so large groups of exact duplicates add no comparisons. Nulls are ignored.
    """
    distinct = stage(
        _with_node_id(fingerprints.select("fingerprint").dropna().distinct())
    )
    matches = _LshTables(distinct, radius, tile_size).matches()
    pairs = matches.select("one.fingerprint", F.explode("others.fingerprint")).toDF(
        "left", "right"
    )
    return pairs.filter(pairs.left < pairs.right).withColumn(
        "distance", hamming_distance(pairs.left, pairs.right)
    )


@staged_result
def fingerprint_classes(
    fingerprints: DataFrame, radius: int = HAMMING_RADIUS, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Cluster ``simhash`` output, returning ``doc_id``, ``fingerprint``, ``class_id`` and ``n_links`` for each row.

    Documents match if their fingerprints are within ``radius`` bits and, if ``confirmation`` is present, the combined
    distance is at most twice that. Without it, a large radius also matches unrelated texts. ``class_id`` is the minimum
    id in the connected component, and ``n_links`` counts the other documents that match directly. Empty input gives
    empty output.

    Pairs in a large cluster of near-duplicates are compared but never materialised as rows. Each fingerprint is first
    assigned a matching node as its ``head``, so only the edges between different heads are needed.
    """
    fingerprints = stage(_with_node_id(fingerprints).select("doc_id", *NODE_COLUMNS))
    distinct = stage(
        fingerprints.groupBy(*NODE_COLUMNS).agg(
            F.min("doc_id").alias("least_id"), F.count("*").alias("copies")
        )
    )
    tables = _LshTables(distinct.select("copies", *NODE_COLUMNS), radius, tile_size)

    n_matches = F.aggregate(
        "others.copies", F.lit(0).cast("long"), lambda acc, copies: acc + copies
    )
    match_counts = (
        tables.matches()
        .groupBy(F.col("one.node").alias("node"))
        .agg(F.sum(n_matches).alias("near"))
    )
    components = stage(
        find_connected_components(tables.touching).select(
            F.col("node").alias("head"), "least_node"
        )
    )
    matched = stage(
        join_lookup(tables.heads, components, ["head"])
        .join(match_counts, "node")
        .join(distinct, "node")
    )
    class_ids = matched.groupBy("least_node").agg(F.min("least_id").alias("class_id"))
    matched = join_lookup(matched, class_ids, ["least_node"]).select(
        "node", "class_id", "near"
    )

    node_classes = distinct.join(matched, "node", "left").select(
        "node",
        F.coalesce("class_id", "least_id").alias("class_id"),
        (F.col("copies") - 1 + F.zeroifnull("near")).alias("n_links"),
    )
    return join_lookup(fingerprints, node_classes, ["node"], "left").select(
        "doc_id", "fingerprint", "class_id", "n_links"
    )
