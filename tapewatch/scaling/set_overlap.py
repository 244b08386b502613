"""Exact set similarity join using prefix and positional filtering (Xiao et al., WWW 2008).

Tokens are sorted by global frequency, rarest first. The larger the required intersection, the earlier the first shared
token must appear in both sets, so generating signatures from each set's prefix misses no qualifying pair. However,
dates have low cardinality, and even a rare date occurs for many stocks. Small sets therefore use two-token signatures:
candidates for the first and last of the ``min_shared`` tokens that any match must have. Large sets would generate too
many token pairs, so they use single-token signatures.

Each signature row carries a compact bitmap of its set instead of the tokens. Comparing bitmaps gives an upper bound on
the intersection size (Sandes et al., Information Systems 2020), which prunes nearly all false positives. The remaining
candidates are deduplicated and verified.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.scaling.lookup import join_lookup
from tapewatch.scaling.signatures import self_join_on_signature
from tapewatch.sinks.scratch import materialize

# Prevents floating-point error from rounding a product such as 0.1 * 30 up to the next integer.
ROUNDING_TOLERANCE = 1e-9

# Two sets are joined on token pairs if neither exceeds this size, and on single tokens otherwise.
SMALL_SET_THRESHOLD = 48

# Bitmap widths, in 64-bit words, for small-set and large-set comparisons.
SMALL_WORDS, LARGE_WORDS = 2, 16


def build_token_sets(memberships: DataFrame, min_size: int) -> DataFrame:
    """Group distinct (item, integer token) rows into one ``tokens`` array per ``item``, sorted rarest first.

    An item's tokens must fit in one row, as calendar days do. Items with fewer than ``min_size`` tokens are dropped.
    """
    sets = (
        memberships.toDF("item", "token")
        .groupBy("item")
        .agg(F.collect_list("token").alias("tokens"))
    )
    members = materialize(sets.filter(F.size("tokens") >= min_size)).select(
        "item", F.explode("tokens").alias("token")
    )
    with_frequency = join_lookup(members, members.groupBy("token").count(), ["token"])
    sorted_tokens = F.sort_array(F.collect_list(F.struct("count", "token")))["token"]
    return materialize(
        with_frequency.groupBy("item").agg(sorted_tokens.alias("tokens"))
    )


def find_overlapping_sets(
    sets: DataFrame, min_shared: int, min_overlap: float
) -> DataFrame:
    """Find all pairs with at least ``min_shared`` common tokens and a Jaccard similarity of at least ``min_overlap``.

    ``sets`` must be in the format returned by ``build_token_sets``.
    """
    if min_shared < 2 or not 0 < min_overlap <= 1:
        raise ValueError(
            "sets must share at least two tokens, and a part of their union between 0 and 1"
        )

    def min_intersection(size_a: Column, size_b: Column) -> Column:
        return F.greatest(
            F.lit(min_shared),
            (size_a + size_b) * (min_overlap / (1 + min_overlap)) - ROUNDING_TOLERANCE,
        )

    def is_candidate(a: Column, b: Column) -> Column:
        is_ordered = F.struct(a["size"], a["item"]) < F.struct(b["size"], b["item"])
        required = min_intersection(a["size"], b["size"])
        can_match = is_ordered & (
            F.least(a["most_shared"], b["most_shared"]) >= required
        )
        return F.when(
            can_match,
            a["size"] + b["size"] - _hamming_distance(a["bitmap"], b["bitmap"])
            >= 2 * required,
        )

    # The smaller set in a pair needs at least the intersection required between two sets of its own size.
    can_be_smaller = F.col("most_shared") >= min_intersection(
        F.col("size"), F.col("size")
    )
    matches = self_join_on_signature(
        _explode_signatures(sets, min_shared, min_overlap), is_candidate, can_be_smaller
    )
    pair_cols = F.least("a.item", "b.item").alias("item_a"), F.greatest(
        "a.item", "b.item"
    ).alias("item_b")
    pairs = _compute_overlap(
        materialize(matches.select(*pair_cols).distinct()),
        sets.select("item", "tokens"),
    )
    return pairs.filter(
        (F.col("shared") >= min_shared) & (F.col("overlap") >= min_overlap)
    )


def _compute_overlap(candidates: DataFrame, sets: DataFrame) -> DataFrame:
    pairs = join_lookup(candidates, sets.toDF("item_a", "tokens_a"), ["item_a"])
    pairs = join_lookup(
        pairs, sets.toDF("item_b", "tokens_b"), ["item_b"], keys_like=candidates
    )
    shared_count = F.size(F.array_intersect("tokens_a", "tokens_b")).cast("long")
    jaccard = shared_count / (F.size("tokens_a") + F.size("tokens_b") - shared_count)
    return pairs.select(
        "item_a", "item_b", shared_count.alias("shared"), jaccard.alias("overlap")
    )


def _bitmap(tokens: Column, num_words: Column) -> Column:
    """Build a bitmap in which each token toggles one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of their sets' symmetric difference.
    """
    zero = F.lit(0).cast("long")
    one = F.lit(1).cast("long")

    def build_word(word_index: Column) -> Column:
        def toggle_bit(acc: Column, token: Column) -> Column:
            bit_index = F.pmod(token, 64 * num_words).cast("int") - 64 * word_index
            mask = F.when(
                bit_index.between(0, 63), F.call_function("shiftleft", one, bit_index)
            ).otherwise(zero)
            return acc.bitwiseXOR(mask)

        return F.aggregate(tokens, zero, toggle_bit)

    return F.transform(F.sequence(F.lit(0), num_words - 1), build_word)


def _hamming_distance(a: Column, b: Column) -> Column:
    counts = [
        F.bit_count(F.get(a, word).bitwiseXOR(F.get(b, word)))
        for word in range(LARGE_WORDS)
    ]
    return sum(counts[:SMALL_WORDS]) + F.zeroifnull(sum(counts[SMALL_WORDS:]))


def _explode_signatures(
    sets: DataFrame, min_shared: int, min_overlap: float
) -> DataFrame:
    """Explode each set into one row per prefix signature.

    A signature assumes that the first shared token is at index ``first``, with ``span`` more up to index ``last``.
    ``most_shared`` is the upper bound on the intersection size under that assumption.
    """
    size = F.col("size")
    span = F.col("span")
    last = F.col("last")
    can_match_large = size > SMALL_SET_THRESHOLD * min_overlap
    spans = F.array_compact(
        F.array(
            F.when(size <= SMALL_SET_THRESHOLD, min_shared - 1),
            F.when(can_match_large, 0),
        )
    )
    min_intersection = F.greatest(
        F.lit(min_shared), F.ceil(size * min_overlap - ROUNDING_TOLERANCE)
    ).cast("int")
    exploded = (
        sets.withColumn("size", F.size("tokens"))
        .withColumn("span", F.explode(spans))
        .withColumn(
            "bitmap",
            _bitmap(
                F.col("tokens"), F.when(span == 0, LARGE_WORDS).otherwise(SMALL_WORDS)
            ),
        )
        .withColumn("last", F.explode(F.sequence(span, size - min_intersection + span)))
        .withColumn(
            "first",
            F.explode(F.sequence(F.when(span == 0, last).otherwise(0), last - span)),
        )
    )
    signature = F.xxhash64(
        F.get("tokens", F.col("first")), F.get("tokens", last)
    ).alias("signature")
    return exploded.select(
        signature, "item", "size", "bitmap", (size - last + span).alias("most_shared")
    )
