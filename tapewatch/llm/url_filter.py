"""Allow and block URLs by host and path, using Bloom filter cascades instead of a join against the rules.

Each URL is expanded into a few candidate rule keys. One cascade gives an exact rule membership test over all candidate
keys in the corpus; a second identifies which of the matching keys belong to block rules.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.llm.bloom_cascade import MAX_BYTES, build_cascade
from tapewatch.llm.columns import UPPER_CASE, url_host, url_path, sanitise_text

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict string, host string, path string"


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build the rules DataFrame for ``apply_url_rules`` from (verdict, host, path) tuples."""
    return spark.createDataFrame(list(rules), RULE_SCHEMA).coalesce(1)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, max_bytes: int = MAX_BYTES
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` per row of ``pages`` (``page_id``, ``url``).

    A rule (``verdict``, ``host``, ``path``) matches its host and all subdomains if its path is a prefix of the URL's.
    The longest match wins, with ties broken by the longer host. ``rule`` is the winning rule's host and path; if no
    rule matches, it is null and the verdict is ``default``.

    A null URL, or one without ``://``, has an empty host and path. Null and duplicate ids pass through, other columns
    are ignored, and empty input gives empty output. A rule without a path matches every path. If two rules differ only
    in verdict, the block rule wins. A rule is ignored if it has no host, an unknown verdict, or a path that doesn't
    begin with a slash.

    ``pages`` must be deterministic, because it is read both to build the cascades and to apply the rules.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"default must be {ALLOW!r} or {BLOCK!r}")
    rule_host = F.translate("host", UPPER_CASE, UPPER_CASE.lower()).alias("host")
    is_valid = (
        F.col("verdict").isin(ALLOW, BLOCK)
        & F.col("host").rlike(r"\A[^/]+\z")
        & F.col("path").rlike(r"\A(/|\z)")
    )
    rules = rules.select("verdict", rule_host, sanitise_text("path")).filter(is_valid)
    rules = rules.withColumn("key", F.concat("host", "path"))
    rule_sizes = rules.agg(
        F.collect_set(F.size(F.split("host", r"\."))), F.collect_set(F.length("path"))
    ).first()

    url = sanitise_text("url")
    parsed_urls = pages.select(
        "page_id", url_host(url).alias("host"), url_path(url).alias("path")
    )
    keyed = parsed_urls.withColumn("keys", _candidate_keys(*rule_sizes))
    rule_filter = build_cascade(
        rules, keyed.select(F.explode("keys").alias("key")), max_bytes
    )
    block_filter = build_cascade(
        rules.filter(F.col("verdict") == BLOCK), rules, max_bytes
    )

    probed = keyed.withColumns(
        {
            "listed": rule_filter.holds(F.col("keys")),
            "blocks": block_filter.holds(F.col("keys")),
        }
    )

    def rank_match(key: Column, index: Column) -> Column:
        fields = [
            F.length(key).alias("length"),
            index.alias("place"),
            key.alias("rule"),
        ]
        return F.when(
            F.col("listed")[index],
            F.struct(*fields, F.col("blocks")[index].alias("blocks")),
        )

    best_match = F.col("best")
    verdict = (
        F.when(best_match.isNull(), default)
        .when(best_match["blocks"], BLOCK)
        .otherwise(ALLOW)
    )
    ranked = probed.withColumn("best", F.array_max(F.transform("keys", rank_match)))
    return ranked.select(
        "page_id",
        "host",
        "path",
        best_match["rule"].alias("rule"),
        verdict.alias("verdict"),
    )


def _candidate_keys(label_counts: Sequence[int], path_lengths: Sequence[int]) -> Column:
    """Combine each ``host`` suffix with each ``path`` prefix, for the sizes used by the rules; shorter hosts first."""
    host, path = F.col("host"), F.col("path")
    counts, lengths = (
        F.lit(sorted(sizes)).cast("array<int>")
        for sizes in (label_counts, path_lengths)
    )
    domains = F.transform(
        counts,
        lambda count: F.call_function("substring_index", host, F.lit("."), -count),
    )
    prefixes = F.transform(
        F.filter(lengths, lambda size: size <= F.length(path)),
        lambda size: F.left(path, size),
    )

    def build_domain_keys(domain: Column) -> Column:
        return F.transform(prefixes, lambda prefix: F.concat(domain, prefix))

    return F.flatten(F.transform(F.array_distinct(domains), build_domain_keys))
