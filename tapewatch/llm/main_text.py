"""Extract the main text of web pages using template consensus across each host's pages.

Scoring a single page is unreliable: a long thread or teaser may outscore a short article. Pages on a host share
templates, so each page scores its containers and votes for the path of the best one, Spark aggregates the votes per
host, and a second pass extracts the text at the winning paths. The same aggregation detects boilerplate paths, whose
text never changes, and these are dropped.
"""

from collections import Counter
from collections.abc import Collection, Iterator, Sequence

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewatch.llm.arrays import rebatch_by_text_size
from tapewatch.llm.columns import url_host, sanitise_text
from tapewatch.llm.page_outline import Element, Outline, parse_outline
from tapewatch.llm.staging import stage
from tapewatch.scaling.lookup import join_lookup

BLOCK_BYTES = 4 * 2**20

# A container's score is the character count of its own blocks plus this fraction of its child containers' scores.
INHERITED_FRACTION = 0.5
ARTICLE_TAG_BONUS, ARTICLE_NAME_BONUS = 4.0, 1.5

MIN_PAGES = 3
MIN_SUPPORT = 0.5

# Maximum number of a host's paths joined to every one of its pages. Above this, a page gets only the paths it contains.
PATHS_PER_ROW = 64


def extract_main_text(
    pages: DataFrame,
    templates: DataFrame | None = None,
    paths_per_row: int = PATHS_PER_ROW,
) -> DataFrame:
    """Return ``page_id``, ``url``, ``text``, ``path`` and ``by_consensus`` for each row of ``pages``.

    ``text`` is the article without menus, headers, footers, sidebars, notices, adverts, forms, scripts and comments:
    its blocks in page order, with HTML entities decoded and whitespace collapsed. ``path`` is its source container.
    ``templates`` is the output of ``build_host_templates``, computed from ``pages`` by default. A host may have any
    number of templates: ``paths_per_row`` affects only the join strategy, not the result.

    Null or empty ``html``, or a page with only boilerplate, gives empty text. Pages are parsed in full, however long
    or malformed. A page whose URL has no host falls back to its own scores, with ties going to the earlier container.
    Null and duplicate ids pass through, other columns are ignored, and empty input gives empty output.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_text_size(batches, BLOCK_BYTES, "html"):
            rows = zip(
                *(
                    block[name].to_pylist()
                    for name in ("html", "winning_paths", "fixed_paths")
                )
            )
            results = [
                _extract_page_text(parse_outline(html), winning or (), set(fixed or ()))
                for html, winning, fixed in rows
            ]
            columns = [block["page_id"], block["url"], *map(pa.array, zip(*results))]
            yield pa.record_batch(
                columns, ["page_id", "url", "text", "path", "by_consensus"]
            )

    templates = stage(build_host_templates(pages)) if templates is None else templates
    pages_with_paths = _with_consensus_paths(
        _with_host(pages), templates, paths_per_row
    )
    return pages_with_paths.mapInArrow(
        extract_batches,
        "page_id bigint, url string, text string, path string, by_consensus boolean",
    )


def build_host_templates(pages: DataFrame) -> DataFrame:
    """Return a row per ``host`` and hashed ``path`` that wins or ``is_fixed``, with ``pages`` and ``votes`` counts.

    A path wins if it occurs on at least three pages and more than half of them vote for it. It is fixed (boilerplate),
    and can't win, if its text is identical on all of them although the pages differ.
    """

    def emit_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_text_size(batches, BLOCK_BYTES, "html"):
            rows = zip(block["host"].to_pylist(), block["html"].to_pylist())
            if votes := [
                (host, *vote)
                for host, html in rows
                for vote in _compute_path_votes(parse_outline(html))
            ]:
                yield pa.record_batch(
                    list(map(pa.array, zip(*votes))),
                    ["host", "path", "chosen", "text", "page"],
                )

    schema = "host string, path bigint, chosen boolean, text bigint, page bigint"
    votes = (
        _with_host(pages)
        .filter(F.col("host") != "")
        .select("host", "html")
        .mapInArrow(emit_votes, schema)
    )
    is_fixed = (
        (F.min("text") == F.max("text"))
        & (F.max("text") != 0)
        & (F.min("page") != F.max("page"))
    )
    path_stats = votes.groupBy("host", "path").agg(
        F.count("*").alias("pages"),
        F.count_if("chosen").alias("votes"),
        is_fixed.alias("is_fixed"),
    )
    has_majority = F.col("votes") > MIN_SUPPORT * F.col("pages")
    return path_stats.filter(
        (F.col("pages") >= MIN_PAGES) & (has_majority | F.col("is_fixed"))
    )


def _with_consensus_paths(
    pages: DataFrame, templates: DataFrame, paths_per_row: int
) -> DataFrame:
    """Add ``winning_paths`` and ``fixed_paths``, bounded in length by ``paths_per_row`` or the page's path count."""
    large_hosts = stage(
        templates.groupBy("host")
        .count()
        .filter(F.col("count") > paths_per_row)
        .select("host")
    )
    by_host = stage(
        _collect_template_paths(
            join_lookup(templates, large_hosts, ["host"], "left_anti"), "host"
        )
    )
    if large_hosts.isEmpty():
        return join_lookup(pages, by_host, ["host"], "left")

    small_host_pages = join_lookup(
        join_lookup(pages, large_hosts, ["host"], "left_anti"),
        by_host,
        ["host"],
        "left",
        keys_like=pages,
    )
    large_host_pages = join_lookup(
        pages, large_hosts, ["host"], "left_semi"
    ).withColumn("page", F.xxhash64("host", "html"))
    page_paths = large_host_pages.select("page", "host", "html").mapInArrow(
        _extract_container_paths, "page bigint, host string, paths array<long>"
    )
    page_paths = stage(
        page_paths.select("page", "host", F.explode("paths").alias("path")).distinct()
    )
    by_page = stage(
        _collect_template_paths(
            join_lookup(page_paths, templates, ["host", "path"]), "page"
        )
    )
    return small_host_pages.unionByName(
        join_lookup(large_host_pages, by_page, ["page"], "left").drop("page")
    )


def _collect_template_paths(templates: DataFrame, key: str) -> DataFrame:
    """Collect ``winning_paths`` (sorted by votes, descending) and ``fixed_paths`` per ``key``."""
    sort_key = F.struct(-F.col("votes"), -F.col("pages"), "path")
    winners = F.sort_array(F.collect_list(F.when(~F.col("is_fixed"), sort_key)))
    fixed = F.collect_list(F.when(F.col("is_fixed"), F.col("path")))
    return templates.groupBy(key).agg(
        winners["path"].alias("winning_paths"), fixed.alias("fixed_paths")
    )


def _extract_container_paths(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in rebatch_by_text_size(batches, BLOCK_BYTES, "html"):
        paths = [
            [container.path for container in parse_outline(html).containers]
            for html in block["html"].to_pylist()
        ]
        yield block.select(["page", "host"]).append_column(
            "paths", pa.array(paths, pa.list_(pa.int64()))
        )


def _with_host(pages: DataFrame) -> DataFrame:
    host = url_host(sanitise_text("url")).alias("host")
    return pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        host,
        sanitise_text("html"),
    )


def _select_best_container(page: Outline, fixed_paths: Collection[int] = ()) -> Element:
    scores = dict.fromkeys(page.containers, 0.0)
    for container, text in page.blocks:
        scores[container] += 0 if container.path in fixed_paths else len(text)
    for container in reversed(page.containers[1:]):
        scores[container.parent.container] += INHERITED_FRACTION * scores[container]

    def score_container(container: Element) -> float:
        bonus = (
            ARTICLE_TAG_BONUS
            if container.in_article
            else ARTICLE_NAME_BONUS if container.named_article else 1
        )
        return (
            bonus
            * scores[container]
            * (1 - container.link_characters / (container.characters + 1))
        )

    # Check ancestors too: the top container may be one paragraph or section, or the body without its headline.
    lineage = max(page.containers, key=score_container).lineage()
    is_single_block = sum(container is lineage[0] for container, _ in page.blocks) == 1
    if is_single_block and lineage[0].step.startswith("div[") and len(lineage) > 2:
        lineage = lineage[1:]
    articles = [container for container in lineage if container.tag == "article"]
    with_headline = [
        container for container in lineage[:-1][:2] if container.has_headline
    ]
    return (articles or with_headline or lineage)[0]


def _extract_text_at_path(
    page: Outline, path: int, fixed_paths: Collection[int] = ()
) -> str:
    subtree = set()
    for container in page.containers:
        if container.path == path or (
            container.parent and container.parent.container in subtree
        ):
            subtree.add(container)
    return " ".join(
        text
        for container, text in page.blocks
        if container in subtree and container.path not in fixed_paths
    )


def _compute_path_votes(page: Outline) -> list[tuple[int, bool, int, int]]:
    """Return (path, whether it is the best, text digest or 0 if empty, page digest) for each path in a page."""
    if not page.blocks:
        return []
    digests = dict.fromkeys(page.containers, 0)
    path_digests = Counter()
    for container, text in page.blocks:
        digests[container] += xxhash.xxh32_intdigest(text.encode())
    for container in reversed(page.containers):
        path_digests[container.path] += digests[container]
        if container.parent:
            digests[container.parent.container] += digests[container]
    best_path = _select_best_container(page).path
    page_digest = digests[page.containers[0]]
    return [
        (path, path == best_path, digest, page_digest)
        for path, digest in path_digests.items()
    ]


def _extract_page_text(
    page: Outline, winning_paths: Sequence[int], fixed_paths: Collection[int]
) -> tuple[str, str, bool]:
    by_path = {container.path: container for container in page.containers}
    consensus_container = next(
        (by_path[path] for path in winning_paths if path in by_path), None
    )
    selected = consensus_container or _select_best_container(page, fixed_paths)
    path = "/".join(container.step for container in reversed(selected.lineage()))
    return (
        _extract_text_at_path(page, selected.path, fixed_paths),
        path,
        consensus_container is not None,
    )
