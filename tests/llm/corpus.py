"""Builders for small test corpora. All texts, pages, addresses and vectors are synthetic."""

import random
import string
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("text", pa.string()), ("source", pa.string())]
)
PAGE_SCHEMA = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("html", pa.string())]
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row_key key block ids document score host path region shard vector term weight size taken keys".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "  two  spaces,   three  ",
    "ends in a space ",
    "a ▁marker▁▁ and ▁",
    "naïve café ＡＢＣ ﬁn İstanbul ΟΔΟΣ e\u0301 \u0301x 日本語のテキスト 😀",
    "no\u00a0break\u2003space\u0085and\x1cseparators \x00 nul",
    "line\r\nbreaks\n\n\tand it's <s> </s> <|endoftext|> tokens' 12345 'll",
    " " * 50 + "x" * 5_000,
]


def make_dataframe(
    spark: SparkSession, rows: list[tuple], schema: pa.Schema, partitions: int = 3
) -> DataFrame:
    """Build a DataFrame, padding short rows with nulls and adding columns that collide with internal column names."""
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = {
        name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in schema.names
    }
    return spark.createDataFrame(table).coalesce(partitions).withColumns(extra_columns)


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    return make_dataframe(spark, rows, DOCUMENT_SCHEMA, partitions)


def vocabulary(rng: random.Random, size: int = 3_000) -> list[str]:
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        for _ in range(size)
    ]


def replace_random_words(
    rng: random.Random, words: list[str], num_replacements: int
) -> list[str]:
    """Return a copy of ``words`` with new words at ``num_replacements`` random positions."""
    indices = set(rng.sample(range(len(words)), num_replacements))
    return [
        f"new{rng.getrandbits(30)}" if i in indices else word
        for i, word in enumerate(words)
    ]


def make_edge_case_documents() -> list[tuple]:
    """Build shuffled rows of edge-case, ordinary and very long texts, with a duplicate row, duplicate id and null ids."""
    rng = random.Random(1)
    words = vocabulary(rng)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(rng.choices(words, k=size)) for size in [*range(1, 200, 7), 60_000]),
    ]
    rows = [(7 * i - 20, text) for i, text in enumerate(texts)]
    rows += [
        rows[20],
        (rows[21][0], "another text under a used id"),
        (None, "no id"),
        (None, None),
        (2**62, texts[22]),
    ]
    rng.shuffle(rows)
    return rows


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a multiset, converting arrays to tuples."""
    rows = df.select(*columns or df.columns).toArrow().to_pylist()
    return Counter(
        tuple(
            tuple(value) if isinstance(value, list) else value for value in row.values()
        )
        for row in rows
    )


def brute_force_components(ids: list, has_edge) -> list:
    """Return the minimum id in each element's connected component, checking all index pairs with ``has_edge(i, j)``."""
    labels = list(range(len(ids)))
    for i in range(len(ids)):
        for j in range(i):
            if labels[i] != labels[j] and has_edge(i, j):
                labels = [
                    labels[j] if label == labels[i] else label for label in labels
                ]
    members = {
        root: [
            id_ for id_, label in zip(ids, labels) if label == root and id_ is not None
        ]
        for root in set(labels)
    }
    return [min(members[label], default=None) for label in labels]
