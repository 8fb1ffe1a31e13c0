"""Synthetic test corpora and brute-force reference implementations for the operators."""

import random
import re
from collections.abc import Hashable, Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escapecast.operators.relational import local_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "id row digest node rank key number group tie slot shard spans signals votes kept quality guess score lang_pred "
    "size position copies count weight length offset content original payload removed component_id _salt _word a.b"
).split()

# Synthetic edge cases: blank or punctuation-only text, unusual whitespace and non-BMP characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two  WORDS",
    "...",
    "😀 a\u00a0b \x0b É\x1c\x85 é",
    "a\x00b c d e",
    "\n\nx\n",
]


def make_random_text(seed: Hashable, num_words: int, per_line: int = 30) -> str:
    """Generate sentences of random words, distinct for each seed."""
    rng = random.Random(str(seed))
    words = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(4, 8)))
        for _ in range(num_words)
    ]
    sentences = [
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, num_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + per_line // 10])
        for i in range(0, len(sentences), per_line // 10)
    )


def replace_random_words(text: str, seed: Hashable, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = "".join(rng.choices("uvwxyz", k=9))
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` rows."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    if not padded_rows:
        return spark.createDataFrame([], DOCUMENTS_SCHEMA)
    return local_table(
        spark,
        DOCUMENTS_SCHEMA,
        [(*row, None if row[1] is None else len(row[1])) for row in padded_rows],
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_connected_components(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the smallest non-null id in each node's connected component. Nodes are indices into ``ids``."""
    components = [{node} for node in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return [
        min((ids[node] for node in component if ids[node] is not None), default=None)
        for component in components
    ]


def run_corpus_sql(data_dir: str, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages", "labels"):
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(sql).fetchall()
