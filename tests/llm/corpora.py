"""Small synthetic corpora for tests."""

import random
import re
import string
from collections.abc import Callable, Iterable
from importlib.resources import files
from itertools import combinations

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Ünï çödé 日本語 😀",
    "a\x00b\x0bc\r\nd\xa0e",
    "?!",
]
EDGE_CASE_TEXTS.append("x" * 70_000)

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_documents(
    spark: SparkSession, texts: Iterable[str | None], *extra_columns: str
) -> DataFrame:
    """Create documents with sequential IDs from 0 and ``extra_columns`` set to ``"own"``."""
    return make_documents_with_ids(spark, list(enumerate(texts))).withColumns(
        dict.fromkeys(extra_columns, lit("own"))
    )


def make_documents_with_ids(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id long, text string")


def collect_column_by_id(df: DataFrame, column: str) -> list:
    """Collect the values of ``column``, ordered by the DataFrame's first column."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[0])]


def generate_words(
    rng: random.Random, num_words: int, vocabulary: int = 5000
) -> list[str]:
    return [f"w{rng.randrange(vocabulary):x}" for _ in range(num_words)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    replacements = dict(
        zip(rng.sample(range(len(words)), num_edits), generate_words(rng, num_edits))
    )
    return [replacements.get(i, word) for i, word in enumerate(words)]


def tokenize(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_ASCII_LOWERCASE_TABLE))


def brute_force_components(
    num_nodes: int, has_edge: Callable[[int, int], bool]
) -> list[int]:
    """Label each node with the lowest node ID in its connected component by checking all pairs."""
    labels = list(range(num_nodes))
    for i, j in combinations(range(num_nodes), 2):
        if labels[i] != labels[j] and has_edge(i, j):
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    return labels


def run_reference_sql(name: str, **tables: pa.Table) -> pa.Table:
    """Run a reference query from ``afterbell/llm/sql`` against ``tables`` in DuckDB."""
    with duckdb.connect() as conn:
        for table_name, table in tables.items():
            conn.register(table_name, table)
        query = (files("afterbell.llm") / f"sql/{name}.sql").read_text()
        return conn.sql(query).to_arrow_table()
