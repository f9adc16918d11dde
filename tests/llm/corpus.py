"""Helpers for building small synthetic test corpora."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "!!! ???",
    "Ünï ÇÖDÉ K İ 😀 漢字 x\x00y",
    "x" * 70_000,
    "ha " * 30_000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "doc key node words at draw passages unwanted redaction fields holder size Doc_ length_before".split()


def random_text(seed: int, num_words: int, alphabet: str = "abdeghiklmnoprstu") -> str:
    """Generate a text of random words. Texts from different seeds have no phrases in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(4, 9))) for _ in range(num_words)
    )


def replace_random_words(text: str, num_replacements: int, seed: int) -> str:
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"new{rng.getrandbits(40):x}"
    return " ".join(words)


def spaced_words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace, lowercasing ASCII letters only."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def documents(spark: SparkSession, rows: list) -> DataFrame:
    """Create a documents DataFrame with three partitions.

    Each row is either a text, whose index becomes its ``doc_id``, or a tuple of the leading column values.
    """
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    records = [
        dict(zip(DOCUMENT_SCHEMA.names, row), n_chars=row[1] and len(row[1]) or None)
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENT_SCHEMA)
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def index_by_id(df: DataFrame) -> dict:
    """Collect the rows into a dict keyed by the first column."""
    return {row[0]: row for row in df.collect()}


def min_reachable_ids(ids: list[int], edges: list[tuple[int, int]]) -> dict[int, int]:
    """Map each ID to the minimum ID in its connected component."""
    min_ids = {node_id: node_id for node_id in ids}
    while any(min_ids[a] != min_ids[b] for a, b in edges):
        for a, b in edges:
            min_ids[a] = min_ids[b] = min(min_ids[a], min_ids[b])
    return min_ids
