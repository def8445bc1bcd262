"""Small synthetic corpora and shared test helpers."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    *(
        "row",
        "score",
        "kept",
        "ids",
        "fingerprint",
        "doc_key",
        "size",
        "rate",
        "rated",
        "draw",
        "copies",
        "words",
    ),
    *(
        "n_words",
        "count",
        "group",
        "spans",
        "length",
        "domain",
        "label",
        "owner",
        "_slot",
        "_bits",
        "_found",
        "a.b",
    ),
)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ter an so ru de pin ost"
) -> str:
    """Generate sentences and lines of synthetic words, with short words occurring most often."""
    rng = random.Random(seed)
    parts = []
    syllable_pool = syllables.split()
    for _ in range(num_words):
        word = "".join(rng.choices(syllable_pool, k=rng.choice([1, 1, 2, 2, 3, 4])))
        parts.append(word + rng.choices([" ", ", ", ". ", ".\n"], [80, 8, 8, 4])[0])
    return "".join(parts).rstrip()


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, special characters, and duplicate rows and IDs."""
    return [
        (1, generate_text(1, 120), "en", "web"),
        (1, generate_text(1, 120), "en", "web"),
        (1, generate_text(2, 90), "de", "web"),
        (2, None, "en", "web"),
        (3, "", None, "web"),
        (4, " \t\r\n\x0b\x0c ", "en", None),
        (None, generate_text(1, 120), None, None),
        (None, generate_text(3, 70), "en", "books"),
        (None, None, None, None),
        (5, generate_text(4, 40_000), "en", "books"),
        (6, "x" * 30_000, "en", "books"),
        (7, "la " * 3000, "fr", "books"),
        (
            8,
            "Ünï\u00a0cödé ÀB 漢字 😀 it's \x00 nul\u2028line\x1c <|endoftext|> ΟΔΟΣ e\u0301 12 3",
            "fr",
            "books",
        ),
        (-(2**63), "one", "en", "web"),
        (2**63 - 1, "One two three", "en", "web"),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from tuples of ``doc_id``, ``text`` and optionally ``lang`` and ``source``."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return spark.createDataFrame(table).repartition(partitions)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: lit("mine") for name in CLASHING_COLUMNS})


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset, optionally selecting only the given columns."""
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def collect_filtered_documents(df: DataFrame) -> Counter:
    """Assert that a filter preserved the clashing columns and return its document rows as a multiset."""
    assert df.columns == [*SCHEMA.names, *CLASHING_COLUMNS]
    rows = df.collect()
    assert all(set(row[len(SCHEMA) :]) == {"mine"} for row in rows)
    return Counter(row[: len(SCHEMA)] for row in rows)


def assert_no_python_udfs(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|InArrow", plan), plan
