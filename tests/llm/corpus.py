"""Synthetic documents for testing the corpus operators."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

SYLLABLES = "ba ko ri mu sel tan vo li der en pa shi gro ut ne wa".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "two words",
    "  leading and   trailing  ",
    "Ünï İçø 日本語 😀 ▁ é \x00 \x1f \x85 end",
    "<s> </s> <unk> <|endoftext|> <0x41>",
    "a" * 20_000,
    "again and " * 20_000,
]

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
}


def generate_text(
    seed: int, n_words: int = 80, syllables: Sequence[str] = SYLLABLES
) -> str:
    """Generate sentences of random pseudo-words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, n_words, 9)
    ]
    return " ".join(sentences)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame of ``texts``, with ``doc_id`` numbered from 0."""
    return create_df(spark, "doc_id long, text string", enumerate(texts)).repartition(3)


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add unrelated columns that an operator must tolerate."""
    return df.withColumns(
        dict.fromkeys((*names, "id", "row", "key", "a.b"), lit("clutter"))
    )


def collect_by_doc_id(df: DataFrame, column: str) -> dict:
    return dict(df.select("doc_id", column).collect())


def write_folder(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write each table as a Parquet file in ``data_dir``. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, ())
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def fetch_sql_rows(statement: str, data_dir: str) -> list[tuple]:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection.execute(statement).fetchall()
