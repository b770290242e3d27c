"""Small test corpora. All texts, addresses and numbers in them are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": "int64",
            "text": "string",
            "lang": "string",
            "source": "string",
            "n_chars": "int64",
        }
    ),
    "labels": pa.schema({"doc_id": "int64", "quality": "int32", "toxic": "int32"}),
    "embeddings": pa.schema(
        {"vec_id": "int64", "embedding": pa.list_(pa.float32()), "label": "int32"}
    ),
    "pages": pa.schema({"page_id": "int64", "url": "string", "html": "string"}),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "a",
    "12345 !!!",
    "It's THE end, isn't it?  We'll\n\nsee…  ",
    "ΟΔΥΣΣΕΥΣ İstanbul Straße \N{KELVIN SIGN}elvin e\N{COMBINING ACUTE ACCENT}",
    "日本語のテキスト 😀👍🏽 \N{NO-BREAK SPACE}\N{ZERO WIDTH SPACE}x\x1f\x00y\x85 z",
    "\N{ZERO WIDTH NO-BREAK SPACE}before<|endoftext|> after <|startoftext|><|ENDOFTEXT|>",
    "\U00011f04\U0001e4d0\U00010d4a5 \U0010ffff",
    "a" * 50_000,
    "word " * 30_000,
    " " * 20_000 + "x",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id size count score words hits word start length piece ids lane number row root node digest "
    "signature region spans found kept offset original target pos col _route _rank"
).split()


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a multi-partition DataFrame from (id, text) pairs.

    Includes extra columns that must not affect results.
    """
    df = spark.createDataFrame(
        create_arrow_table("documents", [make_document(*row) for row in rows])
    )
    return with_conflicting_columns(df).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_cols = (name for name in CONFLICTING_COLUMNS if name not in df.columns)
    return df.selectExpr("*", *(f"'clash' AS `{name}`" for name in extra_cols))


def make_document(
    doc_id: int | None, text: str | None, lang: str | None = "en"
) -> dict:
    return {"doc_id": doc_id, "text": text, "lang": lang, "n_chars": len(text or "")}


def create_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, SCHEMAS[name])


def write_corpus(output_dir: Path, **tables: list[dict]) -> str:
    """Write the corpus tables as Parquet; omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_texts_by_id(data_dir: str) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or "" for row in read_rows(data_dir, "documents")
    }


def index_by_first_column(df: DataFrame) -> dict:
    """Map each row's first column, which must be unique, to a tuple of its remaining values."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: tuple(row[1:]) for row in rows}


def random_words(
    rng: Random, count: int, alphabet: str = "bcdfghmnprstaeou"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]
