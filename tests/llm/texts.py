"""Synthetic documents, edge-case rows and shared test helpers."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sha",
    "vé",
    "dor",
    "pi",
    "nu",
    "ßa",
    "el",
    "bo",
    "zi",
    "an",
    "gru",
)
SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
}


def generate_text(
    seed: object, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    rng = random.Random(str(seed))
    words = (
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ".\n"], [20, 1, 1])[0] for word in words
    ).rstrip()


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blanks, very long texts and words, duplicate rows and IDs, and special characters."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\v\f\r "),
        (None, None),
        (None, generate_text("no id", 80)),
        (None, generate_text("no id either", 80)),
        *[(4, generate_text("thrice", 90))] * 3,
        (5, generate_text("same id", 70)),
        (5, generate_text("other text", 70)),
        (-(2**62), generate_text("twins", 60)),
        (2**62, generate_text("twins", 60)),
        (6, generate_text("very long", 40_000)),
        (7, "z" * 3000),
        (8, "one"),
        (9, "12 345 !?"),
        (
            10,
            "\ufeffİstanbul ΣΑΣ\u00a0漢字😀 e\u0301\x00\x1c it's  they'RE we'll\u3000x\u2028\r\n\r\n end  ",
        ),
    ]


def make_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    return spark.createDataFrame(list(rows), schema).coalesce(3)


def row_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return the rows as a multiset for order-independent comparison."""
    return Counter(
        map(_to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def _to_hashable(value: object) -> object:
    if isinstance(value, (list, tuple)):
        return tuple(map(_to_hashable, value))
    return bytes(value) if isinstance(value, bytearray) else value


def write_corpus(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all three tables as Parquet. Rows may omit trailing columns, and omitted tables are written empty."""
    for name, column_types in SCHEMAS.items():
        rows = [dict(zip(column_types, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(column_types)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def read_rows(
    data_dir: str, table: str = "documents", columns: Sequence[str] = ("doc_id", "text")
) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).fetchall()
