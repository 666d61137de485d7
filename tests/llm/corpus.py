"""Small test corpora. All text is synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from chartfold.llm.tasks import make_batch_builder

# Null, blank and very short texts, unusual characters, and very long texts (one word, many words).
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "word",
    "WORD",
    "two  words\n",
    "nul \x00 and controls \x1c\x1f\x85\xa0 inside",
    "Éclair İstanbul STRAßE 家属 🙂",
    "éclair İstanbul straßE 家属 🙂",
    "x" * 70_000,
    " ".join(f"w{number}" for number in range(30_000)),
]
# Column names that operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "id",
    "bytes",
    "digest",
    "copy",
    "draw",
    "cut",
    "fingerprint",
    "a.b",
)


def generate_text(
    seed: object,
    num_words: int,
    syllables: str = "ka lo mi ren sut a the of in or est un",
) -> str:
    rng = random.Random(repr(seed))
    syllable_list = syllables.split()
    words = (
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(
        word + rng.choice([""] * 10 + [",", ".", ".\nSo"]) for word in words
    )


def apply_random_edits(text: str, seed: object, num_edits: int) -> str:
    rng = random.Random(repr(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_edge_case_documents() -> list[tuple]:
    """Return ``(doc_id, text)`` rows with edge-case texts, duplicate rows and ids, and null ids."""
    rows = list(enumerate(EDGE_CASE_TEXTS))
    rows += [(50, generate_text("twice", 150))] * 2 + [
        (51, generate_text("one", 90)),
        (51, generate_text("other", 90)),
    ]
    return rows + [
        (None, generate_text("twice", 150)),
        (None, generate_text("no id", 90)),
        (None, None),
    ]


def create_df(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id BIGINT, text STRING"
) -> DataFrame:
    """Create a DataFrame with three partitions from ``rows``."""
    table = pa.Table.from_batches([make_batch_builder(schema)(rows)])
    return spark.createDataFrame(table, schema).repartition(3)


def with_conflicting_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in (*CONFLICTING_COLUMNS, *extra_cols))
    )


def preserves_conflicting_columns(df: DataFrame) -> bool:
    values = (
        df.selectExpr(*(f"`{name}`" for name in CONFLICTING_COLUMNS))
        .distinct()
        .collect()
    )
    return values == [("mine",) * len(CONFLICTING_COLUMNS)]


def read_table_rows(source_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(
        Path(source_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return list(zip(*table.to_pydict().values()))


def run_sql(source_dir: str, sql: str) -> list[tuple]:
    connection = duckdb.connect()
    for table_name in ("documents", "embeddings"):
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{source_dir}/{table_name}.parquet'"
        )
    return connection.execute(sql).fetchall()
