"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu".split()
_FUNCTION_WORDS = "the of and to in".split()


def generate_prose(seed: int, num_words: int, per_line: int = 12) -> str:
    """Generate synthetic sentences with a realistic proportion of function words."""
    rng = random.Random(seed)
    words = [
        (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.25
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[n : n + per_line]).capitalize() + "."
        for n in range(0, num_words, per_line)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    " \t\r\n\x0b\x0c ",
    "one",
    "two words",
    "trailing space ",
    "  leading,  doubled   and  unbreakable   spaces　 too \n\n x",
    "It's  we'll 'tis 12 345.6 ?! a.b,c;d\n\n\nE",
    "a <|endoftext|> b<|endoftext|>.<s> </s> <unk>",
    "ÉCOLE École İstanbul ΟΔΟΣ ß ﬁ 中文 没有空格的句子 🙂 🙂🙂 é \x00 \x1f",
    "x" * 3000,
    "again " * 200,
    "twice the same",
    "twice the same",
]


def make_corpus(
    spark: SparkSession, texts: Iterable[str | None] | Mapping[int, str | None]
) -> DataFrame:
    """Create a ``doc_id, text`` DataFrame with three partitions. IDs start at 0 unless ``texts`` is a mapping."""
    return make_corpus_from_rows(
        spark, list(texts.items() if isinstance(texts, Mapping) else enumerate(texts))
    )


def make_corpus_from_rows(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    return spark.createDataFrame(pa.table({"doc_id": ids, "text": texts})).repartition(
        3
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's columns, plus one whose name needs quoting."""
    return df.withColumns({name: lit("theirs") for name in (*names, "odd.name")})


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def read_texts(folder: str) -> dict[int, str]:
    table = pq.read_table(f"{folder}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def read_labels(folder: str, label_col: str) -> dict[int, int]:
    table = pq.read_table(f"{folder}/labels.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table[label_col].to_pylist()))


def write_documents(folder, texts: list[str | None]) -> str:
    table = pa.table(
        {
            "doc_id": pa.array(range(len(texts)), pa.int64()),
            "text": pa.array(texts, pa.string()),
        }
    )
    pq.write_table(table, folder / "documents.parquet")
    return str(folder)


def query_documents(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.register("documents", pq.read_table(f"{folder}/documents.parquet"))
        return connection.sql(sql).to_arrow_table()
