"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING"
VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>"

SYLLABLES = {
    "ka": ("ka", "to", "mi", "ru", "sen", "no", "ki"),
    "ul": ("ulf", "ör", "berg", "sch", "wä", "lich", "ung"),
    "ya": ("я", "до", "ми", "ст", "ров", "на", "же"),
}

# Output and intermediate column names used by the operators, plus one name that needs quoting.
CONFLICTING_COLUMNS = """
    block bundle cell component_id copies count dimension draw fields fingerprint first_id grade ids kept label
    lang_pred length n_links n_tokens node offset part piece pieces posteriors predicted rank rate row rows_before run
    score section sequence_id shard size slice slot start toxic work listed_id root memberships a.b
""".split()

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("inf"), 1.0],
]


def prose(rng: random.Random, n_words: int, language: str = "ka") -> str:
    return (
        " ".join(
            "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
            for _ in range(n_words)
        )
        + "."
    )


def make_edge_case_records() -> list[tuple]:
    """Return records with nulls in each column, empty, blank and very long texts, a very long word, ties and duplicates."""
    rng = random.Random(3)
    duplicate_text = prose(rng, 30)
    long_text = prose(rng, 200_000, "ul")
    texts = [
        None,
        "",
        " \t\n",
        "123 !?",
        "x",
        duplicate_text,
        duplicate_text,
        long_text,
        "k" * 70_000,
        "\x00😀 <|endoftext|>",
    ]
    records = [
        (doc_id, text, "ka" if doc_id % 3 else None)
        for doc_id, text in enumerate(texts)
    ]
    return [
        *records,
        records[5],
        (None, prose(rng, 9), "ka"),
        (-(2**63), prose(rng, 9), "ka"),
    ]


def documents(spark: SparkSession, records: Iterable[Sequence]) -> DataFrame:
    """Build a skewed documents DataFrame: half the rows share one source and some have a null source."""
    source = F.expr(
        "CASE WHEN doc_id % 2 = 1 THEN 'hot' WHEN doc_id % 50 != 4 THEN 'small' || doc_id % 18 END"
    )
    return table(spark, DOCUMENTS_SCHEMA, records).withColumn("source", source)


def make_numbered_documents(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return documents(spark, [(doc_id, text, None) for doc_id, text in enumerate(texts)])


def vectors(spark: SparkSession, embeddings: Iterable[Sequence | None]) -> DataFrame:
    return table(
        spark,
        VECTORS_SCHEMA,
        [
            (vec_id, vector if vector is None else list(vector))
            for vec_id, vector in enumerate(embeddings)
        ],
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def read_sample_rows(folders: dict[str, str], table_name: str) -> list[dict]:
    return pq.read_table(f"{folders['sample']}/{table_name}.parquet").to_pylist()
