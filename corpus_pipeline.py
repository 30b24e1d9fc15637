"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. The classifiers are
trained on that directory's ``documents`` and ``labels`` tables, so a stage applies the same criteria to any input.

Every stage processes texts of any length without truncation, treats duplicate rows identically and returns an empty
result for empty input. All stages but the last pass rows through unmodified, including any extra columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketspark.llm.language import fit_language_filters, filter_by_language
from marketspark.llm.mixing import mix_documents
from marketspark.llm.packing import tokenize_and_split, pack
from marketspark.llm.quality import fit_quality_network, filter_by_quality
from marketspark.llm.queries import CORPUS_TOKENIZER, read_table, build_target_groupings
from marketspark.llm.simhash import drop_near_duplicates
from marketspark.llm.tokens import token_count, resolve_tokenizer_path
from marketspark.session import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters or matches none of the corpus languages."""
    return filter_by_language(
        docs, fit_language_filters(read_table(spark, sf_dir, "documents"))
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. Null text is treated as empty."""
    classifier = fit_quality_network(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return filter_by_quality(docs, classifier)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove SimHash near-duplicates, keeping the smallest id in each group. Texts without words form one group."""
    return drop_near_duplicates(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample and upsample documents to the target source and language weights, preserving the total token count.

    A null source is predicted from the text. Null or empty text is attributed to languages according to their priors.
    """
    groupings = build_target_groupings(docs, read_table(spark, sf_dir, "documents"))
    return mix_documents(
        docs, groupings, token_count(docs, resolve_tokenizer_path(CORPUS_TOKENIZER))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a sequence of at most 4,096 tokens.

    Each upsampled copy is chunked separately. Null or empty text yields a single chunk containing only the end token.
    """
    packed_df = pack(tokenize_and_split(docs, resolve_tokenizer_path(CORPUS_TOKENIZER)))
    return packed_df.select(
        "doc_id", "piece", "start", "length", "sequence_id", "offset", "ids"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("source_mixing", mix_to_target_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
