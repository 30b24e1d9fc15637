"""Predefined queries that run each operator on a directory of ``<table>.parquet`` inputs.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic), ``embeddings``
(vec_id, embedding) and ``conversations`` (conv_id, turn, role, text). Documents marked ``held_out`` are excluded from
classifier training, so they can be used to evaluate accuracy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.llm.chat import format_conversations
from marketspark.llm.chat_audit import conversation_digests
from marketspark.llm.domains import domain_posteriors, fit_domain_classifier
from marketspark.llm.embedding_dedup import embedding_components
from marketspark.llm.language import fit_language_filters, identify_languages
from marketspark.llm.mixing import DomainGrouping, plan_mix
from marketspark.llm.neighbours import nearest_neighbours
from marketspark.llm.packing import tokenize_and_split, pack
from marketspark.llm.quality import fit_quality_network, score_quality
from marketspark.llm.sharding import assign_shards, build_uniform_tree, shard_for_key
from marketspark.llm.simhash import simhash_components
from marketspark.llm.tokens import token_count, resolve_tokenizer_path
from marketspark.llm.toxicity import fit_severity_model, score_toxicity

CORPUS_TOKENIZER = "word_bpe_49k.json"
CHAT_TOKENIZER = "byte_bpe_50k.tiktoken"
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}
# Weight each source by the square root of its size so that very large sources do not dominate.
SOURCE_EXPONENT = 0.5
# Storage overhead per row, excluding the text.
ROW_OVERHEAD_BYTES = 16


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` (cast to string) modulo ``n_folds`` equals ``fold``."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def embedding_neighbours(
    spark: SparkSession, sf_dir: str, query_every: int = 100, k: int = 10
) -> DataFrame:
    """Find the ``k`` nearest neighbours in the full table for each id divisible by ``query_every``."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % query_every == 0), k
    )


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count (cosine similarity >= 0.95), component and keep flag."""
    return embedding_components(read_table(spark, sf_dir, "embeddings"))


def formatted_chats(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Format each conversation as a training example with rendered text, token ids, offsets and a loss mask."""
    turns = read_table(spark, sf_dir, "conversations")
    return format_conversations(
        turns, resolve_tokenizer_path(CHAT_TOKENIZER, tokenizer_dir)
    )


def chat_digests(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format conversations for training, then compute digests of the turns and trainable text in the output."""
    return conversation_digests(
        format_conversations(
            turns, resolve_tokenizer_path(CHAT_TOKENIZER, tokenizer_dir)
        )
    )


def simhash_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its component, linking at Hamming distance <= 4."""
    components = simhash_components(read_table(spark, sf_dir, "documents"))
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, training on the ``lang`` labels of two thirds of the documents."""
    documents = read_table(spark, sf_dir, "documents")
    held_out = in_fold(1, 3)
    predictions = identify_languages(
        documents, fit_language_filters(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality, training on three quarters of the labels."""
    documents = read_table(spark, sf_dir, "documents")
    held_out = in_fold(2, 4)
    network = fit_quality_network(
        documents, read_table(spark, sf_dir, "labels").filter(~held_out)
    )
    return score_quality(documents, network).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity from 0 (clean) to 3, training on four fifths of the labels.

    The labels are binary, so the three toxic grades are the tertiles of the toxic examples ranked by latent severity.
    """
    documents = read_table(spark, sf_dir, "documents")
    held_out = in_fold(0, 5)
    model = fit_severity_model(
        documents,
        read_table(spark, sf_dir, "labels").filter(~held_out),
        split_top_grade=3,
    )
    scored = score_toxicity(documents.select("doc_id", "text"), model)
    return scored.drop("text").withColumn("held_out", held_out)


def build_target_groupings(
    documents: DataFrame, labelled_documents: DataFrame
) -> list[DomainGrouping]:
    """Build source and language groupings with target weights, fitting both classifiers on ``labelled_documents``.

    Language is always predicted. Source is known metadata, so it is predicted only where it is missing.
    """
    source_model, lang_model = (
        fit_domain_classifier(labelled_documents, label_col)
        for label_col in ("source", "lang")
    )
    return [
        DomainGrouping(
            "source",
            source_model.domains,
            domain_posteriors(documents, source_model, "source"),
            exponent=SOURCE_EXPONENT,
        ),
        DomainGrouping(
            "lang",
            lang_model.domains,
            domain_posteriors(documents, lang_model),
            LANGUAGE_WEIGHTS,
        ),
    ]


def mixing_rates(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return per-document posteriors, sampling rates and copy counts for a corpus-sized mix at the target weights."""
    documents = read_table(spark, sf_dir, "documents")
    n_tokens = token_count(
        documents, resolve_tokenizer_path(CORPUS_TOKENIZER, tokenizer_dir)
    )
    return plan_mix(documents, build_target_groupings(documents, documents), n_tokens)[
        0
    ]


def packed_pieces(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into 4,096-token sequences and return each piece's position and token id checksum."""
    pieces = tokenize_and_split(
        read_table(spark, sf_dir, "documents"),
        resolve_tokenizer_path(CORPUS_TOKENIZER, tokenizer_dir),
    )
    packed = pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return packed.select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def document_shards(spark: SparkSession, sf_dir: str, n_shards: int = 40) -> DataFrame:
    """Assign each document a shard and slot by id, and report the shard it would get with ``n_shards + 1`` shards."""
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    documents = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        (F.length(text).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    shard_after_resize = shard_for_key(
        F.col("doc_id"), build_uniform_tree(n_shards + 1)
    )
    return assign_shards(documents, build_uniform_tree(n_shards)).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_after_resize.alias("grown_shard"),
    )
