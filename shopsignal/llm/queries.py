"""Queries that run each operator with its production settings on the tables in a directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.llm.byte_bpe import read_byte_bpe
from shopsignal.llm.corpus import (
    BYTE_BPE_FILE,
    DOCUMENTS,
    EMBEDDINGS,
    LABELS,
    PIECE_MODEL_FILE,
    in_fold,
    get_tokenizer_path,
)
from shopsignal.llm.embedding_dedup import dedup_embeddings
from shopsignal.llm.jaccard_join import jaccard_components
from shopsignal.llm.language_id import identify_languages, train_language_id
from shopsignal.llm.line_dedup import dedup_lines
from shopsignal.llm.packing import pack_pieces, tokenize_into_pieces
from shopsignal.llm.piece_codec import decode_pieces, encode_pieces
from shopsignal.llm.piece_lattice import read_piece_model
from shopsignal.llm.sharding import assign_shards, text_size
from shopsignal.llm.token_counts import count_tokens
from shopsignal.llm.toxicity import score_toxicity, train_toxicity

SHARDS = 8


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and passages, with 20% ``held_out`` from training."""
    documents = DOCUMENTS.load(spark, data_dir)
    held_out = in_fold(0, folds=5)
    model = train_toxicity(documents, LABELS.load(spark, data_dir).filter(~held_out))
    return score_toxicity(documents.select("doc_id", "text"), model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "passages",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with 25% ``held_out`` from training."""
    documents = DOCUMENTS.load(spark, data_dir)
    held_out = in_fold(2, folds=4)
    model = train_language_id(documents.filter(~held_out))
    return identify_languages(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within a word-level edit distance of 1 from an earlier line in the corpus."""
    return dedup_lines(DOCUMENTS.load(spark, data_dir).select("doc_id", "text"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity >= 0.75 on five-word shingles."""
    return jaccard_components(DOCUMENTS.load(spark, data_dir))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and cluster within its label (cosine similarity >= 0.98)."""
    return dedup_embeddings(EMBEDDINGS.load(spark, data_dir))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ``ids`` and report whether its text round-trips."""
    model = read_piece_model(get_tokenizer_path(PIECE_MODEL_FILE))
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    documents = DOCUMENTS.load(spark, data_dir).select(
        "doc_id", "text", digest.alias("before")
    )
    return decode_pieces(encode_pieces(documents, model), model).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        "ids",
        digest.alias("decoded_sha256"),
        (digest == F.col("before")).alias("round_trips"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pre-tokens and SentencePiece tokens in each document."""
    model = read_piece_model(get_tokenizer_path(PIECE_MODEL_FILE))
    token_counts = count_tokens(DOCUMENTS.load(spark, data_dir), model)
    return token_counts.select("doc_id", "lang", "source", "n_pre_tokens", "n_tokens")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return their positions and checksums."""
    tokenizer = read_byte_bpe(get_tokenizer_path(BYTE_BPE_FILE))
    pieces = tokenize_into_pieces(DOCUMENTS.load(spark, data_dir), tokenizer)
    packed = pack_pieces(pieces)
    return packed.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in eight byte-balanced shards, with a text checksum."""
    documents = DOCUMENTS.load(spark, data_dir).select("doc_id", "text")
    return assign_shards(documents, SHARDS).select(
        "doc_id",
        text_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
