"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, and its result is written as Parquet to shared
storage, so losing an executor recomputes at most one stage. ``sf_dir`` is the directory containing
the ``documents`` and ``labels`` tables used to train the two filters.

In every stage, texts are never truncated, empty input gives empty output, and columns outside the
``documents`` schema are ignored. Identical rows are all kept or all dropped. A null ``lang``,
``source`` or ``n_chars`` is passed through, and a row with a null id never counts as a duplicate.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.llm.byte_bpe import read_byte_bpe
from shopsignal.llm.corpus import BYTE_BPE_FILE, DOCUMENTS, LABELS, get_tokenizer_path
from shopsignal.llm.jaccard_join import drop_near_duplicates
from shopsignal.llm.language_id import identify_languages, train_language_id
from shopsignal.llm.line_dedup import dedup_lines
from shopsignal.llm.packing import pack_pieces, tokenize_into_pieces
from shopsignal.llm.toxicity import score_toxicity, train_toxicity
from shopsignal.storage import Workspace

# Output columns of every stage except the last.
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or higher. Null and empty texts are kept."""
    model = train_toxicity(DOCUMENTS.load(spark, sf_dir), LABELS.load(spark, sf_dir))
    return (
        score_toxicity(docs.select(COLUMNS), model)
        .filter("score < 0.5")
        .select(COLUMNS)
    )


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be identified, including all those without letters."""
    model = train_language_id(DOCUMENTS.load(spark, sf_dir))
    return (
        identify_languages(docs.select(COLUMNS), model)
        .filter("NOT rejected")
        .select(COLUMNS)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across the corpus and drop documents that become blank as a result.

    Keeps the first occurrence in the document with the lowest id. Null and empty texts are kept.
    """
    is_changed = F.col("n_removed") > 0
    n_chars = F.when(is_changed, F.length("text")).otherwise(F.col("n_chars"))
    deduped_df = dedup_lines(docs.select(COLUMNS)).filter(
        ~is_changed | F.col("text").rlike(r"\S")
    )
    return deduped_df.withColumn("n_chars", n_chars).select(COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Texts without words are always kept."""
    return drop_near_duplicates(docs.select(COLUMNS))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document piece's token ``ids`` and its position in a 2,048-token sequence.

    A null or empty text produces a single piece containing only the end-of-document id.
    """
    return pack_pieces(
        tokenize_into_pieces(docs, read_byte_bpe(get_tokenizer_path(BYTE_BPE_FILE)))
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unidentified),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    *filters, (_, last_stage) = STAGES
    docs = DOCUMENTS.load(spark, sf_dir)
    materialized_dfs = []
    with Workspace(spark, "corpus-pipeline") as workspace:
        for _, stage in filters:
            docs = workspace.table(stage(spark, docs, sf_dir))
            workspace.release(*materialized_dfs)
            materialized_dfs = [docs]
        # Packing materializes its own pieces, so its result outlives the workspace.
        return last_stage(spark, docs, sf_dir)
