"""Five-stage pipeline that converts raw documents into training tokens.

Each stage takes the Spark session, the previous stage's output and the data directory.
All stages except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from afterbell.llm.batches import temp_column_name
from afterbell.llm.decontamination import drop_contaminated
from afterbell.llm.fuzzy_lines import remove_duplicate_lines
from afterbell.llm.jobs import MIN_QUALITY, train_quality_model, read_table
from afterbell.llm.minhash import drop_near_duplicates
from afterbell.llm.pieces import encode_texts
from afterbell.runtime import new_scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and filter out low-quality documents.

    Null text is scored as an empty string. If no document has a label, all documents are kept.
    """
    return train_quality_model(docs, read_table(spark, sf_dir, "labels")).keep_good(
        docs, MIN_QUALITY
    )


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that become blank.

    ``n_chars`` is recomputed for modified text. Already null or blank documents are unchanged.
    """
    removed_count_column = temp_column_name()
    deduped_docs = remove_duplicate_lines(docs, count_column=removed_count_column)
    is_modified = col(removed_count_column) > 0
    if "n_chars" in docs.columns:
        text_length = length("text").cast(docs.schema["n_chars"].dataType)
        deduped_docs = deduped_docs.withColumn(
            "n_chars", when(is_modified, text_length).otherwise(col("n_chars"))
        )
    return deduped_docs.filter(~is_modified | col("text").rlike(r"\S")).drop(
        removed_count_column
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest ID.

    Documents with no words or a null ID are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are at least 5% benchmark text, leaving the rest unchanged."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece token IDs; null text yields null IDs and no tokens."""
    return encode_texts(docs).select("doc_id", "token_ids", "n_tokens")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", cut_repeated_lines),
    ("minhash_near_dedup", keep_one_of_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to ``output_dir/<stage>``.

    ``output_dir`` defaults to a new scratch path in the shared directory. Returns the final
    stage's output.
    """
    base_path = output_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_path}/{name}")
        docs = spark.read.parquet(f"{base_path}/{name}")
    return docs
