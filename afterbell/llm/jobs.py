"""Jobs that run each operator on a full table in a data directory, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_sort,
    col,
    crc32,
    sha2,
    size,
)

from afterbell.llm.decontamination import find_contamination
from afterbell.llm.fuzzy_lines import remove_duplicate_lines
from afterbell.llm.minhash import MinHash, find_near_duplicates
from afterbell.llm.neighbours import find_near_duplicate_vectors
from afterbell.llm.pieces import encode_texts
from afterbell.llm.quality import QualityModel, fit_quality_model
from afterbell.llm.suffix_tree import fit_suffix_tree
from afterbell.llm.surrogates import replace_personal_data
from afterbell.llm.warc import read_warc, write_warc
from afterbell.runtime import new_scratch_path, spread

# Minimum score for a good-quality document. Dropping good text costs more than keeping bad text.
MIN_QUALITY = 0.3

# Spark redacts this value in its logs because the config key contains "secret".
SURROGATE_KEY_CONF = "spark.afterbell.surrogates.secret"

_FOLDS = 5
_QUALITY_TEST_FOLD = 0
_LANGUAGE_TEST_FOLD = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, repartitioning by its first column if it would run as one task."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    return spread(df, df.columns[0])


def score_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a suffix tree model trained on four of the five folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(_LANGUAGE_TEST_FOLD)
    scores = fit_suffix_tree(docs.filter(~held_out)).score(docs)
    perplexity = F.pow(10, -col("score") / col("n_tokens")).alias("perplexity")
    return scores.select(
        "doc_id", held_out.alias("held_out"), *scores.columns[1:], perplexity
    )


def audit_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's benchmark contamination: overlap size, matched items and spans."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        size("spans").cast("long").alias("n_spans"),
    )


def pseudonymise_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the personal data in every document with surrogates.

    The key is read from the ``spark.afterbell.surrogates.secret`` config. It defaults to an empty
    string, which is reproducible but lets anyone verify a guess of an original value.
    """
    key = spark.conf.get(SURROGATE_KEY_CONF, "")
    replaced = replace_personal_data(read_table(spark, data_dir, "documents"), key)
    kinds = array_join(array_sort(array_distinct("replacements.kind")), ",")
    return replaced.select("doc_id", "text", "n_replaced", kinds.alias("kinds"))


def group_near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents that share 80 percent of their four-word shingles."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), MinHash(shingle_words=4)
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to ``output`` as WARC files, then read back the record metadata."""
    output_dir = output or new_scratch_path(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), output_dir)
    return read_warc(spark, output_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "file"
    )


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near-duplicate lines across documents, keeping the first occurrence."""
    docs = read_table(spark, data_dir, "documents")
    return remove_duplicate_lines(docs).select("doc_id", "text", "n_removed_lines")


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality model trained on four of the five folds."""
    docs = read_table(spark, data_dir, "documents")
    return (
        train_quality_model(docs, read_table(spark, data_dir, "labels"))
        .score(docs)
        .select(
            "doc_id",
            _in_fold(_QUALITY_TEST_FOLD).alias("held_out"),
            "score",
            (col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
        )
    )


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train a model to predict ``labels.quality``, excluding the test fold.

    The length bucket is the only metadata feature, to avoid bias against a language or source.
    """
    train_df = labels.filter(~_in_fold(_QUALITY_TEST_FOLD)).selectExpr(
        "doc_id", "quality AS label"
    )
    return fit_quality_model(docs, train_df, metadata=["coalesce(length(text), 0)"])


def tokenize_documents(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode every document as SentencePiece ids, and check that they decode to its text."""
    encoded = encode_texts(
        read_table(spark, data_dir, "documents"), model_path, verify=True
    )
    return encoded.select("doc_id", "token_ids", "n_tokens", "round_trip")


def group_near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings into connected components at a cosine similarity of at least 0.95."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def _in_fold(fold: int) -> Column:
    """Return whether a document is in ``fold``. Documents with a null id are in no fold."""
    return (crc32(col("doc_id").cast("string")) % _FOLDS).eqNullSafe(fold)
