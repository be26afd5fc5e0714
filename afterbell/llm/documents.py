"""Join keys for matching narrow, text-derived tables back to their source documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64


def document_key() -> Column:
    """Return a ``(doc_id, text_hash)`` key that sorts by ID and disambiguates duplicate IDs."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("text_hash")
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``text`` and the document key, aliased as ``document``."""
    return docs.select("text", document_key().alias("document"))
