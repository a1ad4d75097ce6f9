"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before kept and decides on all of it: texts without a language go,
one document of each group of near copies stays, passages that occur twice or more are cut out,
documents of rarer languages are repeated, and the result is packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.language import UNKNOWN, fit_languages, predict_languages
from tidewater.llm.minhash import near_copies
from tidewater.llm.mixing import fit_domains, mixing_rates
from tidewater.llm.packing import pack_documents
from tidewater.llm.passages import drop_passages
from tidewater.llm.tables import read_table, stored


def with_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the model can tell; those without a letter go. Where no document
    has a known language, there is nothing to learn from, and every text with a letter stays."""
    others = tuple(c for c in docs.columns if c != "doc_id")
    model = fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike("\\p{L}"))
    found = predict_languages(docs, model, keep=others)
    return found.where(F.col("lang_pred") != UNKNOWN).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose sets of five-word shingles are at least 80 percent alike.
    Rows that repeat both id and text count as copies too."""
    gone = near_copies(docs).where(~F.col("kept")).select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__gone")).distinct()
    docs_hashed = docs.withColumn("__hash", F.xxhash64("text"))
    left = docs_hashed.join(gone, (F.col("doc_id") == F.col("__id")) & (F.col("__hash") == F.col("__gone")), "left_anti")
    return left.dropDuplicates(["doc_id", "__hash"]).select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the passages of more than 50 words, or of 400 bytes or more where words are
    long or not spaced, that also occur elsewhere. 51 words have 101 bytes at least."""
    others = tuple(c for c in docs.columns if c not in ("doc_id", "text", "n_chars"))
    cut = drop_passages(docs, 101, keep=others, least_words=51, least_bytes=400).withColumn("text", F.col("kept_text"))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mixed_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that rarer languages get a larger share; none is lost."""
    others = tuple(c for c in docs.columns if c != "doc_id")
    rated = mixing_rates(docs, fit_domains(docs, "lang"), keep=others)
    return rated.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.greatest(F.col("copies"), F.lit(1))))).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in sequences of at most 2048, one row per piece."""
    return pack_documents(docs)


STAGES = [
    ("language_id", with_language),
    ("near_dedup", without_near_copies),
    ("passage_dedup", without_repeated_passages),
    ("mixing", mixed_by_language),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each written before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
