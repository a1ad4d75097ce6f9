"""The corpus jobs over a folder of tables, each ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.alignment import token_alignment
from tidewater.llm.language import fit_languages, predict_languages
from tidewater.llm.lines import drop_repeated_units
from tidewater.llm.minhash import near_copies
from tidewater.llm.mixing import fit_domains, mixing_rates
from tidewater.llm.packing import pack_documents
from tidewater.llm.passages import drop_passages
from tidewater.llm.pieces import encode_pieces
from tidewater.llm.quality_model import fit_quality, held_out, quality_scores
from tidewater.llm.quality_rules import quality_verdicts
from tidewater.llm.sharding import assign_shards
from tidewater.llm.tables import read_table
from tidewater.llm.vectors import near_vectors


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 8 shards of near equal bytes, equal texts together."""
    return assign_shards(read_table(spark, data_dir, "documents"), 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def judge_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and the rule verdict of every document."""
    return quality_verdicts(read_table(spark, data_dir, "documents"))


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents tokenised and packed into sequences of at most 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality, learnt from four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    scored = quality_scores(docs, fit_quality(docs, labels.where(~held_out()), "quality"))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learnt from four fifths of the known ones."""
    docs = read_table(spark, data_dir, "documents")
    predicted = predict_languages(docs, fit_languages(docs.where(~held_out())))
    return predicted.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def drop_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines and sentences that an earlier place already has."""
    return drop_repeated_units(read_table(spark, data_dir, "documents"))


def link_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of word pairs are at least 80 percent alike."""
    return near_copies(read_table(spark, data_dir, "documents"), shingle_words=2)


def drop_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document without the passages of 400 bytes that occur twice or more."""
    found = drop_passages(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", F.col("kept_text").alias("text"))


def link_near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of one label whose cosine is at least 0.93."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))


def mix_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document should appear so that rarer languages get a larger share."""
    docs = read_table(spark, data_dir, "documents")
    return mixing_rates(docs, fit_domains(docs, "lang"))


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text that they decode to."""
    ids = encode_pieces(read_table(spark, data_dir, "documents").select("doc_id", "text"), decoded="decoded")
    return ids.select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("piece_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def align_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a SentencePiece vocabulary line up in every document."""
    found = token_alignment(read_table(spark, data_dir, "documents"))
    return found.withColumn("groups_sha256", F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))).drop("groups")
