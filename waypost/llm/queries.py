"""Predefined queries that run the operators on a directory of source tables. Large values are reported as hashes."""

import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from waypost.llm import bpe, packing
from waypost.llm.boilerplate import remove_boilerplate
from waypost.llm.documents import SPACE_PATTERN, text_or_empty
from waypost.llm.near_duplicates import group_near_duplicates
from waypost.llm.neighbours import nearest_neighbours
from waypost.llm.quality_model import QualityModel, fit_quality_model, score_quality
from waypost.llm.quality_rules import (
    apply_quality_rules,
    learn_quality_rules,
    with_statistics,
)
from waypost.llm.repeated_bytes import remove_repeated_bytes
from waypost.llm.repeated_windows import remove_repeated_windows
from waypost.llm.sharding import shard_documents
from waypost.llm.steps import store
from waypost.sources.inputs import Inputs

VOCABULARY_FILE = "word_bpe_49k.json"
DOCUMENT_END_ID = 1
GOOD_SCORE = 0.7
SHARDS = 40

# DuckDB SQL equivalent of line_dedup. Expects a view named documents.
LINE_DEDUP_SQL = (files("waypost.llm") / "sql" / "line_dedup.sql").read_text(
    encoding="utf-8"
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(Inputs(spark, data_dir).path(name))


def load_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the standard vocabulary from ``tokenizer_dir``, falling back to the TOKENIZER_DIR environment variable."""
    return bpe.Vocabulary.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def held_out() -> Column:
    """Return a predicate selecting the quarter of documents held out for evaluating the classifier."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the documents in ``data_dir``, excluding held-out labels."""
    train_labels = read_table(spark, data_dir, "labels").filter(~held_out())
    return fit_quality_model(read_table(spark, data_dir, "documents"), train_labels)


def packing_layout(docs: DataFrame, vocabulary: bpe.Vocabulary) -> DataFrame:
    """Return the sequence and offset of each document piece, with its token ids replaced by a checksum."""
    pieces = packing.split_into_pieces(bpe.encode(docs, vocabulary), DOCUMENT_END_ID)
    return packing.pack(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )


def embedding_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours, among all other embeddings, of each embedding whose id is a multiple of 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.filter(col("vec_id") % 20 == 0), vectors)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows that occur in an earlier document, and return counts and a hash of the remaining text."""
    deduped = remove_repeated_windows(read_table(spark, data_dir, "documents"))
    normalised_text = trim(regexp_replace(text_or_empty(), SPACE_PATTERN, " "))
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 4096-token training sequences and return the position of each piece."""
    return packing_layout(read_table(spark, data_dir, "documents"), load_vocabulary())


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 200-byte substrings repeated anywhere in the corpus, and return counts and a hash of the remainder."""
    deduped = remove_repeated_bytes(read_table(spark, data_dir, "documents"))
    n_spans = size("spans").cast("long").alias("n_spans")
    return deduped.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        sha2("kept", 256).alias("kept_sha256"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines that appear in eight or more sources."""
    return remove_boilerplate(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", "n_removed", "text"
    )


def balanced_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of roughly equal byte size, co-locating identical texts."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "text_crc32", crc32(text_or_empty())
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return shard_documents(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label."""
    scored = score_quality(
        read_table(spark, data_dir, "documents"), train_quality_model(spark, data_dir)
    )
    predicted = (col("score") >= GOOD_SCORE).cast("int")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and hashes of the token ids and decoded text."""
    vocabulary = load_vocabulary()
    return bpe.decode(
        bpe.encode(read_table(spark, data_dir, "documents"), vocabulary), vocabulary
    ).select(
        "doc_id",
        (length("token_ids") / bpe.ID_BYTES).cast("long").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using two-word shingles and flag the one to keep in each group."""
    grouped = group_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=2
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base and learned rules."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    stats = store(with_statistics(docs).drop("text"), "statistics")
    rules = learn_quality_rules(stats, read_table(spark, data_dir, "labels"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return apply_quality_rules(stats, rules).select(
        "doc_id", *count_cols, "base_failed", "kept", "failed_rule"
    )
