"""Pipeline that filters, deduplicates, tokenizes and packs raw documents into training sequences.

Each stage takes the Spark session, the previous stage's output and the source table directory. All stages except the
last preserve the input schema. Each result is written to the shared checkpoint directory and read back, so losing an
executor recomputes at most part of one stage. Every stage returns an empty DataFrame for empty input.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, when

from waypost.llm import bpe, packing
from waypost.llm.boilerplate import remove_boilerplate
from waypost.llm.documents import WORD_PATTERN, unwrap_rows, wrap_rows
from waypost.llm.near_duplicates import drop_near_duplicates
from waypost.llm.quality_model import score_quality
from waypost.llm.queries import (
    DOCUMENT_END_ID,
    GOOD_SCORE,
    load_vocabulary,
    read_table,
    train_quality_model,
)
from waypost.llm.repeated_bytes import remove_repeated_bytes
from waypost.llm.steps import store_result
from waypost.session import build_session


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows that pass the quality classifier. Texts are scored independently, and null is treated as empty."""
    scored_df = score_quality(
        wrap_rows(docs, text=col("text")), train_quality_model(spark, sf_dir)
    )
    return unwrap_rows(scored_df.filter(col("score") >= GOOD_SCORE))


def cut_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, keeping them only in the first document that contains them.

    Null and empty texts are unchanged, null sources are not counted, and duplicate rows are treated identically.
    """
    return _restore_rows_with_text(
        remove_boilerplate(_isolate_input_columns(docs, "source"), keep_first=True)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate group, and deduplicate rows with the same id and text.

    Null and empty texts are not grouped and are retained.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all remaining duplicate substrings of at least 200 bytes, aligned to character boundaries.

    Null and empty texts are unchanged. Duplicate rows would all be removed, but they are deduplicated upstream.
    """
    deduped_df = remove_repeated_bytes(
        _isolate_input_columns(docs), whole_characters=True
    )
    return _restore_rows_with_text(
        deduped_df.withColumn(
            "text", when(col("text").isNotNull(), col("kept").cast("string"))
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and sequence position. Null text is treated as empty."""
    pieces_df = packing.split_into_pieces(
        bpe.encode(docs, load_vocabulary()), DOCUMENT_END_ID
    )
    packed_df = packing.pack(pieces_df.withColumn("ids_crc32", crc32("token_ids")))
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "token_ids",
    )


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("line_dedup", cut_boilerplate),
    ("minhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Intermediate tables are deleted once a stage's result is written."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store_result(spark, name, partial(stage, spark, docs, sf_dir))
    return docs


def _isolate_input_columns(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select an operator's input columns and nest the original row in a struct so outputs cannot overwrite it."""
    wrapped_df = wrap_rows(
        docs, **{name: col(name) for name in ("doc_id", "text", *extra_columns)}
    )
    return wrapped_df.withColumn("doc", col("doc").withField("text", lit("")))


def _restore_rows_with_text(cleaned_df: DataFrame) -> DataFrame:
    """Unwrap rows with their cleaned text. For modified rows, update ``n_chars`` and drop those with no words left."""
    is_unchanged = col("n_removed") == 0
    outputs = {"text": col("text")}
    if "n_chars" in cleaned_df.schema["doc"].dataType.names:
        outputs["n_chars"] = when(is_unchanged, col("doc.n_chars")).otherwise(
            length("text")
        )
    return unwrap_rows(
        cleaned_df.filter(is_unchanged | col("text").rlike(WORD_PATTERN)), **outputs
    )


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, tokenize and pack a corpus."
    )
    parser.add_argument(
        "data", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="a new folder for the training sequences, as Parquet"
    )
    args = parser.parse_args()
    packing.assemble_sequences(
        run(build_session("waypost corpus"), args.data)
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
