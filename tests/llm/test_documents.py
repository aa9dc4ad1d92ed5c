"""Test column pass-through regardless of name or type, and cleanup of intermediate tables."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from waypost.llm.documents import unwrap_rows, wrap_rows
from waypost.llm.steps import store, store_result
from waypost.sources import filesystem


def test_output_column_replaces_input_column_with_same_name(spark):
    df = spark.sql("SELECT 1 AS doc, 'old' AS Score, map(1, 2) AS `a.b`")
    result = unwrap_rows(
        wrap_rows(df, twice=2 * col("doc")), score=col("twice"), kept=lit(True)
    )
    assert result.columns == ["doc", "score", "a.b", "kept"]
    assert tuple(result.first()) == (1, 2, {1: 2}, True)


def test_store_result_deletes_intermediate_tables(spark):
    intermediate_files = []

    def build_result():
        intermediate_df = store(spark.range(3), "step")
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df.agg(F.sum("id").alias("total"))

    assert store_result(spark, "result", build_result).first().total == 3
    assert intermediate_files and not any(
        filesystem.exists(spark, path) for path in intermediate_files
    )
