"""Test that each pipeline stage removes its injected defects and that clean documents reach packing unchanged."""

import struct

from pyspark.sql.functions import length, lit

import corpus_pipeline
from tests.llm.corpora import collect_and_check, documents, junk, edge_case_rows, prose


def write_tables(spark, data_dir, rows: list[tuple], labels: list[tuple]) -> str:
    docs = documents(spark, rows, ("source",)).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs = docs.withColumns(
        {name: lit("mine") for name in ("score", "kept", "n_removed", "copy")}
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, rng, tmp_path, tokenizer):
    texts = {
        n: (prose if n % 5 else junk)(rng, rng.randint(30, 300)) for n in range(150)
    }
    clean_texts = {n: text for n, text in texts.items() if n % 5}
    banner = prose(rng, 7)
    original = prose(rng, 300)
    passage = prose(rng, 60)
    texts |= {200 + n: f"{banner}\n{prose(rng, 60)}" for n in range(10)}
    texts |= {300: original, 301: original, 302: f"{original} {prose(rng, 3)}"}
    texts |= {400 + n: f"{prose(rng, 90)} {passage} {prose(rng, 90)}" for n in range(2)}
    rows = [
        *((n, text, f"site{n % 10}") for n, text in texts.items()),
        *((*row, None) for row in edge_case_rows(rng)),
    ]
    data_dir = write_tables(
        spark, tmp_path, rows, [(n, int(n % 5 > 0)) for n in range(100)]
    )

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    stage_outputs = {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        if stage is not corpus_pipeline.pack_sequences:
            assert (
                docs.dtypes == input_dtypes
                and docs.filter("n_chars != length(text) OR kept != 'mine'").isEmpty()
            )
            stage_outputs[name] = collect_and_check(docs, "doc_id", "text")

    quality_filtered, line_deduped, near_deduped, final = map(
        dict, stage_outputs.values()
    )
    assert {n for n in quality_filtered if n in range(150)} == set(clean_texts)
    assert [banner in line_deduped[200 + n] for n in range(10)] == [True] + [False] * 9
    assert {300, 301, 302} <= set(line_deduped) and {300, 301, 302} & set(
        near_deduped
    ) == {300}
    assert [doc_id for doc_id, _ in stage_outputs["minhash_near_dedup"]].count(
        9005
    ) == 1
    assert passage in near_deduped[400] and all(
        passage[:100] not in final[n] and final[n] for n in (400, 401)
    )
    assert clean_texts.items() <= final.items() and final[300] == original

    pieces = docs.filter("doc_id = 9004").orderBy("piece").collect()
    ids = [*tokenizer.encode(final[9004], add_special_tokens=False).ids, 1]
    assert b"".join(piece.token_ids for piece in pieces) == struct.pack(
        f"<{len(ids)}I", *ids
    )


def test_dedup_stages_preserve_null_and_blank_texts(spark):
    rows = [(1, None, None), (2, "", "a"), (3, " ", "a"), (None, None, None)]
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        assert (
            collect_and_check(
                stage(spark, documents(spark, rows, ("source",)), ""),
                "doc_id",
                "text",
                "source",
            )
            == rows
        )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], []))
    assert packed_df.isEmpty() and "sequence_id" in packed_df.columns
