"""Tests for the corpus pipeline. The documents and the toxic term are synthetic."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    collect_row_counts,
    documents,
    generate_text,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"


def write_tables(spark, data_dir, document_rows, label_rows, benchmark_rows):
    tables = {
        "documents": (document_rows, DOCUMENTS_SCHEMA),
        "labels": (label_rows, "doc_id long, toxic int"),
        "benchmark": (benchmark_rows, "item_id long, text string"),
    }
    for name, table in tables.items():
        documents(spark, *table).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    benchmark_text = generate_text(999, 30)
    texts = [
        (n, generate_text(n, 80, 300) + " grobnik" * (n % 5 == 0))
        for n in range(100, 400)
    ]
    texts += [
        (500, generate_text(101, 80, 300) + " more"),
        (501, f"{generate_text(501, 50)} {benchmark_text}"),
    ]
    rows = [(n, text, "en", f"s{n % 3}") for n, text in texts]
    rows += [(doc_id, text, None, None) for doc_id, text in EDGE_CASE_DOCUMENTS[:4]]
    rows += [(None, generate_text(7, 20), None, None)] * 2
    labels = [(n, int(n % 5 == 0)) for n in range(100, 300)]
    data_dir = write_tables(spark, tmp_path, rows, labels, [(1, benchmark_text)])

    docs_df = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    id_counts = [collect_row_counts(docs_df, "doc_id")]
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_df.columns
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        id_counts.append(collect_row_counts(docs_df, "doc_id"))

    raw, non_toxic, deduplicated, decontaminated, mixed, sharded = id_counts
    assert raw - non_toxic == Counter((n,) for n in range(100, 400, 5))
    assert non_toxic - deduplicated == Counter([(500,), (None,)])
    assert deduplicated - decontaminated == Counter([(501,)])
    assert set(mixed) <= set(decontaminated) and set(mixed.values()) == {1, 2}
    assert sharded == mixed
    assert collect_row_counts(docs_df, "slot", "shard") == Counter(
        divmod(n, 24) for n in range(mixed.total())
    )
    columns = ("doc_id", "shard", "slot")
    assert collect_row_counts(
        corpus_pipeline.run(spark, data_dir), *columns
    ) == collect_row_counts(docs_df, *columns)


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], [])).collect()
        == []
    )
