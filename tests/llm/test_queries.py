"""End-to-end tests for the built-in queries and the corpus pipeline."""

import hashlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from kilnwatch.llm import queries, queries_sql
from kilnwatch.sources.workspace import materialize
from tests.builders import table, collect_sorted_rows
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import CONFLICTING_COLUMNS, DOCUMENT_SCHEMA, EDGE_CASE_DOCS

QUERIES = [
    queries.repeated_passages,
    queries.mixed_sources,
    queries.predicted_languages,
    queries.bpe_round_trip,
    queries.near_duplicates,
    queries.personal_data,
    queries.lightly_edited_copies,
    queries.stored_tokens,
    queries.language_model_scores,
    queries.quality_verdicts,
]


def write_documents(tmp_path, rows):
    docs = table(DOCUMENT_SCHEMA, rows)
    for name in CONFLICTING_COLUMNS:
        docs = docs.append_column(name, pa.array(["extra"] * len(docs), pa.string()))
    pq.write_table(docs, tmp_path / "documents.parquet")
    return str(tmp_path)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.repeated_passages, queries_sql.REPEATED_PASSAGES),
        (queries.near_duplicates, queries_sql.NEAR_DUPLICATES),
    ],
    ids=["repeated_passages", "near_duplicates"],
)
def test_matches_reference_sql(spark, sample_dir, query, sql):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        assert_same_rows(query(spark, sample_dir), pa.table(connection.sql(sql)))


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_documents(tmp_path, [])).collect() == []


@pytest.mark.parametrize("query", QUERIES)
def test_handles_null_values(spark, tmp_path, query):
    rows = query(
        spark,
        write_documents(tmp_path, [(None,) * 5] * 2 + [(1, None, None, None, None)]),
    ).collect()
    assert len(rows) == (0 if query is queries.mixed_sources else 3)


def test_spans_are_ordered_by_type_with_code_point_offsets(spark, tmp_path):
    # The IP and email addresses are synthetic.
    input_dir = write_documents(tmp_path, [(1, "😀 1.2.3.4 a@b.c", None, None, None)])
    expected_spans = "email:10:15,ip:2:9"
    digest = hashlib.sha256(expected_spans.encode()).hexdigest()
    assert collect_sorted_rows(queries.personal_data(spark, input_dir)) == [
        (1, 1, 1, 0, 0, digest, expected_spans)
    ]


def test_each_pipeline_stage_transforms_its_input(spark, tmp_path, sample):
    sample_rows = [
        (n, doc["text"], doc["lang"], min(doc["source"], "src2"), 0)
        for n, doc in enumerate(sample[:400], 100)
    ]
    input_dir = write_documents(
        tmp_path, [*sample_rows, *[(*doc, None, None, None) for doc in EDGE_CASE_DOCS]]
    )
    docs = queries.read_documents(spark, input_dir)
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, input_dir))
        outputs.append(docs)
    assert [output.columns for output in outputs[:-1]] == [corpus_pipeline.COLUMNS] * 4
    identified, deduplicated, redacted, mixed = (
        collect_sorted_rows(output, "doc_id", "text") for output in outputs[:-1]
    )

    assert {row[:2] for row in sample_rows if len(row[1]) > 100} <= set(identified)
    assert all(text.strip() for _, text in identified)
    expected_ids = {
        doc_id
        for doc_id, _, _, is_kept in brute_force.near_duplicates(identified, 5)
        if is_kept
    }
    assert {doc_id for doc_id, _ in deduplicated} == expected_ids and len(
        deduplicated
    ) == len(expected_ids) < len(identified)
    assert len(redacted) == len(deduplicated) and redacted != deduplicated
    assert not any(brute_force.pattern_spans(text) for _, text in redacted)
    assert set(mixed) < set(redacted) and len(set(mixed)) < len(mixed)
    assert collect_sorted_rows(outputs[-1], "doc_id", "round_trips") == [
        (doc_id, True) for doc_id, _ in mixed
    ]
