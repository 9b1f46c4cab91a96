import random

from kilnwatch.llm.queries import WORD_BPE_FILE, tokenizer_file
from kilnwatch.llm.token_files import (
    look_up_tokens,
    read_manifest,
    read_token_files,
    write_token_files,
)
from tests.builders import make_dataframe, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    in_order,
    with_conflicting_columns,
)


def stored(spark, tmp_path, docs):
    token_dir = f"{tmp_path}/tokens"
    write_token_files(
        documents(spark, docs),
        token_dir,
        tokenizer_file(WORD_BPE_FILE),
        end_id=1,
        segment_tokens=2_000,
    )
    return token_dir


def run_token_lookup(spark, token_dir, offsets):
    offsets_df = with_conflicting_columns(
        make_dataframe(
            spark,
            "place bigint, file string, token string",
            [(offset, "a", "b") for offset in offsets],
        )
    )
    result_df = look_up_tokens(offsets_df, token_dir)
    assert result_df.columns == offsets_df.columns
    return collect_sorted_rows(result_df, "place", "token")


def test_lookup_by_offset_matches_full_scan(spark, tmp_path, sample_docs):
    token_dir = stored(spark, tmp_path, EDGE_CASE_DOCS + sample_docs[:60])
    tokens_by_offset = dict(
        enumerate(
            token_id
            for _, ids in collect_sorted_rows(
                read_token_files(spark, token_dir), "start", "ids"
            )
            for token_id in ids
        )
    )
    boundary_offsets = [
        start + shift
        for (start,) in collect_sorted_rows(read_manifest(spark, token_dir), "start")
        for shift in (-1, 0)
    ]
    assert len(boundary_offsets) > 20
    edge_case_offsets = [
        None,
        7,
        7,
        len(tokens_by_offset) - 1,
        len(tokens_by_offset),
        -(2**63),
        2**63 - 1,
    ]
    offsets = [
        *random.Random(0).choices(range(len(tokens_by_offset)), k=2_000),
        *boundary_offsets,
        *edge_case_offsets,
    ]
    assert run_token_lookup(spark, token_dir, offsets) == in_order(
        (offset, tokens_by_offset.get(offset)) for offset in offsets
    )


def test_handles_empty_corpus_and_empty_offsets(spark, tmp_path):
    token_dir = stored(spark, tmp_path, [])
    assert run_token_lookup(spark, token_dir, [0, None]) == [(0, None), (None, None)]
    assert run_token_lookup(spark, token_dir, []) == []
