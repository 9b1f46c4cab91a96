from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from kilnwatch.llm.queries import WORD_BPE_FILE, tokenizer_file
from kilnwatch.llm.token_files import (
    Segment,
    read_manifest,
    read_token_files,
    write_token_files,
)
from tests.builders import collect_sorted_rows
from tests.llm.corpus import LONG_DOC, EDGE_CASE_DOCS, documents, in_order
from tests.test_recovery import fail_first_task_attempt


@pytest.mark.parametrize("name", [WORD_BPE_FILE, "byte_bpe_50k.json"])
def test_documents_round_trip_in_order_with_task_retries(
    spark, tmp_path, sample_docs, name
):
    docs = [*EDGE_CASE_DOCS, LONG_DOC, *sample_docs]
    token_dir = str(tmp_path / "tokens")
    write_token_files(
        fail_first_task_attempt(documents(spark, docs)),
        token_dir,
        tokenizer_file(name),
        end_id=1,
        segment_tokens=20_000,
    )
    starts, doc_ids, token_counts, token_ids = zip(
        *collect_sorted_rows(
            read_token_files(spark, token_dir), "start", "doc_id", "n_tokens", "ids"
        )
    )

    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in docs
    ]
    assert in_order(zip(doc_ids, token_ids)) == in_order(expected)
    assert list(doc_ids) == [doc_id for doc_id, _ in in_order(expected)]
    assert token_counts == tuple(map(len, token_ids))
    assert starts == (0, *accumulate(token_counts[:-1]))


def test_segments_support_random_access(spark, tmp_path, sample_docs):
    token_dir = str(tmp_path / "tokens")
    write_token_files(
        documents(spark, sample_docs),
        token_dir,
        tokenizer_file(WORD_BPE_FILE),
        end_id=70_000,
    )
    packed = b"".join(
        ids
        for _, ids in collect_sorted_rows(
            read_token_files(spark, token_dir, packed=True), "start", "ids"
        )
    )
    token_ids = np.frombuffer(packed, "<u4")
    for file, start, n_tokens in collect_sorted_rows(
        read_manifest(spark, token_dir), "file", "start", "n_tokens"
    ):
        offsets = np.random.default_rng(0).integers(0, n_tokens, 500)
        assert (
            Segment.open(file).tokens_at(offsets).tolist()
            == token_ids[start + offsets].tolist()
        )
        with pytest.raises(IndexError):
            Segment.open(file).tokens_at(np.array([n_tokens]))
    assert sum(file.stat().st_size for file in tmp_path.glob("tokens/*.dac")) < 2 * len(
        token_ids
    )


def test_rejects_existing_output_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, []), str(tmp_path), tokenizer_file(WORD_BPE_FILE), end_id=1
        )
