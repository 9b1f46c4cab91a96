import random

import pytest

from kilnwatch.llm import bpe
from kilnwatch.llm.queries import BYTE_BPE_FILE, tokenizer_file
from tests.builders import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import LONG_DOC, EDGE_CASE_DOCS, documents

BYTES = [bytes([byte]) for byte in range(256)]


@pytest.mark.parametrize("name", [BYTE_BPE_FILE, "byte_bpe_50k.tiktoken"])
def test_encode_matches_tiktoken_and_round_trips(spark, sample_docs, name):
    rng = random.Random(0)
    alphabet = [*"    \n\n\t\r\x0b\x1c\x85     　", *"a1.'sé中😀\0▁—©", "'ll", "the"]
    fuzz_docs = [
        (0, "".join(rng.choices(alphabet, k=rng.randrange(12)))) for _ in range(5_000)
    ]
    docs = [*EDGE_CASE_DOCS, LONG_DOC, *sample_docs, *fuzz_docs]
    model = bpe.load_model(tokenizer_file(name))
    reference_encode = brute_force.tiktoken_encoding(
        tokenizer_file(name), bpe.SPLIT_PATTERN
    ).encode_ordinary
    rows = collect_sorted_rows(
        bpe.decode(bpe.encode(documents(spark, docs), model), model),
        "text",
        "ids",
        "decoded",
    )
    assert len(rows) == len(docs)
    for text, ids, decoded in rows:
        assert (ids, decoded) == (reference_encode(text or ""), (text or "").encode())


def test_merges_lowest_rank_first_with_leftmost_tie_break(spark):
    model = bpe.serialise_model([*BYTES, b"bc", b"ab", b"aa", b"xyz"])
    docs_df = documents(spark, enumerate(["abc", "aaa", "xyz", "xyzz"]))
    expected = [[97, 256], [258, 97], [259], [120, 121, 122, 122]]
    assert collect_sorted_rows(bpe.encode(docs_df, model), "doc_id", "ids") == list(
        enumerate(expected)
    )


def test_null_or_unknown_ids_decode_to_null(spark):
    ids_df = spark.createDataFrame(
        enumerate([[255, 0], [], None, [1, None], [256], [-1]]), "n int, ids array<int>"
    )
    decoded = collect_sorted_rows(
        bpe.decode(ids_df, bpe.serialise_model(BYTES)), "n", "decoded"
    )
    assert decoded == list(enumerate([b"\xff\0", b"", None, None, None, None]))


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="every byte"):
        bpe.serialise_model(BYTES[1:])
