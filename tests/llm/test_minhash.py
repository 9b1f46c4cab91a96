import numpy as np
import pytest

from kilnwatch.llm.minhash import (
    drop_near_duplicates,
    false_negative_probability,
    near_duplicate_groups,
)
from kilnwatch.llm.support.hamming_join import BLOCK_DOCS, MultiIndex
from kilnwatch.sources.workspace import scratch_scope
from tests.builders import make_dataframe, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    LONG_DOC,
    EDGE_CASE_DOCS,
    documents,
    apply_random_edits,
    in_order,
    generate_words,
)


def assert_matches_brute_force(spark, docs, width):
    groups = near_duplicate_groups(documents(spark, docs), width)
    assert groups.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert collect_sorted_rows(groups) == in_order(
        brute_force.near_duplicates(docs, width)
    )


@pytest.mark.parametrize(
    "index", [MultiIndex(), MultiIndex(5, 4, 2), MultiIndex(7, 3, 0)]
)
def test_pairs_within_hamming_radius_share_a_key(spark, index):
    """Check the worst case, where all but one chunk exceed the mismatch limit by one."""
    rng, rows = np.random.default_rng(0), []
    for pair_id in range(50):
        signature = rng.integers(0, 256, (index.chunks, index.chunk_symbols), np.uint8)
        mismatches = (
            index.errors
            + 1
            - (np.arange(index.chunks) == pair_id % index.chunks)[:, None]
        )
        perturbed = signature ^ rng.permuted(
            np.arange(index.chunk_symbols) < mismatches, axis=1
        )
        assert np.count_nonzero(perturbed != signature) == index.radius
        rows += [(pair_id, signature.tobytes()), (pair_id, perturbed.tobytes())]
    entries = index.entries(
        make_dataframe(spark, "node bigint, signature binary", rows)
    )
    assert entries.count() == len(rows) * index.keys
    assert (
        entries.groupBy("node", "key")
        .count()
        .where("count = 2")
        .select("node")
        .distinct()
        .count()
        == 50
    )


def test_handles_edge_cases_and_long_documents(spark):
    assert_matches_brute_force(
        spark,
        [
            *EDGE_CASE_DOCS,
            LONG_DOC,
            (15, LONG_DOC[1][9_000:]),
            (16, LONG_DOC[1][:1_500_000]),
        ],
        5,
    )


def test_threshold_is_exact_and_grouping_is_transitive(spark):
    def make_text(group, start, stop):
        return " ".join(f"f{group}w{i}" for i in range(start, stop + 1))

    boundary_texts = [
        text
        for group in range(40)
        for text in (make_text(group, 0, 100), make_text(group, 0, 79 + group % 2))
    ]
    chain = [make_text("chain", start, start + 90) for start in range(0, 200, 10)]
    assert_matches_brute_force(
        spark, list(enumerate(boundary_texts + chain[::2] + chain[1::2])), 2
    )


@pytest.mark.parametrize(
    ("width", "block_docs"), [(2, 12), (5, 40)], ids=["with_popular_keys", "without"]
)
def test_handles_groups_exceeding_block_size(spark, configure, width, block_docs):
    configure(BLOCK_DOCS, block_docs)
    original = generate_words(1, 120)
    variant = apply_random_edits(original, 0, 40 // width).split()
    near_duplicates = [
        apply_random_edits(source, seed, seed % (40 // width))
        for seed in range(1, 120)
        for source in (original, variant)
    ]
    assert_matches_brute_force(
        spark,
        list(
            enumerate(
                [*near_duplicates, *[" ".join(original)] * 100, *near_duplicates[:50]]
            )
        ),
        width,
    )


def test_scratch_file_count_is_bounded_with_many_shuffle_partitions(
    spark, tmp_path, configure, monkeypatch
):
    cores = spark.sparkContext.defaultParallelism
    configure("spark.sql.adaptive.coalescePartitions.initialPartitionNum", 3 * cores)
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", 1)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", 1)
    monkeypatch.setattr(
        "kilnwatch.sources.workspace.shared_root", lambda _: str(tmp_path)
    )
    docs = [
        (n, " ".join(f"f{n // 2}w{word}" for word in range(40 + n % 2)))
        for n in range(20 * cores)
    ]
    with scratch_scope(spark):
        assert_matches_brute_force(spark, docs, 2)
        assert (
            max(
                len(list(table_dir.glob("part-*")))
                for table_dir in tmp_path.glob("*/kilnwatch-rows-*")
            )
            <= cores
        )


def test_deduplication_keeps_one_row_per_group(spark):
    deduplicated_df = drop_near_duplicates(documents(spark, EDGE_CASE_DOCS))
    expected_ids = {
        doc_id
        for doc_id, _, _, is_kept in brute_force.near_duplicates(EDGE_CASE_DOCS, 5)
        if is_kept
    } - {None}
    assert collect_sorted_rows(deduplicated_df, "doc_id", "kept") == [
        (doc_id, "extra") for doc_id in [*sorted(expected_ids), None, None]
    ]


def test_rejects_index_with_high_false_negative_probability(spark):
    assert false_negative_probability(MultiIndex(), 0.8) < 1e-5
    assert false_negative_probability(MultiIndex(), 0.85) < 1e-9
    with pytest.raises(ValueError, match="miss"):
        near_duplicate_groups(documents(spark, []), threshold=0.6)
