import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from kilnwatch.llm.support import array_files
from kilnwatch.llm.support.succinct import (
    AddressableCodes,
    Bitmap,
    EliasFano,
    PackedInts,
)
from kilnwatch.llm.support.trie import TrieLevel

NUMBERS = st.integers(0, 56).flatmap(
    lambda bits: st.lists(st.integers(0, 2**bits), max_size=600)
)
PATHS = st.lists(st.tuples(*[st.integers(0, 6)] * 3), min_size=1, max_size=100)


@given(NUMBERS)
def test_packed_ints_and_addressable_codes_round_trip(numbers):
    values = np.array(numbers, np.int64)
    indices = np.arange(len(numbers))[::-1]
    codes = AddressableCodes.of(values)
    assert (
        PackedInts.of(values)[indices].tolist()
        == codes[indices].tolist()
        == numbers[::-1]
    )
    assert (
        codes.between(len(numbers) // 3, len(numbers)).tolist()
        == numbers[len(numbers) // 3 :]
    )


@given(st.integers(0, 2_000), st.sampled_from([0, 0.002, 0.5, 0.998, 1]))
def test_rank_and_select(size, density):
    flags = np.random.default_rng(size).random(size) < density
    bitmap = Bitmap.of(flags)
    assert bitmap.rank(np.arange(size + 1)).tolist() == [0, *np.cumsum(flags)]
    for bit in (0, 1):
        indices = np.flatnonzero(flags == bit)
        assert bitmap.select(np.arange(len(indices)), bit).tolist() == indices.tolist()


@given(NUMBERS, NUMBERS)
def test_elias_fano_access_and_successor(numbers, extra_targets):
    values = np.array(sorted(numbers), np.int64)
    sequence = EliasFano.of(values)
    targets = np.array([*extra_targets, *values, *(values + 1)], np.int64)
    assert sequence[np.arange(len(values))].tolist() == values.tolist()
    indices, is_match = sequence.successor(targets)
    assert indices.tolist() == np.searchsorted(values, targets).tolist()
    assert is_match.tolist() == np.isin(targets, values).tolist()


@given(PATHS, PATHS)
def test_trie_assigns_node_ids_to_stored_prefixes(stored_paths, query_paths):
    nodes_by_level = TrieLevel.of(np.array(sorted(set(stored_paths))).T).walk(
        np.array(query_paths + stored_paths).T
    )
    for depth, node_ids in enumerate(nodes_by_level, 1):
        prefix_ids = {
            prefix: i
            for i, prefix in enumerate(sorted({path[:depth] for path in stored_paths}))
        }
        assert node_ids.tolist() == [
            prefix_ids.get(path[:depth], -1) for path in query_paths + stored_paths
        ]


def test_small_integers_are_compressed_in_memory_mapped_file(tmp_path):
    values = np.random.default_rng(0).zipf(1.5, 100_000) % 2**16
    file = tmp_path / "with space.dac"
    array_files.save(file.as_uri(), AddressableCodes.of(values))
    codes = array_files.load(file.as_uri(), AddressableCodes)
    assert codes.between(0, len(values)).tolist() == values.tolist()
    assert not codes.chunks.data.flags.owndata
    assert file.stat().st_size < values.astype(np.uint16).nbytes / 2


def test_trie_lookup_is_independent_of_batch_size():
    paths = np.random.default_rng(0).zipf(1.3, (6_000, 3)) % 2**20
    trie = TrieLevel.of(np.unique(paths[::2], axis=0).T)
    full_batch_nodes = np.array(trie.walk(paths.T))
    small_batch_nodes = np.array(trie.walk(paths[:20].T))
    assert small_batch_nodes.tolist() == full_batch_nodes[:, :20].tolist()
    assert (full_batch_nodes[:, ::2] >= 0).all()
