"""Test the keyed permutation and the round trip between documents and token shards."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import lit

from ledgerspark.llm import queries
from ledgerspark.llm.feistel import Permutation
from ledgerspark.llm.token_shards import (
    Manifest,
    read_sequences,
    shard_name,
    write_token_shards,
)
from tests.llm.texts import (
    row_multiset,
    make_df,
    edge_case_rows,
    generate_text,
    read_rows,
)

ROWS = [
    *edge_case_rows(),
    *((n, generate_text(n, n)) for n in range(20, 90)),
    *[(99, "again")] * 150,
]
SMALL_SHARD_CONFIG = {
    "sequence_length": 64,
    "shard_sequences": 500,
    "stream_bytes": 100_000,
    "waves": 2,
}


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1000, 4097])
def test_permutation_is_bijective(size):
    permutation = Permutation(size, "key")
    indices = np.arange(size)
    assert sorted(permutation.slots(indices)) == list(indices)
    assert (permutation.numbers(permutation.slots(indices)) == indices).all()


def test_different_keys_give_uncorrelated_permutations_on_large_domains():
    indices = np.arange(10_000)
    slots_a, slots_b = (
        Permutation(3 * 10**13, key).slots(indices) for key in ("one", "other")
    )
    assert np.abs(np.corrcoef([indices, slots_a, slots_b]) - np.eye(3)).max() < 0.05


def unpack_documents(shard_dir, index):
    """Invert the permutation and sequence packing, yielding each document's ID and tokens."""
    manifest = Manifest.read(shard_dir)
    sequences = np.vstack(list(read_sequences(shard_dir)))
    assert (
        sorted(row.slot for row in index)
        == list(range(manifest.sequences))
        == list(range(len(sequences)))
    )
    tokens = []
    for row in sorted(index, key=lambda row: row.sequence_no):
        assert zlib.crc32(sequences[row.slot]) == row.crc32
        assert (sequences[row.slot, row.n_tokens :] == manifest.end_of_text).all()
        doc_ids = list(row.doc_ids)
        for token in sequences[row.slot, : row.n_tokens].tolist():
            tokens.append(token)
            if token == manifest.end_of_text:
                yield doc_ids.pop(0), tokens[:-1]
                tokens = []
        assert len(doc_ids) == bool(tokens)


@pytest.fixture(scope="module")
def written(spark, vocabulary, tmp_path_factory):
    shard_dir = tmp_path_factory.mktemp("shards")
    docs = make_df(spark, ROWS).withColumns(
        dict.fromkeys(["slot", "count", "stream"], lit("x"))
    )
    return (
        shard_dir,
        write_token_shards(
            docs, vocabulary, str(shard_dir), **SMALL_SHARD_CONFIG
        ).collect(),
    )


def test_shards_contain_all_documents_in_permuted_order(written, encoder):
    shard_dir, index = written
    assert row_multiset(unpack_documents(shard_dir, index)) == row_multiset(
        (n, encoder.encode_ordinary(text or "")) for n, text in ROWS
    )
    slots = Permutation(len(index), Manifest.read(shard_dir).key).slots(
        np.array([row.sequence_no for row in index])
    )
    assert slots.tolist() == [row.slot for row in index]


def test_reader_resumes_from_any_slot(written):
    shard_dir, index = written
    sequences = np.vstack(list(read_sequences(shard_dir)))
    for slot in (1, 499, 500, 777, len(sequences) - 1):
        assert (
            np.vstack(list(read_sequences(shard_dir, slot, batch_size=33)))
            == sequences[slot:]
        ).all()
    assert not list(read_sequences(shard_dir, len(sequences)))
    for row in index[::97]:
        assert (shard_dir / shard_name(row.shard)).read_bytes()[row.byte_offset :][
            :128
        ] == sequences[row.slot].tobytes()


def test_interrupted_write_resumes_with_different_partitioning(
    cluster_like, vocabulary, written, tmp_path
):
    (tmp_path / shard_name(0)).write_bytes((written[0] / shard_name(0)).read_bytes())
    docs = make_df(cluster_like, ROWS[::-1]).repartition(5)
    write_token_shards(
        docs, vocabulary, str(tmp_path), **SMALL_SHARD_CONFIG | {"waves": 1}
    )
    expected, actual = (
        {path.name: path.read_bytes() for path in shard_dir.iterdir()}
        for shard_dir in (written[0], tmp_path)
    )
    assert expected == actual
    with pytest.raises(FileExistsError):
        write_token_shards(docs, vocabulary, str(tmp_path))


def test_corpus_round_trip(spark, corpus_dir, encoder, output):
    index = queries.training_order(spark, corpus_dir, output).collect()
    decoded = (
        (doc_id, encoder.decode(tokens))
        for doc_id, tokens in unpack_documents(output, index)
    )
    assert row_multiset(decoded) == row_multiset(
        (doc_id, text or "") for doc_id, text in read_rows(corpus_dir)
    )
