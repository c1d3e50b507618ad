"""Round-trip tests for token shards and their perfect hash index."""

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tallyhouse.errors import OutputExistsError
from tallyhouse.llm.perfect_hash import PerfectHash
from tallyhouse.llm.token_store import TokenStore, write_token_store
from tallyhouse.llm.tokenization import Vocabulary
from tests.llm.brute_force import encode_text
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    generate_text,
    with_conflicting_columns,
)
from tests.support.comparison import assert_same_rows

TOKENIZER_FILE = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(TOKENIZER_FILE, 2)


@pytest.mark.parametrize("count", [0, 1, 2, 33, 100_000])
def test_perfect_hash_is_minimal_and_compact(count):
    keys = np.arange(count, dtype=np.uint64) << 20
    perfect_hash = PerfectHash.of(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert 8 * perfect_hash.words.nbytes <= 4 * count + 256


def test_round_trip_in_key_order(spark, table, tmp_path, vocabulary):
    rows = [
        *EDGE_CASE_TEXTS,
        *((3 * n, generate_text(n, n % 40)) for n in range(400, 10, -1)),
    ]
    documents = with_conflicting_columns(table(TEXTS_SCHEMA, rows))
    store_dir = tmp_path / "a store"
    write_token_store(documents, str(store_dir), vocabulary, documents_per_shard=30)
    # Simulate an orphaned file left by a failed task attempt.
    (store_dir / "shard-00000-lost.ids").write_bytes(b"\x01")
    store = TokenStore.open(spark, str(store_dir))

    def sort_key(row):
        signed_hash = xxh64_intdigest((row[1] or "").encode(), 42) ^ 2**63
        return row[0] is not None, row[0], signed_hash

    expected, all_ids = [], []
    for key, text in sorted(rows, key=sort_key):
        ids = encode_text(TOKENIZER_FILE, text, 2)
        expected.append((key, len(all_ids), len(ids), np.array(ids, "<u4").tobytes()))
        all_ids += ids
        assert ids in [stored_ids.tolist() for stored_ids in store.get(key)]
    shard_bytes = b"".join(
        (store_dir / f"{shard.name}.ids").read_bytes() for shard in store.shards
    )
    assert len(store.shards) > 10 and shard_bytes == np.array(all_ids, "<u2").tobytes()

    missing_keys = [-(2**63), *range(301, 1200, 3), 2**63 - 1]
    assert not any(map(store.get, missing_keys))
    keys_df = documents.select("doc_id").union(table("doc_id long", zip(missing_keys)))
    assert_same_rows(store.fetch(keys_df), expected)
    expected_even = [row for row in expected if row[0] and row[0] % 2 == 0]
    assert_same_rows(store.fetch(keys_df.where("doc_id % 2 = 0")), expected_even)


def test_hot_key_is_split_across_shards_and_fully_retrieved(
    spark, tmp_path, vocabulary
):
    documents = spark.range(24_000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 5000, id) AS doc_id", "'Again' AS text"
    )
    store = write_token_store(documents, str(tmp_path), vocabulary)
    assert max(shard.documents for shard in store.shards) < 8_000
    assert (len(store.get(5000)), len(store.get(5001))) == (12_000, 1)
    num_tokens = len(encode_text(TOKENIZER_FILE, "Again", 2))
    offsets_df = store.fetch(documents.select("doc_id")).select("start")
    assert_same_rows(offsets_df, zip(range(0, 24_000 * num_tokens, num_tokens)))


def test_supports_string_keys_and_rejects_overwrite(table, tmp_path, vocabulary):
    rows = [(key, f"text of {key}") for key in ("", "b", "a", "é", "日本", 'q"\\')]
    documents = table("name string, text string", rows)
    store = write_token_store(documents, str(tmp_path), vocabulary, id_column="name")
    assert [store.get(key)[0].tolist() for key, _ in rows] == [
        encode_text(TOKENIZER_FILE, text, 2) for _, text in rows
    ]
    with pytest.raises(OutputExistsError):
        write_token_store(documents, str(tmp_path), vocabulary, id_column="name")


def test_empty_store_returns_no_results(
    no_documents, odd_documents, tmp_path, vocabulary
):
    store = write_token_store(no_documents, str(tmp_path), vocabulary)
    assert store.get(1) == store.fetch(odd_documents.select("doc_id")).collect() == []
