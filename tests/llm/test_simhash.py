import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from staycast.llm import queries, simhash
from staycast.llm.trie_join import find_hamming_links
from staycast.operators.sizing import local_table
from tests.llm import samples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    reference_connected_components,
)


def reference_simhash(text: str | None, shingle_size: int = 3) -> int:
    words = samples.split_words(samples.ascii_lower(text))
    shingles = [
        words[i : i + shingle_size]
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


@pytest.mark.parametrize("size", [1, 3, 5])
@pytest.mark.parametrize(
    "texts", [[*EDGE_CASE_TEXTS, generate_text(1), generate_text(2, 90)], [""], []]
)
def test_fingerprints_match_reference(texts, size):
    actual = simhash.fingerprints(pa.array(texts, pa.string()).fill_null(""), size)
    assert actual.view(np.uint64).tolist() == [
        reference_simhash(text, size) for text in texts
    ]


@pytest.mark.parametrize(
    ("distance", "keys_per_task"), [(3, 10_000), (3, 40), (0, 10_000), (6, 400)]
)
def test_trie_join_components_match_brute_force(spark, distance, keys_per_task):
    rng = random.Random(distance)

    def flip_bits(key: int, n_bits: int, bit_width: int = 64) -> int:
        return key ^ sum(1 << bit for bit in rng.sample(range(bit_width), n_bits))

    # Isolated pairs at and just above the Hamming threshold; many share a prefix to create skew.
    keys = [rng.getrandbits(64) for _ in range(200)] + [
        rng.getrandbits(44) for _ in range(200)
    ]
    keys += [
        flip_bits(key, distance + rng.randint(0, 1), rng.choice([48, 64]))
        for key in keys
    ]
    keys = np.array(sorted({*keys, 0, 2**64 - 1}), np.uint64).view(np.int64).tolist()
    expected_edges = [
        (a, b)
        for a, b in combinations(keys, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]
    edges_df = find_hamming_links(
        local_table(spark, zip(keys), "key long"), distance, keys_per_task
    )
    assert reference_connected_components(
        keys, edges_df.collect()
    ) == reference_connected_components(keys, expected_edges)


def test_query_matches_brute_force(spark, odd_corpus):
    fingerprints = {
        r["doc_id"]: reference_simhash(r["text"])
        for r in samples.read_rows(odd_corpus, "documents")
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    expected = [
        (n, f"{fingerprints[n]:016x}", root)
        for n, root in reference_connected_components(fingerprints, edges).items()
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    assert sorted(queries.simhash_groups(spark, odd_corpus).collect()) == sorted(
        expected
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    long_text = generate_text(3, 200)
    rows = [
        (5, long_text),
        (2, long_text + " more"),
        (None, long_text),
        (7, generate_text(4)),
        (7, generate_text(4)),
    ]
    rows += [(7, generate_text(5)), (None, generate_text(6)), (9, None), (8, " ")]
    docs_df = documents(
        spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    retained_indices = sorted(
        rows.index((row.doc_id, row.text)) for row in deduplicated_df.collect()
    )
    assert retained_indices == [1, 3, 5, 6, 8]
