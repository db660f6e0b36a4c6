import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from staycast.llm import cutting_stock, packing, queries
from staycast.llm.tokens import TextEncoder
from tests.llm.samples import documents, generate_text, read_rows


def reference_token_ids(
    tokenizer_path: str, texts: list[str | None]
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    tokenizer.encode_special_tokens = True
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_cache_preserves_token_ids(tokenizer_file, name):
    tokenizer_path = Path(tokenizer_file).with_name(name)
    rng = random.Random(0)
    fragments = [
        *"   \n\n\t\r\x0b\x1c\x7f\x85\xa0 　 ﻿abs9'.,!é€😀",
        "'ll",
        "<|endoftext|>",
    ]
    encoder = TextEncoder(tokenizer_path.read_text("utf-8"))
    for _ in range(2):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(4_000)
        ]
        ids, counts = encoder.encode(pa.array(texts))
        actual = [part.tolist() for part in np.split(ids, counts.cumsum()[:-1])]
        assert actual == reference_token_ids(tokenizer_path, texts)


def test_knapsack():
    prices = np.array([0, 0, 0, 0.4, 0, 0.7, 0, 0, 0, 0, 0])
    expected = [0, 0, 0, 0.4, 0.4, 0.7, 0.8, 0.8, 1.1, 1.2, 1.4]
    assert cutting_stock.knapsack(prices, np.array([3, 5])) == pytest.approx(expected)


@pytest.mark.parametrize(
    ("low", "high"), [(1, 128), (33, 63), (1, 5), (65, 128), (128, 128)]
)
@pytest.mark.parametrize("scale", [1, 10**9])
def test_plan_bins_meets_demand_and_approaches_lower_bound(low, high, scale):
    lengths = np.random.default_rng(low).integers(low, high + 1, 3_000)
    demand = np.bincount(lengths, minlength=129) * scale
    plan = cutting_stock.plan_bins(demand)
    packed_counts = np.zeros_like(demand)
    for pattern, n_bins in plan.items():
        assert sum(pattern) <= 128
        np.add.at(packed_counts, list(pattern), n_bins)
    lower_bound = cutting_stock.solve_relaxation(demand).lower_bound
    assert (packed_counts == demand).all()
    assert (
        lower_bound * (1 - 1e-9)
        <= plan.total()
        <= 1.02 * max(lower_bound, demand[65:].sum()) + 1
    )


def test_plan_bins_outperforms_best_fit_decreasing():
    """Use the known worst case for best-fit decreasing: 11/9 of the optimal bin count."""
    demand = np.zeros(101, int)
    demand[[51, 27, 26, 23]] = [600, 600, 600, 1_200]
    assert cutting_stock.plan_bins(demand).total() <= 901


def test_query_splits_documents_and_packs_all_tokens(spark, odd_corpus, tokenizer_file):
    docs = read_rows(odd_corpus, "documents")
    expected = []
    for doc, ids in zip(
        docs, reference_token_ids(tokenizer_file, [doc["text"] for doc in docs])
    ):
        ids = np.array([*ids, 2], "<u4")
        boundaries = [0, *reversed(range(len(ids), 0, -1024))]
        for piece, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            expected.append(
                (doc["doc_id"], piece, start, end - start, zlib.crc32(ids[start:end]))
            )
    rows = queries.packed_sequences(spark, odd_corpus).collect()
    sequence_lengths = Counter()
    assert sorted(row[:5] for row in rows) == sorted(expected)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= 1024
    assert len(sequence_lengths) <= 1.005 * sequence_lengths.total() / 1024


def test_assembled_sequences_preserve_document_tokens(spark, tokenizer_file):
    texts = [generate_text(1), generate_text(2, 1), generate_text(2, 1), None, "x"]
    pieces_df = packing.tokenize_and_split(
        documents(spark, texts, [1, 2, 2, 3, None]), tokenizer_file, 7, 32
    )
    tokens_by_doc = defaultdict(list)
    for row in packing.assemble_sequences(packing.pack_pieces(pieces_df, 32)).collect():
        ids = np.frombuffer(row.ids, "<u4")
        assert len(ids) <= 32
        for doc_id, part in zip(row.doc_ids, np.split(ids, row.offsets[1:])):
            tokens_by_doc[doc_id] += part.tolist()
    first_ids, second_ids, _, empty_ids, short_ids = (
        [*ids, 7] for ids in reference_token_ids(tokenizer_file, texts)
    )
    assert sorted(tokens_by_doc.pop(1)) == sorted(first_ids)
    assert {doc_id: sorted(ids) for doc_id, ids in tokens_by_doc.items()} == {
        2: sorted(second_ids * 2),
        3: empty_ids,
        None: sorted(short_ids),
    }


def test_pack_pieces_preserves_map_columns(spark):
    columns = "id AS doc_id", "0 AS piece", "4L AS length", "map('id', id) AS metadata"
    packed_rows = packing.pack_pieces(
        spark.range(6).selectExpr(*columns), sequence_length=8
    ).collect()
    assert all(row.metadata == {"id": row.doc_id} for row in packed_rows)
    positions = sorted((row.sequence_id, row.offset) for row in packed_rows)
    assert positions == [
        (sequence_id, offset) for sequence_id in range(3) for offset in (0, 4)
    ]
