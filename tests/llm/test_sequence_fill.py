"""Few sequences for whole documents: every piece placed once, and hardly more sequences than tokens demand."""

import os
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from larder.llm.queries import filled_sequences
from larder.llm.sequence_fill import LengthSums, fill_sequences, plan, token_pieces

TOKENIZER = "word_bpe_49k.json"


def check_layout(rows, size):
    """Rows (length, sequence, offset) stand side by side from 0; returns how many sequences there are."""
    ends = Counter()
    for length, sequence, offset in sorted(rows, key=lambda r: r[1:]):
        assert offset == ends[sequence]
        ends[sequence] += length
    assert max(ends.values(), default=0) <= size and sorted(ends) == list(range(len(ends)))
    return len(ends)


def test_sums_are_found_while_lengths_last():
    left = np.zeros(40, np.int64)
    left[[3, 5, 8, 13]] = 1, 2, 1, 1
    sums = LengthSums(left)
    items = [3, 5, 5, 8, 13]
    for total in range(1, 40):
        possible = any(sum(c) == total for n in (1, 2, 3) for c in combinations(items, n))
        found = sums.exact(total)
        assert (sum(found) == total and not Counter(found) - Counter(items)) if found else not possible
    left[8] = 0
    assert sums.exact(8) == (5, 3) and sums.exact(11) == ()


@pytest.mark.parametrize("lengths", [
    [], [1] * 50, [20] * 3, [11] * 7, *[random.Random(n).choices(range(1, 21), k=60 * n) for n in range(1, 5)]])
def test_plan_places_every_length(spark, lengths):
    df = spark.createDataFrame([(n, length, "x") for n, length in enumerate(lengths)], "id long, length long, offset string")
    placed = fill_sequences(df.repartition(3), 20).collect()
    assert sorted((r["id"], r["length"]) for r in placed) == list(enumerate(lengths))
    used = check_layout([(r["length"], r["sequence_id"], r["offset"]) for r in placed], 20)
    assert used <= max(-(-sum(lengths) // 20), sum(2 * length > 20 for length in lengths)) * 1.1 + 1


def test_a_plan_does_not_grow_with_the_collection():
    rows = plan({length: 1 + 10**9 // length for length in range(1, 4097)}, 4096)
    assert len(rows) < 20_000
    tokens = sum(length * (1 + 10**9 // length) for length in range(1, 4097))
    assert (rows[:, 3] + rows[:, 2]).max() <= 1.0001 * tokens / 4096


def test_lengths_out_of_range_are_refused(spark):
    for length in (0, 21, None):
        with pytest.raises(ValueError):
            fill_sequences(spark.createDataFrame([(length,)], "length long"), 20)


def test_only_long_documents_are_cut(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    texts = [None, "", "one two three", "word " * 25, "word " * 25]
    df = spark.createDataFrame([(n, t) for n, t in enumerate(texts)] + [(None, "x")], "doc_id long, text string")
    found = sorted(((r["doc_id"], r["piece"], r["start"], r["length"]) for r in token_pieces(df, path, 10).collect()), key=str)
    assert found == sorted([(0, 0, 0, 1), (1, 0, 0, 1), (2, 0, 0, 4), *[(n, k, 10 * k, min(10, 26 - 10 * k)) for n in (3, 4) for k in range(3)],
                            (None, 0, 0, 2)], key=str)


def test_documents_fill_few_sequences(spark, sf001):
    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    encoder.encode_special_tokens = True
    pieces = filled_sequences(spark, sf001).collect()
    expected = []
    for doc in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect():
        ids = np.array([*encoder.encode(doc["text"] or "", add_special_tokens=False).ids, 1], "<u4")
        expected += [(doc["doc_id"], k // 4096, k, len(ids[k:k + 4096]), zlib.crc32(ids[k:k + 4096].tobytes())) for k in range(0, len(ids), 4096)]
    assert sorted(tuple(p)[:5] for p in pieces) == sorted(expected)
    used = check_layout([(p["length"], p["sequence_id"], p["offset"]) for p in pieces], 4096)
    assert used <= -(-sum(p["length"] for p in pieces) // 4096) + 1
