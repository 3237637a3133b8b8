"""Tests for the text blocks, word tokenisation and hash index shared by all operators."""

import numpy as np
import pyarrow as pa

from quayside.llm.arrays import KeyIndex
from quayside.llm.texts import TextBlock, block_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, prose


def test_words_and_hashes_are_consistent_across_blocks():
    texts = (
        [prose(40, seed) for seed in range(30)]
        + EDGE_CASE_TEXTS
        + [prose(900, 30), "x" * 9 + " " + "x" * 17, "X" * 17]
    )
    batch, actual = pa.array(texts), []
    blocks = [TextBlock(batch[row_slice]) for row_slice in block_rows(batch, 1000)]
    assert len(blocks) > 5 and all(
        len(block.data) <= 1000 or len(block) == 1 for block in blocks
    )
    for words in (block.lower().words() for block in blocks):
        pairs = list(zip(words.strings().cast(pa.binary()).to_pylist(), words.hashes()))
        actual += [
            pairs[start:stop] for start, stop in zip(words.offsets, words.offsets[1:])
        ]
    assert [[word for word, _ in pairs] for pairs in actual] == [
        (text or "").encode().lower().split() for text in texts
    ]

    distinct_pairs = {pair for pairs in actual for pair in pairs}
    assert (
        len(distinct_pairs)
        == len({word for word, _ in distinct_pairs})
        == len({word_hash for _, word_hash in distinct_pairs})
    )


def test_key_index_returns_position_or_minus_one_if_missing():
    keys = np.random.default_rng(0).permutation(np.arange(-5000, 5000) << 40)
    assert KeyIndex(keys[:6000]).find(keys).tolist() == [*range(6000), *[-1] * 4000]
    assert KeyIndex(keys[:0]).find(np.array([0, 1])).tolist() == [-1, -1]
