"""Test Arrow rebatching and compare vectorized word splitting with a pure Python reference."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import lower_ascii, split_words
from winledger.llm.batches import Words, rebatch_by_bytes

TEXTS = st.lists(st.text("aZé😀 \t\n\r\x0b\x0c\x1c \x00", max_size=30), max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_word_splitting_matches_regex_reference(texts):
    words = Words.of(pa.array(["skipped", *texts])[1:], lower=True)
    expected = [split_words(lower_ascii(text)) for text in texts]
    codes, vocabulary = words.encoded()
    assert words.counts.tolist() == list(map(len, expected))
    assert [word.decode() for word in vocabulary.take(codes).to_pylist()] == sum(
        expected, []
    )
    assert (
        len(set(zip(codes, words.hashes())))
        == len(np.unique(words.hashes()))
        == len(vocabulary)
    )


def test_rebatching_is_independent_of_input_batch_size():
    table = pa.table(
        {"text": [b"x" * size for size in [0, 5_000, 10, 700, 700, 0, 0, 0, 0, 0, 3]]}
    )
    sizes = [
        [batch.num_rows for batch in rebatch_by_bytes(table.to_batches(n_rows), 1_000)]
        for n_rows in (1, 4, 100)
    ]
    assert sizes == [[2, 2, 2, 4, 1]] * 3
