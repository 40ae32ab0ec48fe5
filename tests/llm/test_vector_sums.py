"""Test that packed vectors round-trip losslessly for integers of any magnitude and sign."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from winledger.llm.vector_sums import SEGMENT_SIZE, encode_segments, unpacked


@settings(deadline=None, database=None, max_examples=300)
@given(
    arrays(
        st.sampled_from([np.uint8, np.uint32, np.int32, np.int64]), st.integers(0, 9)
    ),
    st.integers(0, 9),
)
def test_segment_encoding_round_trip(values, n_in_first_segment):
    vector = np.pad(values, (SEGMENT_SIZE - n_in_first_segment, 0))
    decoded = np.zeros(len(vector), np.int64)
    for row in (row for batch in encode_segments(vector) for row in batch.to_pylist()):
        decoded[row["segment"] * SEGMENT_SIZE :][:SEGMENT_SIZE] = unpacked(
            row["packed"]
        )
    assert np.array_equal(decoded, vector)
