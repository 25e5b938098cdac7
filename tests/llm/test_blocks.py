from __future__ import annotations

import numpy as np
from hypothesis import given, strategies as st

from plandelta.llm.blocks import from_steps, to_steps


@given(st.lists(st.lists(st.one_of(st.integers(0, 300_000), st.sampled_from([0, 65_534, 65_535, 65_536, 131_070])), max_size=6), max_size=5))
def test_steps_lead_to_the_same_terms(documents):
    documents = [sorted(d) for d in documents]
    sizes = np.array([len(d) for d in documents], np.int64)
    steps, counts = to_steps(np.array(sum(documents, []), np.int64), sizes)
    places, owners = from_steps(steps, counts)
    assert len(counts) == len(documents) and sum(counts) == len(steps)
    assert [places[owners == i].tolist() for i in range(len(documents))] == documents
