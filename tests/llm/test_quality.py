"""Memory that scoring the quality of texts takes."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from pitchside.llm import quality


def test_scoring_a_large_batch_takes_little_memory():
    batch = pa.record_batch({"text": [f"{i} made up words of document {i * i} " * 250 for i in range(900)]})
    model = quality.QualityModel(np.zeros(quality.BUCKETS, np.float32), 0.0)
    tracemalloc.start()
    try:
        scores = np.concatenate([part["score"].to_numpy() for part in quality.scored(model, batch, "text", "score")])
        assert tracemalloc.get_traced_memory()[1] < 200e6
    finally:
        tracemalloc.stop()
    assert scores.tolist() == [0.5] * len(batch)
