"""Tests that skewed buckets are processed in bounded memory."""

from __future__ import annotations

import numpy as np

from beatbook.llm.packing import combine_incrementally, rebatch


def test_rebatch_yields_every_record_once_in_order():
    chunks = (
        {"value": values} for values in np.split(np.arange(20), [0, 3, 4, 12, 13])
    )
    assert [batch["value"].tolist() for batch in rebatch(chunks, 8)] == [
        list(range(12)),
        list(range(12, 20)),
    ]


def test_combine_incrementally_does_not_accumulate_duplicates():
    buffer_sizes = []

    def deduplicate(records):
        buffer_sizes.append(len(records["value"]))
        return {"value": np.unique(records["value"])}

    assert combine_incrementally(
        ({"value": np.arange(5)} for _ in range(1000)), deduplicate, 20
    )["value"].tolist() == [0, 1, 2, 3, 4]
    assert max(buffer_sizes) == 25
