"""Fixtures for the sample corpora."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def small_corpus():
    """200 documents, small enough for an all-pairs comparison of their lines."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_corpus():
    """1,000 documents, with pages, embeddings, labels and a benchmark."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_corpus():
    """10,000 documents, with enough labels to evaluate a classifier."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
