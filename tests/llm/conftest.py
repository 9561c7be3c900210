"""Fixtures for the corpus operators."""

import pytest

from spinney.llm import blocks, components, exchange
from spinney.llm.queries import load_default_tokenizer


@pytest.fixture
def many_blocks(monkeypatch):
    """Split even a small corpus into enough blocks to force a multi-hop shuffle."""
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 12_000)
    monkeypatch.setattr(exchange, "FAN_OUT", 6)


@pytest.fixture
def large_graphs(monkeypatch):
    """Treat all but tiny graphs as too large for one task."""
    monkeypatch.setattr(components, "TASK_EDGES", 40)


@pytest.fixture(scope="session")
def tokenizer():
    return load_default_tokenizer()
