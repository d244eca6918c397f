"""Fixtures for the corpus tests."""

import pytest

from servocast.llm import shuffles


@pytest.fixture
def without_broadcasts(monkeypatch):
    """Force every join to use the code path for tables too large to broadcast."""
    monkeypatch.setattr(shuffles, "MAX_BROADCAST_ROWS", 0)
