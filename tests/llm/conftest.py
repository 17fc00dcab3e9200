"""Fixtures for the corpus operators."""

import pytest

from sellerlake.llm import corpus, near_dedup, stars
from sellerlake.operators import joins


@pytest.fixture(params=["small", "large"])
def any_scale(request, monkeypatch):
    """Run a test twice: with defaults, and with broadcasts disabled and low thresholds that force skew handling."""
    if request.param == "large":
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(corpus, "CROWD_ROWS", 4)
        monkeypatch.setattr(corpus, "SLICE_PAIRS", 3)
        monkeypatch.setattr(stars, "BLOCK_MEMBERS", 6)
        monkeypatch.setattr(near_dedup, "_LINKS_AT_ONCE", 40)
