"""Tables for tests of whole jobs."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(params=["sf0.001", "odd"])
def odd_or_small(request, sf0001):
    """A small set of tables, and one full of nulls and repeats where the data folder has it."""
    path = os.path.join(os.path.dirname(sf0001), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no tables in {path}")
    return path
