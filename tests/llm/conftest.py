"""Fixtures that exercise large-scale code paths with small test corpora."""

import pytest

from draftlens.operators import skew


@pytest.fixture
def as_if_large(configure, monkeypatch):
    """Disable broadcast joins and lower the hot key threshold to 20 rows."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(skew, "HOT_ROWS", 20)
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
