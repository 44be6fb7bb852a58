import pytest

from tillroll.llm import blocks


@pytest.fixture
def several_hops(monkeypatch):
    """Force the multi-hop block routing used when the shard count exceeds a single task's fan-out."""
    monkeypatch.setattr(blocks, "FAN_OUT", 2)
