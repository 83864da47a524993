import pytest


@pytest.fixture
def without_broadcasts(monkeypatch: pytest.MonkeyPatch) -> None:
    """Set the broadcast row-count threshold to zero to simulate a large corpus."""
    monkeypatch.setattr("rowtide.operators.skew.MAX_BROADCAST_ROWS", 0)
