import pytest

from tallyloom.llm import staging


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Disable broadcast joins to simulate cluster-scale tables that are too large to broadcast."""
    monkeypatch.setattr(staging, "MAX_BROADCAST_ROWS", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
