import pytest

from comeback.llm import census

AQE_COALESCE_KEY = "spark.sql.adaptive.coalescePartitions.enabled"


@pytest.fixture
def many_partitions(spark, monkeypatch):
    """Simulate a large corpus by splitting small inputs across many range partitions, blocks and buckets."""
    monkeypatch.setattr(census, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(census, "BUCKET_BYTES", 30_000)
    spark.conf.set(AQE_COALESCE_KEY, "false")
    yield
    spark.conf.unset(AQE_COALESCE_KEY)
