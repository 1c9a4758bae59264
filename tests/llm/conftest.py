import pyarrow.parquet as pq
import pytest

from clientela.llm import corpus
from tests.support import settings


@pytest.fixture(scope="session")
def sample_dir(samples):
    return f"{samples}/sf0.01"


@pytest.fixture(scope="session")
def sample(sample_dir):
    table_names = "documents", "labels", "benchmark", "pages"
    return {name: pq.read_table(f"{sample_dir}/{name}.parquet") for name in table_names}


@pytest.fixture(scope="session")
def sample_rows(sample):
    return list(
        zip(*sample["documents"].select(["doc_id", "text"]).to_pydict().values())
    )


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force the large-table code paths by disabling broadcasts and partition coalescing."""
    monkeypatch.setattr(corpus, "BROADCAST_RECORDS", -1)
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, large_table_conf):
        yield
