import pyarrow.parquet as pq
import pytest

from faultsift.llm.tokens import Encoder


@pytest.fixture(scope="session")
def corpus(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def documents(corpus) -> list[dict]:
    return pq.read_table(f"{corpus}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def encoder() -> Encoder:
    return Encoder()
