from __future__ import annotations

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_dir(data_dirs: dict[str, str]) -> str:
    return data_dirs["medium"]


@pytest.fixture(scope="session")
def sample(sample_dir: str) -> list[dict]:
    return (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )


@pytest.fixture(scope="session")
def sample_docs(sample: list[dict]) -> list[tuple]:
    return [(100 + row["doc_id"], row["text"]) for row in sample[:300]]
