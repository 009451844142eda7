"""Fixture that loads the sample documents as Python tuples."""

import pyarrow.parquet as pq
import pytest

from tests.llm.support import Document
from tests.support import collect_tuples


@pytest.fixture(scope="session")
def sample_documents(sample: str) -> list[Document]:
    return collect_tuples(
        pq.read_table(f"{sample}/documents.parquet", columns=["doc_id", "text"])
    )
