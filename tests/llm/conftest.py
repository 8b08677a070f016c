import pytest

from tests.llm.support import write_corpus
from tests.support.archives import read_rows


@pytest.fixture(scope="session")
def sample_texts(sample_dir) -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(spark, tmp_path_factory.mktemp("empty-corpus"))
