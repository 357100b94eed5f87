import os

import pytest

from tests.llm.support import make_edge_case_documents, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"), make_edge_case_documents()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"), [])


@pytest.fixture(scope="session")
def realistic_corpus():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(params=["odd_corpus", "realistic_corpus", "empty_corpus"])
def corpus(request):
    """Parametrize a test over the edge-case, realistic and empty corpus folders."""
    return request.getfixturevalue(request.param)
