import pytest

from tests.llm import corpus


@pytest.fixture(scope="session")
def awkward_corpus(tmp_path_factory) -> str:
    labels = [
        (8, 1),
        (9, 1),
        (9, 0),
        (9, 0),
        (10, None),
        (None, 1),
        (44, 0),
        (500, 1),
        (9999, 0),
    ]
    return corpus.write_corpus(
        tmp_path_factory.mktemp("awkward"), corpus.make_edge_case_rows(), labels
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return corpus.write_corpus(tmp_path_factory.mktemp("no-documents"), [])
