import pytest

from tests.llm.corpus import make_edge_case_corpus, write_corpus


@pytest.fixture(scope="session", params=["sf0.01", "awkward", "empty"])
def corpus_dir(request, spark, tmp_path_factory):
    """Parametrize tests over three corpora: realistic, edge-case and empty."""
    if request.param == "sf0.01":
        return str(request.getfixturevalue("data_root") / request.param)
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        **(make_edge_case_corpus() if request.param == "awkward" else {})
    )
