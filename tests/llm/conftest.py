import pytest

from tests.llm import made_up


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    benchmark_texts = [made_up.generate_text("passage", 45), None, "", "One"]
    return made_up.write_data_dir(
        tmp_path_factory.mktemp("corpus"),
        made_up.make_edge_case_rows(),
        benchmark_texts,
    )


@pytest.fixture(params=["small_data", "odd_corpus"])
def corpus(request) -> str:
    """Parametrize over two data directories: the sample corpus and synthetic edge cases."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def texts(corpus) -> dict[int, str]:
    return made_up.get_texts_by_id(made_up.read_rows(corpus))
