"""Shared fixtures for corpus data directories."""

import pytest

from tests.llm.samples import make_edge_case_documents, generate_text, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    page = f"<p>{generate_text(7)}</p>\r\n\r\nWARC/1.1\r\n"
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"),
        documents=make_edge_case_documents(),
        benchmark=[
            (10, generate_text(1, 25)),
            (9, generate_text(1, 12)),
            (9, "ONE!"),
            (None, "345"),
            (3, None),
        ],
        labels=[
            (1, 1),
            (1, 1),
            (2, 1),
            (4, 0),
            (4, 1),
            (5, None),
            (None, 1),
            (10, 1),
            (99, 0),
        ],
        pages=[
            (5, "http://a.example/", page),
            (5, "http://a.example/", page),
            (7, "http://b.example/ä b\r\nWARC-Type: resource", page),
            (None, None, page),
            (None, "", generate_text(8)),
            (8, None, None),
            (9, "http://c.example/", ""),
            *[
                (10 + n, "http://d.example/", "é" * 49 + "x" * (1 + n // 2))
                for n in range(4)
            ],
            (-3, "http://e.example/", generate_text(9, 200_000)),
            (0, "http://f.example/", page.upper()),
            (1, "http://f.example/", page.upper()),
        ],
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(params=["usual_tables", "odd_corpus", "empty_corpus"])
def corpus(request):
    return request.getfixturevalue(request.param)
