"""Fixtures for edge-case and empty corpus directories."""

import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory):
    texts = [
        *EDGE_CASE_TEXTS,
        *(f" {'Menu' if n % 2 else 'MENU'}\r\n\nown line {n}\nmenu" for n in range(10)),
    ]
    vectors = [
        None,
        [0.5, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [0.0, 0.0],
        *[[0.25, -0.001]] * 8,
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=[
            {"doc_id": n - 3, "text": text, "source": [None, "a", "é"][n % 3]}
            for n, text in enumerate(texts)
        ],
        labels=[
            {
                "doc_id": n,
                "quality": [None, 0, 1][n % 3],
                "toxic": [0, 1, None, 7][n % 4],
            }
            for n in range(40)
        ],
        embeddings=[
            {"vec_id": 25 * n - 50, "embedding": vector}
            for n, vector in enumerate(vectors)
        ],
        conversations=[
            {"conv_id": 1},
            {"conv_id": 1, "role": "assistant"},
            {"role": "assistant", "text": "hi"},
        ],
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))
