"""Corpus directory fixtures for table-level query tests."""

from __future__ import annotations

import pyarrow as pa
import pytest

from tests.llm.support import (
    make_edge_case_documents,
    generate_text,
    to_arrow_table,
    write_corpus,
)


def _write_test_corpus(
    output_dir, docs, benchmark_items, labels, pages, vectors
) -> str:
    return write_corpus(
        output_dir,
        documents=to_arrow_table(docs, doc_id=pa.int64(), text=pa.string()),
        benchmark=to_arrow_table(benchmark_items, item_id=pa.int64(), text=pa.string()),
        labels=to_arrow_table(labels, doc_id=pa.int64(), quality=pa.int32()),
        pages=to_arrow_table(
            pages, page_id=pa.int64(), url=pa.string(), html=pa.string()
        ),
        embeddings=to_arrow_table(
            vectors, vec_id=pa.int64(), embedding=pa.list_(pa.float32())
        ),
    )


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    return _write_test_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        make_edge_case_documents(),
        [
            (1, generate_text(9)[:150]),
            (10, "WORD!"),
            (2, "word"),
            (3, None),
            (4, "?!"),
            (None, generate_text(12)),
        ],
        [(9, 1), (9, 1), (7, 1), (10, None), (None, 1), (8, 0), (99, 1)],
        [
            (1, None, None),
            (None, "", "<p>x"),
            (2, "http://a.test/", ""),
            (2, "http://a.test/", ""),
        ],
        [
            (0, [1.0, None, -1.0]),
            (100, None),
            (None, [1.0]),
            (1, []),
            (2, [float("nan")] * 9),
        ],
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return _write_test_corpus(
        tmp_path_factory.mktemp("empty_corpus"), [], [], [], [], []
    )
