import pytest

from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    DIRTY_DOCUMENTS,
    read_input_rows,
    write_corpus,
)


@pytest.fixture(scope="session")
def documents(data_root):
    """Return the input corpus plus edge-case and dirty rows, as (doc_id, text, lang, source, ...) tuples."""
    return (
        read_input_rows(data_root, "documents") + EDGE_CASE_DOCUMENTS + DIRTY_DOCUMENTS
    )


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory, data_root, documents):
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=documents,
        labels=read_input_rows(data_root, "labels"),
    )
