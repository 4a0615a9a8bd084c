import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from quayside.llm.jobs import TOKENIZER_FILE, default_codec
from tests.llm.texts import EDGE_CASE_TEXTS
from tests.support import create_df

CONFLICTING_COLUMNS = [
    "score",
    "kept",
    "label",
    "count",
    "signature",
    "statistics",
    "row",
    "document",
    "a.b",
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Edge-case texts, a duplicate row, nulls, and columns that collide with operator columns."""
    rows = [
        (doc_id, text, "en", "web", 0) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        rows[-1],
        (None, None, None, None, None),
        (None, "a row without an id", None, None, 1),
    ]
    extra_fields = "".join(f", `{name}` string" for name in CONFLICTING_COLUMNS)
    schema = f"doc_id long, text string, lang string, source string, n_chars long{extra_fields}"
    return create_df(spark, schema, [(*row, *CONFLICTING_COLUMNS) for row in rows])


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)


@pytest.fixture(scope="session")
def no_labels(spark):
    return create_df(spark, "doc_id long, label int", [])


@pytest.fixture(scope="session")
def tokenizer_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE


@pytest.fixture(scope="session")
def tokenizer(tokenizer_file) -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_file))


@pytest.fixture(scope="session")
def codec(spark):
    return default_codec(spark)
