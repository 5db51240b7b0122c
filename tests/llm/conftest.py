"""Shared fixtures, including the edge-case corpora that every operator must handle."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from stepledger.llm import placement
from stepledger.llm.byte_bpe import DEFAULT_TOKENIZER
from tests.llm.corpora import Row, make_edge_case_rows, create_documents_df

_CORPORA = {
    "awkward": make_edge_case_rows(),
    "wordless": [(1, None), (2, ""), (3, " ")],
    "empty": [],
}


@pytest.fixture(params=_CORPORA)
def rows(request: pytest.FixtureRequest) -> list[Row]:
    return _CORPORA[request.param]


@pytest.fixture
def documents(spark: SparkSession, rows: list[Row]) -> DataFrame:
    return create_documents_df(spark, rows)


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )


@pytest.fixture
def no_broadcasts(monkeypatch: pytest.MonkeyPatch) -> None:
    """Disable broadcasting to exercise the join strategy used for large corpora."""
    monkeypatch.setattr(placement, "BROADCAST_ITEMS", -1)
