"""Shared fixtures for the corpus tests."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest

from bondmill.session import temporary_settings


@pytest.fixture
def tiny_batches(spark, as_if_large) -> Iterator[None]:
    """Use small Arrow batches and uncoalesced partitions so that groups cross their boundaries."""
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}
    ):
        yield


@pytest.fixture(scope="session")
def vocabularies() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "Set TOKENIZER_DIR to the folder that holds the vocabulary files",
            pytrace=False,
        )
    return Path(os.environ["TOKENIZER_DIR"])
