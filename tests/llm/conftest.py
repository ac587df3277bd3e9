"""Shared corpus and tokenizer fixtures."""

import base64
import os
from pathlib import Path

import pytest
import tiktoken

from ledgerspark.llm.vocabulary import DEFAULT_RANKS_FILE, SPLIT_PATTERN, Vocabulary
from tests.llm.texts import (
    SCHEMAS,
    edge_case_rows,
    generate_text,
    read_rows,
    write_corpus,
)


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory: pytest.TempPathFactory, sample_dir: str) -> str:
    """Write the sample corpus with edge-case rows appended to each table, and return its directory."""
    edge_cases = {
        "documents": [
            (doc_id and doc_id + 10**6, text) for doc_id, text in edge_case_rows()
        ],
        "labels": [
            (None, 1, 1),
            (10**6 + 1, None, None),
            (10**6 + 4, 1, 0),
            (10**6 + 4, 1, 0),
            (-5, 1, 1),
        ],
        "benchmark": [
            (None, generate_text("no id", 20)),
            (900, None),
            (901, "?!"),
            (902, "ONE"),
            (902, "ONE"),
            (10000, "one"),
        ],
    }
    tables = {
        name: read_rows(sample_dir, name, columns) + edge_cases[name]
        for name, columns in SCHEMAS.items()
    }
    return write_corpus(tmp_path_factory.mktemp("corpus"), **tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture(scope="session")
def encoder() -> tiktoken.Encoding:
    """Return an independent reference encoder (tiktoken) built from the same merge ranks."""
    lines = (
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
