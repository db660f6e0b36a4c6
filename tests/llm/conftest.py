import os
from pathlib import Path

import pytest

from staycast.llm import recipe
from tests.llm.samples import write_edge_case_corpus


@pytest.fixture(scope="session")
def odd_corpus(medium_dir, tmp_path_factory) -> str:
    """Path to a copy of the medium sample's corpus tables with handwritten edge cases added."""
    corpus_dir = tmp_path_factory.mktemp("odd-corpus")
    write_edge_case_corpus(Path(medium_dir), corpus_dir)
    return str(corpus_dir)


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], recipe.TOKENIZER_FILE)
