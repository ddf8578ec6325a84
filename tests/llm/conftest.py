import pytest

from clipstat.llm.storage import Workspace

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def work(spark):
    return Workspace(spark, "test")


@pytest.fixture()
def docs(spark):
    """Builds a documents table from texts; ids count from 0."""
    def build(texts, first=0):
        rows = [(first + i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, DOCS)
    return build


@pytest.fixture(scope="session")
def prose():
    """Made-up prose: ``prose(seed, words)``."""
    import random

    def write(seed, words):
        pick = random.Random(seed)
        return " ".join("".join(pick.choice("abcdefghij") for _ in range(pick.randint(2, 7))) for _ in range(words))
    return write
