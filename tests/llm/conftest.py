import pytest

SCHEMA = "doc_id long, text string, source string, shard string, row int, key string"


@pytest.fixture(scope="session")
def corpus(spark):
    """Make documents from (doc_id, text, source), with extra columns named like the operators' own."""
    def make(rows):
        return spark.createDataFrame([(*r, "x", 1, None) for r in rows], SCHEMA).repartition(3)
    return make


#: Made-up rows: null, empty, blank, repeated and very long texts, a null id and a null source.
ODD = [(1, None, "a"), (2, "", "a"), (3, " \n\t ", None), (4, "one two three", "b"), (4, "one two three", "b"),
       (5, "word " * 30000, "b"), (None, "lost id with some words", "c"), (7, "é ü 漢字 <|endoftext|>", None)]


@pytest.fixture
def odd(corpus):
    return corpus(ODD)


@pytest.fixture
def empty(corpus):
    return corpus([])
