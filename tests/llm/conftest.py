import pytest

SCHEMA = "doc_id long, text string, lang string, key string, row string, words string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (id, text) pairs, with columns named like ones the operators use inside."""

    def make(rows):
        return spark.createDataFrame([(i, t, "en", "k", "r", "w") for i, t in rows], SCHEMA).repartition(2)

    return make
