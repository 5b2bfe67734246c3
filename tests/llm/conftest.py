import pytest

#: Made-up documents with odd rows: nulls, blanks, repeated rows, ties and a very long text.
ODD = [(4, "The quick brown fox", "en", "a"), (2, "The quick brown fox", "en", "b"), (7, None, None, None),
       (9, "", "de", "a"), (None, "no id", "en", "a"), (5, "x" * 300_000 + " end", "en", "a"),
       (5, "x" * 300_000 + " end", "en", "a"), (8, " \t\n ", "fr", "b"), (1, "Ünïcode — ‘quotes’ 😀 .", "de", None)]


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame([(*row, "clash", 1.0) for row in ODD],
                                 "doc_id long, text string, lang string, source string, shard string, row double")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
