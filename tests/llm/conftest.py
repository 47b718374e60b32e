import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string, component string"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a table of documents from (doc_id, text), with columns whose names operators also use."""
    def build(rows):
        return spark.createDataFrame(
            [(i, t, None, "web", len(t or ""), "own", None) for i, t in rows], SCHEMA).repartition(3)

    return build


@pytest.fixture(scope="session")
def odd_texts():
    """Invented texts: null, empty, blank, one word, repeated, long, and long without a break."""
    long = " ".join(f"word{i % 97} and {i}" for i in range(3000))
    passage = " ".join(f"shared{i}" for i in range(80))
    return [
        (1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "é " * 30), (6, passage), (7, f"before {passage} after"),
        (8, f"Ünrelated start {passage}"), (9, long), (10, long), (11, long.replace("word5 ", "changed ")),
        (12, "x" * 3000), (13, "ab" * 1500), (14, f"{passage} {passage}"), (15, passage),
    ]
