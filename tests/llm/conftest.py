import pytest


@pytest.fixture
def made_up_docs(spark):
    """Invented texts with nulls, blanks, repeated rows and columns that operators do not know."""
    long = " ".join(f"word{i} tells{i % 7}" for i in range(400))
    rows = [
        (1, long, "a", 0),
        (2, long + " and one more end", "a", 0),
        (2, long + " and one more end", "a", 0),
        (3, None, "b", None),
        (4, "", None, 1),
        (5, " \n\t ", "b", 1),
        (6, "Tiny text.", "b", 1),
        (None, "no name but words " * 12, "c", 1),
        (7, "x" * 30_000, "c", 1),
        (8, "Été ß \U0001f642 " + long[:500], "c", 1),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, fingerprint int")
