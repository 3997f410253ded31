import pytest

LONG = " ".join(f"word{k % 977} filler{k % 313}" for k in range(30_000))


@pytest.fixture(scope="session")
def odd_texts():
    """Texts made up for tests: null, empty, blank, short, very long, repeated, and with unusual characters."""
    return [
        None, "", "   ", "\n\t ", "one", "One", "one two", "a b c d e f g h i j k l", "a b c d e f g h i j k l",
        LONG, LONG + " end", "Ünï cödé Ⅷ 日本語 テキスト", "tab\tand\r\nline end", "x" * 5000, "no-break\x00nul",
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """Documents with the odd texts, and columns whose names operators use inside."""
    rows = [(k, text, None, "made up", k, True, "x") for k, text in enumerate(odd_texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n long, kept boolean, bucket string")
