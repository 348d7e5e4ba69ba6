"""Small documents invented for the tests, odd ones included."""

DOCUMENTS = [
    (1, "The river is wide, isn't it?\n\nWe'll cross it 12 times."),
    (2, None),
    (3, ""),
    (4, "  leading, trailing and   inner blanks \t\n "),
    (5, "Übermut tut selten gut — 漢字 und 😀, ÇA VA?"),
    (6, "a" * 5000 + " '" * 300),
    (7, "long text " * 30_000),
    (7, "The river is wide, isn't it?\n\nWe'll cross it 12 times."),
    (None, "no id <|endoftext|> </s> <0x41>"),
]


def documents(spark, rows=None):
    """The rows with columns that clash with names the operators use."""
    rows = DOCUMENTS if rows is None else rows
    return spark.createDataFrame([(i, t, 5, "x", b"y", 1.5) for i, t in rows],
                                 "doc_id long, text string, n_tokens int, id string, ids binary, size double")
