"""Small tables for the corpus operator tests."""

ODD_TEXTS = [
    None, "", " ", "\n\t", "one", "One  two", "one two", "a b   c", "Größe ΣΑΣ İstanbul été",
    "it's  the   end\n \n  of  ", "é ́x", "\U0001f600 \U0001f468‍\U0001f469 ok", "0" * 3000, "na na " * 4000,
]


def docs(spark, texts, first=0, **extra):
    """A documents table made up for a test: ids count up from ``first``."""
    rows = [(first + i, t, "en", "made-up", len(t or ""), *extra.values()) for i, t in enumerate(texts)]
    names = "".join(f", {name} string" for name in extra)
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long" + names)
