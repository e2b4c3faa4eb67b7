"""Small corpora that the tests build; all text in them is made up."""

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, schema=DOCUMENTS):
    """A documents table from a list of texts, or of (doc_id, text) pairs."""
    rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame([(i, t, "en", f"src{(i or 0) % 2}", None if t is None else len(t)) for i, t in rows], schema)
