"""Small document tables for the corpus tests."""

SCHEMA = "doc_id long, text string, lang string, fingerprint string, spans string, source string, n_chars long"


def documents(spark, texts, langs=None):
    """One row per text, numbered from 0; the other columns clash with names that operators use inside."""
    langs = langs or [None] * len(texts)
    rows = [(i, text, lang, "x", None, "src", None) for i, (text, lang) in enumerate(zip(texts, langs))]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)
