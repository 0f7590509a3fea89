"""Small made-up documents for the corpus operators."""

import pytest
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, hash string, copies int"
EN = "the river runs past the old mill and the children watch the boats go by in the evening"
FR = "la rivière coule près du vieux moulin et les enfants regardent passer les bateaux le soir"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, empty, repeated and very long texts, and columns with names that operators use."""
    rows = [(i, f"{EN} {i} {i * 7} end\nshared line of this very small test corpus", "en", "a", 1, "x", 9) for i in range(20)]
    rows += [(100 + i, f"{FR} {i} {i * 5} fin", "fr", "b", 1, "x", 9) for i in range(20)]
    rows += [(200, None, "en", "a", None, None, None), (201, "", None, None, 0, None, None), (202, " \n\t ", "en", "a", 3, None, None),
             (203, "12 34 !!", "en", "a", 8, None, None), (None, EN, "en", "b", 1, None, None), (None, None, None, None, None, None, None)]
    rows += [(300, EN + " again", "en", "b", 1, "x", 9)] * 3 + [(301, "word " * 40_000 + "é" * 70, "en", None, 1, "x", 9)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where(F.lit(False))
