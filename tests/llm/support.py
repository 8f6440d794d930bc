"""Small document tables for the tests of this folder."""

import os
import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def data_folder(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def frame(spark, texts, first_id=0):
    """A documents table of the given texts, with ids from ``first_id`` on."""
    rows = [(i, t, None if i % 5 == 0 else "en", "made up", None if t is None else len(t)) for i, t in enumerate(texts, first_id)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts():
    """Texts made up for the tests: null, empty, blank, very long, repeated, and with characters of many kinds."""
    rng = random.Random(3)
    long_text = " ".join(rng.choice("alpha beta gamma delta epsilon zeta".split()) + str(rng.randrange(50)) for _ in range(20_000))
    return [None, "", " \n\t ", "word", "two words", "Ünï cödé 漢字 😀 naïve", "a\x0bb\x0cc\rd", "no\xa0break   wide", long_text, long_text, "word", "!!! ??? ...", "12345"]
