"""Small made-up corpora for the tests of the corpus operators."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, start string, shard string"


def documents(spark, texts, first=1):
    """A table of texts; two extra columns carry names that operators use themselves."""
    rows = [(i, t, "en", f"s{i % 3}", "x", "y") for i, t in enumerate(texts, first)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed, words=120, vocabulary=400):
    """Random words; equal seeds give equal texts."""
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(words))


# texts at the edges of what operators accept; "very long" has 30,000 words
ODD = [None, "", " \n\t ", "one", "a b c", "é ü ñ", "same text twice", "same text twice",
       "!!! ### ...", "x" * 5000, " ".join(["of"] * 30_000), "\u0000 \U0001F600 end"]
