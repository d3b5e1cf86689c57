import random

import pytest

#: Made-up rows with what real tables also hold: NULLs, empty and blank texts,
#: repeated rows, one very long text, and columns named like the operators' own.
WORDS = "the river runs past old stone houses where people sell bread and warm soup every day of winter".split()


def prose(n, seed=0):
    """Made-up sentences of ``n`` words, different for each seed."""
    out = [WORDS[(i * i + 3 * i * seed + seed) % len(WORDS)] + ("" if (i + seed) % 5 else str(i * seed)) for i in range(n)]
    return " ".join(w + "." if i % 9 == 8 else w for i, w in enumerate(out)) + "."


def varied(n, seed):
    """Made-up sentences with few repeated words."""
    draw = random.Random(seed)
    words = ["".join(draw.choice(["ra", "to", "mi", "len", "so", "ber", "ka", "dun"]) for _ in range(draw.randint(1, 4))) for _ in range(n)]
    return " ".join(w + "." if i % 9 == 8 else w for i, w in enumerate(words)) + "."


ROWS = [(1, varied(80, 1), "a"), (2, varied(80, 2), None), (3, None, "a"), (4, "", "b"), (5, " \n\t ", "b"),
        (6, varied(80, 1), "b"), (7, "café " * 30_000, "a"), (8, varied(80, 3), "a"), (8, varied(80, 3), "a"),
        (None, varied(60, 4), "a")]
SCHEMA = "doc_id long, text string, source string, kept string, name string, mix string, score double, node long"


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame([(*r, "x", None, "y", 0.5, 9) for r in ROWS], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
