import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, line int"


@pytest.fixture(scope="session")
def texts():
    """Made-up prose: some copies, near copies, an empty text, a null and a long text."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéghilmnorstu", k=rng.randint(2, 9))) for _ in range(400)]
    found = [" ".join(rng.choices(words, k=rng.randint(20, 90))) for _ in range(60)]
    found += found[:6] + [found[7] + " added", found[8].replace(" ", "\n", 3), "", None, "one", "x" * 3000, " ".join(rng.choices(words, k=9000))]
    return found


@pytest.fixture(scope="session")
def docs(spark, texts):
    """Those texts as documents, with a repeated row, null sources and columns named like the operators' own."""
    rows = [(3 * i + 1, t, None, None if i % 7 == 0 else f"s{i % 4}", None, "size", i) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[2]], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
