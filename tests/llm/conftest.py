import random

import pytest



@pytest.fixture(scope="session")
def texts():
    """Texts made up for the tests: ordinary, null, empty, repeated, with control strings and very long."""
    pick = random.Random(5)
    words = ["river", "stone", "Lamp", "cloud,", "garden.", "über", "naïve", "two", "7", "it's", "end!"]
    some = lambda n: " ".join(pick.choice(words) for _ in range(n))
    passage = some(20)
    made = [some(pick.randint(1, 60)) for _ in range(60)]
    made += [made[3], made[3], made[4] + " more", passage, some(9) + passage + some(9), passage + some(5)]
    return [None, "", " \n\t", "<|endoftext|> x", "x" * 70_000, "🎈" * 40, some(30_000), *made, None]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with ids in no order and columns whose names operators use themselves."""
    rows = [((i * 37) % 1009, t, "en", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, part string, n_chars long").repartition(5).cache()


@pytest.fixture(scope="session")
def by_id(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


@pytest.fixture(scope="session")
def none(docs):
    return docs.limit(0)
