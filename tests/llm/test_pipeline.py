"""The whole way from documents to training sequences, over documents made up for the test."""

import random

import pytest

from filmtally.llm import simhash
from filmtally.llm.tokens import TextEncoder, tokenizer_file

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_documents_become_training_sequences(spark, tmp_path):
    pick = random.Random(8)
    words = ["".join(pick.choices("bdfgklmnprst", k=1) + pick.choices("aeiou", k=1) + pick.choices("lnrst", k=1)) * 2 for _ in range(400)]
    some = lambda n: " ".join(pick.choices(words, k=n))
    texts = {i: some(pick.randint(30, 300)) for i in range(200)}
    texts[50] = some(9000)  # longer than a sequence
    clean = set(texts)
    passage, item = some(60), some(25)
    texts |= {200 + i: texts[i] for i in range(20)}  # exact copies
    texts |= {220 + i: f"{texts[20 + i]} {some(1)}" for i in range(20) if len(texts[20 + i]) > 1000}  # near copies
    texts |= {300 + i: f"{some(80)} {passage} {some(80)}" for i in range(5)}  # a passage that repeats
    texts |= {400 + i: f"{some(50)} {item} {some(50)}" for i in range(5)}  # a leaked benchmark item
    insult = "you are a pathetic worthless idiot"
    texts |= {500 + i: f"{some(20)}. {insult}. {some(20)}. {insult}." for i in range(30)}
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    rows = [(i, t, "en", "made", len(t)) for i, t in texts.items()] + [(600, None, None, None, None), (None, some(40), "en", "made", 0)]
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    labels = [(i, 1, int(i >= 500)) for i in texts]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    sequences = corpus_pipeline.run(spark, str(tmp_path)).collect()
    found: dict = {}
    for row in sequences:
        assert 0 < len(row.ids) <= 4096 and len(row.doc_ids) == len(row.offsets)
        for doc_id, a, b in zip(row.doc_ids, row.offsets, [*row.offsets[1:], len(row.ids)]):
            found.setdefault(doc_id, []).append(row.ids[a:b])
    encoder = TextEncoder(tokenizer_file())
    ids = lambda text: [*memoryview(encoder.encode(text)).cast("I"), 1]
    assert clean <= set(found) and None in found and 600 in found
    for doc_id in clean:
        pieces = sorted(found[doc_id], key=lambda p: p[-1] == 1 and len(found[doc_id]) > 1)
        assert sum(map(len, pieces)) == len(ids(texts[doc_id]))
        if len(pieces) == 1:
            assert pieces[0] == ids(texts[doc_id])
    assert not set(found) & {i for i in texts if 200 <= i < 220 or i == 400 or i >= 500}
    # The item was cut out of the later documents as a repeated passage.
    assert all(len(found[i][0]) < len(ids(texts[i])) * 0.9 for i in range(401, 405))
    far = lambda a, b: (simhash.fingerprint(texts[a]) ^ simhash.fingerprint(texts[b])).bit_count() > simhash.MAX_DISTANCE
    near = [i for i in texts if 220 <= i < 240]
    assert set(found) & set(near) == {i for i in near if far(i, i - 200)} and len(set(found) & set(near)) < len(near) / 2
    with_passage = [i for i in range(300, 305) if len(found[i][0]) > len(ids(texts[i])) * 0.8]
    assert with_passage == [300]
