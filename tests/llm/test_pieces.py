import os
import random

import pytest

from filmtally.llm import pieces


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_backtracking_equals_the_library(model_file):
    encoder = pieces.PieceEncoder(model_file)
    pick = random.Random(1)
    short = [p for p in encoder._ids if len(p) < 5]
    make = [
        lambda: "".join(pick.choices("aeinst ", k=pick.randint(0, 60))),
        lambda: "".join(pick.choices(short, k=pick.randint(0, 12))),
        lambda: "".join(pick.choices("ab.\n\t 0é🎈中<>▁\0", k=pick.randint(0, 40))),
        lambda: pick.choice("ax=-_ 1.\n") * pick.randint(1, 120) + pick.choice(["", "the"]),
    ]
    for i in range(8000):
        text = make[i % 4]()
        assert encoder.encode(text).tolist() == encoder.model.encode(text), text


def test_documents_round_trip(docs, by_id, none, model_file):
    encoded = pieces.encode_documents(docs, model_file, end_id=2, decode=True).collect()
    library = pieces.PieceEncoder(model_file).model
    assert len(encoded) == len(by_id)
    for row in encoded:
        assert row.ids == [*library.encode(by_id[row.doc_id]), 2]
        assert row.decoded == library.decode(row.ids)
    assert pieces.encode_documents(none, model_file).count() == 0
    assert pieces.encode_documents(docs.where("text is null"), model_file).where("size(ids) = 0").count() == 2
