import io
import struct
import zlib

import numpy as np

from filmtally.llm import packing, wavelet
from filmtally.llm.tokens import encoder, tokenizer_file


def test_pieces_encode_like_whole_texts(texts):
    encode = encoder(tokenizer_file())
    for text in [*texts, "A.B, c!? 'tis he's  Ünïx…” a_b 10.5", "Σίσυφος ΣΑΣ", "é É", "a\x1cb c"]:
        assert encode.ids(text) == encode.encode(text or ""), text


def test_shard_finds_counts_and_reads_ids():
    ids = np.random.default_rng(1).zipf(1.4, 300_000) % 5000
    shard = wavelet.Shard(io.BytesIO(wavelet.pack_shard([7], [ids.astype("<u4").tobytes()])))
    assert (shard.ids() == ids).all()
    for at in (0, 131_071, 131_072, 299_999):
        assert shard.access(at) == ids[at]
    for token in (1, int(ids[99]), 4999, 9999):
        places = np.flatnonzero(ids == token)
        assert shard.count(token) == len(places)
        assert shard.rank(token, 150_000) == (places < 150_000).sum()
        if len(places):
            assert shard.select(token, len(places) - 1) == places[-1]


def test_token_files_hold_every_document_in_order(docs, by_id, none):
    got = wavelet.read_token_files(wavelet.write_token_files(docs, tokenizer_file(), 2)).orderBy("doc_id").collect()
    start, want = 0, []
    for doc_id in sorted(by_id):
        ids = encoder(tokenizer_file()).encode(by_id[doc_id]) + struct.pack("<I", 2)
        want.append((doc_id, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert [tuple(r) for r in got] == want
    assert wavelet.read_token_files(wavelet.write_token_files(none, tokenizer_file(), 2)).count() == 0


def test_sequences_are_gapless_and_full(docs, by_id, none):
    rows = packing.pack_documents(docs, tokenizer_file(), 1, capacity=64).collect()
    lengths, sequences = {}, {}
    for r in rows:
        lengths[r.doc_id] = lengths.get(r.doc_id, 0) + r.length
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert lengths == {i: len(encoder(tokenizer_file()).encode(t)) // 4 + 1 for i, t in by_id.items()}
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 64
    assert len(sequences) <= sum(lengths.values()) / 64 * 1.05 + 2
    assert packing.pack_documents(none, tokenizer_file(), 1).count() == 0
