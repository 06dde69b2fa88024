"""SentencePiece ids of whole texts, found by backtracking instead of merging.

A merging encoder joins the best-scored neighbours until none are left. The
same pieces are found from left to right: an Aho-Corasick automaton lists the
pieces that start at each place, the longest is tried first, and it may follow
the piece before it only if merging the two texts again gives just these two.
A place from which no piece leads on is marked in a bit field and never
entered again, so the work grows with the text's length and not with the
number of ways to cut it.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: SentencePiece's mark for a space.
SPACE = "▁"
#: Stretches of text, and pairs of pieces, that a worker process remembers before it starts afresh.
REMEMBERED = 600_000
#: Longer stretches are rare and large, so they are not remembered.
LONGEST_REMEMBERED = 32
#: Texts that are encoded before their ids are passed on.
TEXTS_AT_ONCE = 256


class PieceEncoder(dict):
    """Ids of texts for a merge-type (BPE) model with byte fallback and without
    symbols of the user's own. As a dictionary, it holds the ids of stretches
    of normalized text as little-endian 32-bit integers, found when first asked for."""

    def __init__(self, model_file: str):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        self.model = model = SentencePieceProcessor(model_file=model_file)
        special = lambda i: model.is_unknown(i) or model.is_control(i) or model.is_byte(i) or model.is_unused(i)
        packed = lambda i: np.array(i, "<i4").tobytes()
        numbers = {model.id_to_piece(i): i for i in range(len(model)) if not special(i)}
        self._ids = {piece: packed(i) for piece, i in numbers.items()}
        self._scores = {piece: model.get_score(i) for piece, i in numbers.items()}
        self._bytes = {int(model.id_to_piece(i)[1:-1], 16): packed(i) for i in range(len(model)) if model.is_byte(i)}
        if len(self._bytes) < 256:
            raise ValueError(f"{model_file} has no pieces for single bytes")
        self._automaton = ahocorasick.Automaton()
        for piece in self._ids:
            self._automaton.add_word(piece, piece)
        self._automaton.make_automaton()
        self._most = max(map(len, self._ids))
        self._shorter = {p: next((p[:n] for n in range(len(p) - 1, 1, -1) if p[:n] in self._ids), p[:1]) for p in self._ids}
        # Pieces never join characters that no piece holds side by side, so texts can be cut there.
        self._joined = {p[i:i + 2] for p in self._ids for i in range(len(p) - 1)}
        starts_words = all(pair[1] != SPACE or pair[0] == SPACE for pair in self._joined)
        self._stretches = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if starts_words else "(?s).+")
        self._known_pairs: dict[tuple[str, str], bool] = {}

    def encode(self, text: str | None) -> np.ndarray:
        """The text's ids without begin and end ids; none for a null text."""
        stretches = self._stretches.findall(self.model.normalize(text)) if text else ()
        return np.frombuffer(b"".join(map(self.__getitem__, stretches)), "<i4")

    def __missing__(self, stretch: str) -> bytes:
        cuts = []
        if not stretch[1:].isalpha():  # marks and digits seldom join; the words beside them may be known
            cuts = [i for i in range(1, len(stretch)) if stretch[i - 1:i + 1] not in self._joined]
        if cuts:
            found = b"".join([self[stretch[a:b]] for a, b in zip([0, *cuts], [*cuts, len(stretch)])])
        else:
            found = b"".join([self._ids.get(piece) or self._in_bytes(piece) for piece in self.pieces(stretch)])
        if len(stretch) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[stretch] = found
        return found

    def _in_bytes(self, character: str) -> bytes:
        return b"".join([self._bytes[b] for b in character.encode()])

    def merged(self, text: str) -> list[str]:
        """What joining the best-scored neighbours, the leftmost first, makes of a short text."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self._scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            at = scores.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _may_follow(self, pair: tuple[str, str]) -> bool:
        """Whether merging both texts again gives just these two. At a text's
        start the first is empty, and the second has to merge to itself."""
        if len(self._known_pairs) >= REMEMBERED:
            self._known_pairs.clear()
        known = self._known_pairs[pair] = self.merged("".join(pair)) == [p for p in pair if p]
        return known

    def pieces(self, text: str) -> list[str]:
        """The pieces of normalized text."""
        failed = bytearray(len(text) // 8 + 1)
        found, at, piece, known = [""], 0, self._longest(text[:self._most]), self._known_pairs
        while piece:
            end, pair = at + len(piece), (found[-1], piece)
            fits = not failed[end >> 3] >> (end & 7) & 1 and known.get(pair)
            if fits is None:
                fits = self._may_follow(pair)
            if fits:
                found.append(piece)
                at, piece = end, self._longest(text[end:end + self._most])
            elif len(piece) > 1:
                piece = self._shorter[piece]
            else:  # go back to the piece before and try shorter ones there
                failed[at >> 3] |= 1 << (at & 7)
                piece = found.pop()
                at -= len(piece)
        return found[1:]

    def _longest(self, text: str) -> str:
        """The longest piece that a text starts with, or else its first character."""
        if len(text) > 1:
            last, piece = next(self._automaton.iter_long(text), (0, ""))
            if last < len(piece):
                return piece
        return text[:1]


@lru_cache(maxsize=2)
def encoder(model_file: str) -> PieceEncoder:
    """The worker process's encoder for a model file."""
    return PieceEncoder(model_file)


def encode_documents(docs: DataFrame, model_file: str, end_id: int | None = None, decode: bool = False) -> DataFrame:
    """``doc_id`` and ``ids`` of each row of ``docs (doc_id, text)``, ended by
    ``end_id`` if given, and in ``decoded`` the text that the model makes of
    the ids if asked for.

    A null or empty text has no ids but the end id. Repeated rows are encoded
    each, and an empty table gives an empty result."""
    end = np.array([] if end_id is None else [end_id], np.int32)

    def run(batches: Iterator) -> Iterator:
        import pandas as pd

        pieces = encoder(model_file)
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch[at:at + TEXTS_AT_ONCE]
                ids = [np.concatenate((pieces.encode(text), end)) for text in part["text"]]
                rows = {"doc_id": part["doc_id"], "ids": ids}
                if decode:
                    rows["decoded"] = [pieces.model.decode(i.tolist()) for i in ids]
                yield pd.DataFrame(rows)

    columns = "doc_id long, ids array<int>" + (", decoded string" if decode else "")
    return docs.select("doc_id", "text").mapInPandas(run, columns)


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's ids, and of the text decoded from them."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), model_file, end_id=2, decode=True)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
