"""Token ids of whole texts, computed in tasks with the ``tokenizers`` library.

The supported vocabularies drop white space and never join characters across
it, so a text's ids are the ids of its white-space separated pieces in order.
Each worker process therefore remembers the ids of the pieces it has seen and
asks the library only for new ones, which is several times faster than
encoding every text from scratch and gives the same ids.
"""

from __future__ import annotations

import os
import struct
from functools import lru_cache

#: Pieces a worker process remembers before it starts afresh (about 130 MB).
REMEMBERED_PIECES = 600_000
#: Longer pieces are rare and large, so they are not remembered.
LONGEST_REMEMBERED = 64
#: Only short pieces are remembered with the marks that end them.
SHORT_PIECE = 8
#: Marks that end a piece and that the vocabulary splits from a letter.
END_MARKS = b".,;:!?"


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, or in ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _Pieces(dict):
    """Ids of pieces as little-endian 32-bit integers, encoded when first asked for."""

    def __init__(self, encode):
        super().__init__()
        self._encode = encode

    def __missing__(self, piece: bytes) -> bytes:
        word = piece.rstrip(END_MARKS)
        if len(word) < len(piece) and word[-1:].isalpha():
            ids = self[word] + self[piece[len(word):]]
            if len(piece) <= SHORT_PIECE:
                self[piece] = ids
            return ids
        ids = self._encode(piece)
        if len(piece) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED_PIECES:
                self.clear()
            self[piece] = ids
        return ids


class TextEncoder:
    """Encodes texts with a vocabulary that lower-cases and drops white space."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._pieces = _Pieces(self._piece)

    def encode(self, text: str) -> bytes:
        """The ids of a text as the library encodes it in one call."""
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _piece(self, piece: bytes) -> bytes:
        if not piece.isalpha():
            return self.encode(piece.decode())
        # Lower-case ASCII letters are one word that normalizing leaves as it is.
        ids = [token.id for token in self._model.tokenize(piece.decode())]
        return struct.pack(f"<{len(ids)}I", *ids)

    def ids(self, text: str | None) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers; none for a null text."""
        if not text:
            return b""
        if "<|" in text:  # may hold a control string, which is matched before lower-casing
            return self.encode(text)
        return b"".join(map(self._pieces.__getitem__, text.encode().lower().split()))


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The worker process's encoder for a vocabulary file."""
    return TextEncoder(path)
