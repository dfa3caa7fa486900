"""Token ids of texts under published vocabularies.

The encoder of lower-case words cuts a text where no token can span the cut, looks the words up in
a bounded cache that lives as long as the Python worker, and hands only new words to the tokenizer
library. Vocabularies are small files of fixed size: the driver reads them and ships their bytes
with the task, so executors need no access to the folder.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from functools import lru_cache

import numpy as np

SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
_CACHED_WORDS = 400_000
# Words that the rules for letter case, composed characters and word ends leave as they are.
_PLAIN = re.compile("[a-zß-öø-ÿ]+")
# Where symbols end a word after a letter: they are always split from it.
_BEFORE_SYMBOLS = re.compile(rb"(?<=[a-z])(?=[!-&(-/:-@\[-`{-~]+(?:[ \n]|$))")


def vocabulary_file(name: str, folder: str | None = None) -> bytes:
    """Content of a vocabulary file in ``folder`` (default: the one that TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class BytePairs:
    """Byte-level byte-pair encoding by a file of ranks."""

    def __init__(self, ranks: bytes) -> None:
        import tiktoken
        pairs = (line.split() for line in ranks.splitlines() if line)
        numbers = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = sorted(numbers, key=numbers.get)
        self.library = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, special_tokens={},
                                         mergeable_ranks=numbers)

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.library.encode_ordinary(text), np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        return self.library.decode_bytes(ids.tolist())


class SentencePieces:
    """A SentencePiece model and the bytes of its pieces."""

    def __init__(self, model: bytes) -> None:
        import sentencepiece
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.tokens = [self._bytes(i) for i in range(self.library.get_piece_size())]

    def is_text(self, token: int) -> bool:
        return not self.library.is_byte(token)

    def _bytes(self, token: int) -> bytes:
        piece = self.library.id_to_piece(token)
        if self.library.is_byte(token):
            return bytes([int(piece[1:-1], 16)])
        return piece.replace("\u2581", " ").encode("utf-8")


def _byte_characters() -> dict[int, str]:
    """For each byte, as a code point, the character that stands for it in byte-level vocabularies:
    itself if it is visible, otherwise the next free one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in visible)
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(others)}


class LowerCaseWords(dict):
    """A tokenizer file whose rules drop white space and letter case.

    Maps words to their ids, stored as 32-bit integers, and encodes a word when it is first met.
    """

    def __init__(self, definition: bytes) -> None:
        from tokenizers import Tokenizer
        super().__init__()
        self.library = Tokenizer.from_str(definition.decode("utf-8"))
        self.library.encode_special_tokens = True
        self.model = self.library.model
        self.characters = _byte_characters()

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        text = word.decode("utf-8")
        if _PLAIN.fullmatch(text):
            letters = word.decode("latin-1").translate(self.characters)
            ids = [token.id for token in self.model.tokenize(letters)]
        else:
            ids = self.library.encode_batch_fast([text], add_special_tokens=False)[0].ids
        self[word] = out = array("i", ids).tobytes()
        return out

    def encode(self, text: bytes) -> bytes:
        words = _BEFORE_SYMBOLS.sub(b" ", text.lower()).split()
        return b"".join(map(self.__getitem__, words))


@lru_cache(2)
def byte_pairs(ranks: bytes) -> BytePairs:
    """The worker's encoder for these ranks."""
    return BytePairs(ranks)


@lru_cache(2)
def lower_case_words(definition: bytes) -> LowerCaseWords:
    """The worker's encoder for this definition."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return LowerCaseWords(definition)


@lru_cache(2)
def sentence_pieces(model: bytes) -> SentencePieces:
    """The worker's encoder for this model."""
    return SentencePieces(model)
