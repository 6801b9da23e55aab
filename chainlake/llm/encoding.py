"""Token ids of whole texts, one word at a time."""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

WORD_VOCABULARY = "word_bpe_49k.json"
#: Distinct words a task remembers before it starts afresh.
REMEMBERED = 1_000_000

_SMALL = bytes(range(256)).lower()
_PUNCTUATION = bytes(b for b in range(33, 127) if not chr(b).isalnum())
_MARK = b"\x01"


def tokenizer_file(folder: str | None = None, name: str = WORD_VOCABULARY) -> bytes:
    """A vocabulary file's content, to be sent to the tasks; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class WordEncoder:
    """Encodes with a vocabulary that folds case and drops white space.

    No token of such a vocabulary spans white space, so the ids of a text are
    those of its words in a row and each distinct word is encoded once.  A text
    that spells out a special token is encoded as a whole and gets its id.
    """

    def __init__(self, file: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(file)
        self._tokenizer.encode_special_tokens = True
        self._mark, = self._tokenizer.encode(_MARK.decode(), add_special_tokens=False).ids
        self._special = [token.content.encode() for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._ids: dict[bytes, bytes] = {}

    def __call__(self, texts: list[bytes | None]) -> list[bytes]:
        """The ids of UTF-8 texts, each as little-endian unsigned 32-bit integers."""
        whole = {i: self._whole(text) for i, text in enumerate(texts)
                 if text and b"<|" in text and any(token in text for token in self._special)}
        split = [text.translate(_SMALL).split() if text and i not in whole else [] for i, text in enumerate(texts)]
        if len(self._ids) > REMEMBERED:
            self._ids.clear()
        self._learn(set().union(*split).difference(self._ids))
        return [whole.get(i) or b"".join(map(self._ids.__getitem__, words)) for i, words in enumerate(split)]

    def _whole(self, text: bytes) -> bytes:
        self._tokenizer.encode_special_tokens = False
        ids = self._tokenizer.encode(text.decode(), add_special_tokens=False).ids
        self._tokenizer.encode_special_tokens = True
        return np.array(ids, "<u4").tobytes()

    def _learn(self, words: set[bytes]) -> None:
        """Encode new words, many in one text with a mark between them."""
        known = self._ids
        parts: dict[bytes, tuple[bytes, bytes]] = {}
        for word in words:
            # Punctuation after an ASCII letter or digit is a token of its own.
            stem = word.rstrip(_PUNCTUATION)
            if len(stem) < len(word) and stem[-1:].isalnum():
                parts[word] = stem, word[len(stem):]
        new = {*words.difference(parts), *(part for pair in parts.values() for part in pair)}.difference(known)
        plain = [word for word in new if _MARK not in word]
        blocks = [plain[i:i + 256] for i in range(0, len(plain), 256)] + [[word] for word in new if _MARK in word]
        coded = self._tokenizer.encode_batch_fast(
            [(b" " + _MARK + b" ").join(block).decode() for block in blocks], add_special_tokens=False)
        for block, one in zip(blocks, coded):
            ids = np.array(one.ids, "<u4")
            raw = ids.tobytes()
            if len(block) == 1:
                known[block[0]] = raw
                continue
            ends = [*(np.flatnonzero(ids == self._mark) * 4).tolist(), len(raw)]
            start = 0
            for word, end in zip(block, ends, strict=True):
                known[word] = raw[start:end]
                start = end + 4
        for word, (stem, tail) in parts.items():
            known[word] = known[stem] + known[tail]
