"""Token ids of whole texts through a per-worker cache of words.

A word-level BPE vocabulary drops white space and never merges across it, so a
text's ids are the ids of its words, one after another. Most words of a corpus
repeat; each worker keeps the ids of the words it has met and asks the
tokenizer only for new ones. Results equal the tokenizer's own for every text.
"""

from __future__ import annotations

import functools
import os
import re

import numpy as np

# Ids leave here as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Words one worker keeps before it starts afresh; bounds its memory to about 80 MB.
MAX_CACHED_WORDS = 250_000

# Words whose normal form and split are plain: ASCII without the apostrophe
# (contractions) and "<" (special tokens), and the letters of Latin-1.
_PLAIN = re.compile(r"[!-&(-;=-~À-ÖØ-öø-ÿ]+")
_PARTS = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|[!-/:-@\[-`{-~]+")


def tokenizer_path(file_name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; ``folder`` defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name)


def _byte_letters() -> dict[int, str]:
    """How byte-level BPE vocabularies write each byte as a printable letter."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class _Words(dict):
    """Packed ids by word (UTF-8); a word that is asked for first is encoded then."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._letters = _byte_letters()

    def __missing__(self, raw: bytes) -> bytes:
        word = raw.decode("utf-8")
        if _PLAIN.fullmatch(word):
            parts = _PARTS.findall(word.lower())
            if parts == [word]:
                letters = raw.decode("latin-1").translate(self._letters)
                ids = [t.id for t in self._model.tokenize(letters)]
            else:
                packed = self[raw] = b"".join([self[part.encode("utf-8")] for part in parts])
                return packed
        else:
            ids = self._tokenizer.encode(word, add_special_tokens=False).ids
        packed = self[raw] = np.array(ids, ID_TYPE).tobytes()
        return packed


class WordTokenizer:
    """Ids of texts for a lower-casing word BPE vocabulary with word ends."""

    def __init__(self, path: str):
        self._words = _Words(path)

    def encode(self, text: str | None) -> bytes:
        """All ids of one text (null: none) as packed ``ID_TYPE`` values."""
        if len(self._words) > MAX_CACHED_WORDS:
            self._words.clear()
        return b"".join(map(self._words.__getitem__, (text or "").encode("utf-8").split()))


@functools.lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The worker's tokenizer for ``path``, shared by its tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordTokenizer(path)
