"""Token ids of whole texts, with the public tokenizer's own result at a fraction of its cost.

Tokenizers whose split pattern drops white space and never joins across it
encode a text as the concatenation of its white-space-free chunks. Natural
text repeats most chunks, so each worker remembers their ids. A chunk seen for
the first time is cut once more, into a run of Latin letters and the
punctuation behind it, because the same word occurs with many endings.
"""

from __future__ import annotations

import os

from tokenizers import Tokenizer

# Punctuation that may follow a word; an apostrophe would start a contraction.
TRAILING = ".,;:!?"
# Entries that a worker remembers per table; chunks beyond it are encoded anew.
REMEMBERED = 600_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder`` (default: environment variable TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _Letters(dict):
    """What the tokenizer's pre-tokenizer writes for each character, filled as characters occur."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str

    def __missing__(self, code: int) -> str:
        self[code] = "".join(piece for piece, _ in self.split(chr(code)))
        return self[code]


class ChunkEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids, ``b""`` for an empty or null text."""

    _shared: dict[str, ChunkEncoder] = {}

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.normalize = self.tokenizer.normalizer.normalize_str if self.tokenizer.normalizer else str
        self.lower = bytes.lower if self.normalize("A") == "a" else bytes
        self.letters: dict[int, str] = _Letters(self.tokenizer)
        self.chunks: dict[bytes, bytes] = {}
        self.words: dict[str, bytes] = {}

    @classmethod
    def of(cls, path: str) -> ChunkEncoder:
        """One encoder per worker process and file, kept between batches and tasks."""
        if path not in cls._shared:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            cls._shared[path] = cls(path)
        return cls._shared[path]

    def _encode(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return b"".join(i.to_bytes(4, "little") for i in ids)

    def _word(self, word: str) -> bytes:
        found = self.words.get(word)
        if found is None:
            piece = word if word.isascii() else self.normalize(word).translate(self.letters)
            found = b"".join([t.id.to_bytes(4, "little") for t in self.tokenizer.model.tokenize(piece)])
            if len(self.words) < REMEMBERED:
                self.words[word] = found
        return found

    def _chunk(self, chunk: bytes) -> bytes:
        text = chunk.decode("utf-8", "replace")
        word = text.rstrip(TRAILING)
        # Latin letters without combining marks are one piece, so the model can take them directly.
        if word and word.isalpha() and max(word) < "İ":
            found = self._word(word)
            if len(word) < len(text):
                found += self._word(text[len(word):])
        else:
            found = self._encode(text)
        if len(self.chunks) < REMEMBERED:
            self.chunks[chunk] = found
        return found

    def encode(self, text: bytes | None) -> bytes:
        get, chunk = self.chunks.get, self._chunk
        return b"".join([get(c) or chunk(c) for c in self.lower(text or b"").split()])
