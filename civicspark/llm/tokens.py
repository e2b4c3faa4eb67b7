"""Token ids of whole texts, with each distinct word encoded once per task."""

from __future__ import annotations

import os
import re
import sys
import types
from array import array

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# White space beyond the ASCII characters, at which texts are not cut.
OTHER_SPACE = re.compile(r"[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
# A word with the white space before it, or white space at the end of the text.
PIECE = re.compile(r"[ \t\n\r\x0b\x0c]*[^ \t\n\r\x0b\x0c]+|[ \t\n\r\x0b\x0c]+\Z")
# Characters that end a word and are then a token run of their own. The apostrophe isn't: it starts contractions.
PUNCTUATION = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
WORDS_HELD = 1_200_000


def vocabulary_path(tokenizer: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], tokenizer)


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordEncoder:
    """Encodes texts with a BPE tokenizer file, exactly as encoding each whole text would.

    The tokenizers handled split texts at white space before merging, so the ids of a text are the ids
    of its words in a row. Words are remembered, and plain ones (letters up to U+00FF, then punctuation) go
    straight to the merging step. Texts with unusual white space are encoded whole, as are those that spell a special token, which
    the tokenizer then gives its own id.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_file(path)
        self.special = re.compile("|".join(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()) or r"(?!)", re.IGNORECASE)
        self.model = self.tokenizer.model
        self.drops_space = self.tokenizer.encode(" a", add_special_tokens=False).ids == self.tokenizer.encode("a", add_special_tokens=False).ids
        self.letters = {chr(b): c for b, c in byte_letters().items()}
        self.table = str.maketrans(self.letters)
        self.width = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.code = "H" if self.width.itemsize == 2 else "I"
        self.known: dict[str, bytes] = {}
        self.tails = {"": b""}

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.width).tobytes()

    def _merge(self, letters: str) -> bytes:
        """Ids of a single run of characters, which the tokenizer wouldn't split."""
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(self.table)
        elif letters[0] == " ":
            letters = self.letters[" "] + letters[1:]
        return array(self.code, [token.id for token in self.model.tokenize(letters)]).tobytes()

    def _learn(self, words: list[str]) -> None:
        rest = []
        for word in words:
            bare = word[1:] if word[0] == " " else word
            letters = bare.rstrip(PUNCTUATION)
            if letters.isalpha() and (letters.isascii() or max(letters) <= "ÿ"):
                tail = bare[len(letters):]
                if tail and tail not in self.tails:
                    self.tails[tail] = self._merge(tail)
                letters = letters.lower() if self.drops_space else word[:len(word) - len(tail)]
                self.known[word] = self._merge(letters) + self.tails[tail]
            else:
                rest.append(word)
        for at in range(0, len(rest), 1000):
            part = rest[at:at + 1000]
            for word, found in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                self.known[word] = array(self.code, found.ids).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Ids of one text in the vocabulary's smallest width."""
        if OTHER_SPACE.search(text) or self.special.search(text):
            return np.frombuffer(self._whole(text), self.width)
        words = text.split() if self.drops_space else PIECE.findall(text)
        try:
            return np.frombuffer(b"".join(map(self.known.__getitem__, words)), self.width)
        except KeyError:
            if len(self.known) > WORDS_HELD:
                self.known.clear()
            self._learn([w for w in dict.fromkeys(words) if w not in self.known])
            return np.frombuffer(b"".join(map(self.known.__getitem__, words)), self.width)


def word_encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, with the words that earlier tasks of this worker process have learned.

    Functions shipped by value get fresh module variables in every task, so the encoder is kept in a module of its own.
    """
    kept = sys.modules.setdefault("_civicspark_word_encoder", types.ModuleType("_civicspark_word_encoder"))
    if getattr(kept, "path", None) != path:
        kept.path, kept.encoder = path, WordEncoder(path)
    return kept.encoder

