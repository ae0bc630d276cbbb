"""Token ids of whole texts with a public byte-level BPE vocabulary."""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from string import punctuation
from struct import pack

from tokenizers import Tokenizer

VOCABULARY = "byte_bpe_50k.json"

# Byte-level BPE never merges across a single space or line feed between two
# words, so a text can be cut there and every word looked up by itself.
_SPACE_RUN = re.compile(r"\s[ \n]|\A\s|\s\Z")
_PLAIN_SPACE_RUNS = ("  ", " \n", "\n ", "\n\n")
_OTHER_SPACE = re.compile(r"[^\S \n]")
_KNOWN_WORDS = 200_000


def vocabulary_path(folder: str | None = None) -> str:
    """Path of the default vocabulary file; ``folder`` defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def _byte_letters() -> dict[int, str]:
    """How byte-level vocabularies spell bytes: printable ones as themselves,
    the others as the letters from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    return {byte: chr(0x100 + k) for k, byte in enumerate(byte for byte in range(256) if byte not in plain)}


_LETTERS = _byte_letters()


class _Words(dict):
    """Words with their ids, learned when first asked for.

    Words are kept in two generations.  Once the new one is full it becomes the
    old one, and only words met again move on, so frequent words stay known
    and rare ones are forgotten.
    """

    def __init__(self, learn: Callable[[str], bytes]):
        super().__init__()
        self._learn = learn
        self._old: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        ids = self._old.get(word)
        if ids is None:
            ids = self._learn(word)
        self[word] = ids
        return ids

    def age(self) -> None:
        """Start a new generation if this one is full."""
        if len(self) > _KNOWN_WORDS:
            self._old = dict(self)
            self.clear()


class Encoder:
    """Texts to token ids as little-endian unsigned 32-bit bytes.

    Words are encoded once and remembered while they keep coming, see
    :class:`_Words`.  Words of letters go straight to the merge model;
    punctuation after them is a unit of its own.  Texts that hold one of the
    vocabulary's added tokens, such as ``<|endoftext|>``, are encoded whole.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenize = self._tokenizer.model.tokenize
        self._added = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._words = _Words(self._word)
        self._tails = _Words(self._plain)

    def _plain(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return pack(f"<{len(ids)}I", *ids)

    def _word(self, word: str) -> bytes:
        """Ids of a word after a space, or as it is if it starts with a line feed."""
        if word.isalpha():
            spelled = _LETTERS[32] + (word if word.isascii() else word.encode().decode("latin-1").translate(_LETTERS))
            ids = [token.id for token in self._tokenize(spelled)]
            return pack(f"<{len(ids)}I", *ids)
        stem = word.rstrip(punctuation)
        if stem == word or not stem[-1:].isalnum():
            return self._plain(word if word[0] == "\n" else " " + word)
        return self._words[stem] + self._tails[word[len(stem):]]

    def _must_stay_whole(self, text: str) -> bool:
        """Whether words can't be looked up one by one: the text has runs of white
        space, white space at an end, or an added token."""
        return (any(run in text for run in _PLAIN_SPACE_RUNS) or text[0] in " \n" or text[-1] in " \n"
                or any(token in text for token in self._added)
                or bool(_OTHER_SPACE.search(text) and _SPACE_RUN.search(text)))

    def encode(self, texts: list[str]) -> list[bytes]:
        self._words.age(), self._tails.age()
        known = self._words.__getitem__
        # A line feed before the text, one id, spares its first word an entry of its own.
        return [self._plain(text) if not text or self._must_stay_whole(text) else
                b"".join(map(known, f"\n{text}".replace("\n", " \n")[1:].split(" ")))[4:] for text in texts]


_encoders: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The worker's encoder for a vocabulary file, made once per process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


def release(path: str) -> None:
    """Forget the words of a vocabulary's encoder.  Workers outlive their tasks, and later stages need the memory."""
    _encoders.pop(path, None)
