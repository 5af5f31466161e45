"""Token ids of whole texts, with the ids of repeated words looked up."""

from __future__ import annotations

import os
import re
import string
from array import array
from functools import lru_cache
from pathlib import Path

from tokenizers import Tokenizer

#: A space between two visible characters. Both word-level and byte-level
#: tokenizers end a token there, so texts can be encoded part by part.
PLAIN_SPACE = re.compile(r"(?<=\S) (?=\S)")

#: Words that a worker remembers (about 200 bytes each); later ones are
#: encoded each time they occur.
REMEMBERED = 600_000


def load_tokenizer(name: str, folder: str | None = None) -> str:
    """The definition of a tokenizer file, to be sent to the tasks.

    ``folder`` defaults to the environment variable ``TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")

#: Byte-level tokenizers write the bytes 0x80 to 0xA0 and 0xAD, which have no
#: visible character of their own, as characters from U+0122 on.
BYTE_CHARACTERS = {byte: 0x0122 + at for at, byte in enumerate([*range(0x80, 0xA1), 0xAD])}


class _SpacesMatter(Exception):
    """A part begins or ends with white space, so its neighbours matter."""


class TextEncoder(dict):
    """Ids (unsigned 32-bit in this machine's byte order, as bytes) by word.

    Ids are those of the tokenizer's ``encode`` without special tokens around the
    text: where a text holds the string of an added token, that is one id. Suits tokenizers that normalise character by character and split before
    white space, as byte-level and lower-casing word tokenizers do.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        added = self.tokenizer.get_added_tokens_decoder().values()
        #: Strings of added tokens. Texts that hold one are encoded as a whole; so
        #: are all texts if such strings are sought in normalised text.
        self.added = ["" if token.normalized else token.content for token in added]
        #: Ids of punctuation after a word. Runs of it are few.
        self.closings: dict[str, bytes] = {}
        pieces = self._split(" Az,.")
        #: What stands before a word's letters in its piece, and whether the
        #: letters are lower-cased; only for tokenizers that keep a word's
        #: letters in one piece and its closing punctuation in another.
        self.lead = pieces[0][:-2]
        self.lowers = pieces[0].endswith("az")
        self.plain_words = len(pieces) == 2 and pieces[0][-2:].lower() == "az" and pieces[1] == ",."

    def _split(self, part: str) -> list[str]:
        """The pieces that the tokenizer's model encodes one by one."""
        if self.tokenizer.normalizer:
            part = self.tokenizer.normalizer.normalize_str(part)
        return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(part)]

    def _piece(self, piece: str) -> bytes:
        return array("I", [token.id for token in self.model.tokenize(piece)]).tobytes()

    def encode_part(self, part: str) -> bytes:
        """Normalise, split and encode one part of a text."""
        return b"".join([self._piece(piece) for piece in self._split(part)])

    def __missing__(self, word: str) -> bytes:
        """Ids of a word after a space. Western letters with closing
        punctuation are split here, all else by the tokenizer."""
        letters = word.rstrip(string.punctuation)
        if self.plain_words and letters.isalpha() and (letters.isascii() or max(letters) <= "\xff"):
            ids = self.get(letters) if len(letters) < len(word) else None
            if ids is None:
                piece = letters.lower() if self.lowers else letters
                if not piece.isascii():
                    piece = piece.encode().decode("latin-1").translate(BYTE_CHARACTERS)
                ids = self._piece(self.lead + piece)
            if len(letters) < len(word):
                closing = word[len(letters) :]
                if closing not in self.closings:
                    self.closings[closing] = self._piece(closing)
                ids += self.closings[closing]
        elif not word or word[0].isspace() or word[-1].isspace():
            raise _SpacesMatter
        else:
            ids = self.encode_part(" " + word)
        if len(self) < REMEMBERED:
            self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids of the whole text; null and empty texts have none."""
        if not text:
            return b""
        if any(string in text for string in self.added):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        first, *words = text.split(" ")
        try:
            if not first or first[-1].isspace():
                raise _SpacesMatter
            return self.encode_part(first) + b"".join([self[word] for word in words])
        except _SpacesMatter:
            first, *words = PLAIN_SPACE.split(text)
            return self.encode_part(first) + b"".join(
                [self[word] if not word[-1].isspace() else self.encode_part(" " + word) for word in words]
            )


@lru_cache(maxsize=2)
def encoder(definition: str) -> TextEncoder:
    """The encoder of this Python worker, kept from task to task."""
    return TextEncoder(definition)
