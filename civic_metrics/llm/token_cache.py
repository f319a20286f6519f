"""Token ids of whole texts with the ``tokenizers`` library, encoding repeated parts only once.

A token never spans from a printing character to a following space, so a text can be cut in front
of such spaces and its parts encoded separately. Parts repeat a lot within and between texts; their
ids are kept as little-endian 32-bit integers and joined. Some tokenizers drop all white space and
ignore case; for them the parts are simply the lower-case words.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from itertools import chain

from tokenizers import Tokenizer

CACHED_PARTS = 800_000
CACHED_WORDS = 1_200_000
TEXTS_AT_ONCE = 200
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

_SPACED = re.compile(r"\s ")
_CUT = re.compile(r"(?<=\S) ")


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: itself if it is printable."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: chr(byte) for byte in printable} | {byte: chr(256 + n) for n, byte in enumerate(others)}


_LETTERS = _byte_letters()
_LETTERS_OF_LINES = _LETTERS | {ord("\n"): "\n"}


class TextEncoder:
    """Encodes texts with one tokenizer file; the cache starts anew when it is full."""

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        # Strings that look like special tokens are ordinary text in a document.
        self._tokenizer.encode_special_tokens = True
        # Some tokenizers drop white space, others make it part of the following token.
        self._space = "" if self._ids(["a b"])[0] == b"".join(self._ids(["a", "b"])) else " "
        self._newline = self._ids(["\n"])[0]
        self._only_words = not self._space and self._ids(["A\t\n\v\f\rB"]) == self._ids(["a b"])
        self._forget()

    def _forget(self) -> None:
        # Parts and words by what stands in front of them: a space, or the start of a text or line.
        self._parts: dict[str, dict[str, bytes]] = {"": {}, " ": {}}
        self._stems: dict[str, dict[str, bytes]] = {"": {}, " ": {}}
        self._tails: dict[str, bytes] = {"": b""}
        self._words: dict[bytes, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", one.ids).tobytes() for one in found]

    def _word_ids(self, stems: list[str], space: str) -> list[bytes | None]:
        """The ids of single words, straight from the tokenizer's model; None for what is not one."""
        words, normalizer = stems, self._tokenizer.normalizer
        if normalizer:
            words = normalizer.normalize_str(" ".join(stems)).split(" ")
            if len(words) != len(stems):
                words = list(map(normalizer.normalize_str, stems))
        letters = "\n".join(words).encode().decode("latin-1").translate(_LETTERS_OF_LINES).split("\n")
        start, tokenize = space.translate(_LETTERS), self._tokenizer.model.tokenize
        return [array("I", [token.id for token in tokenize(start + spelt)]).tobytes() if word.isalpha() else None
                for word, spelt in zip(words, letters, strict=True)]

    def _learn_lines(self, missing: set[str], space: str) -> set[str]:
        """Encode new parts that reach over single line breaks; return the other ones."""
        parts, starts = self._parts[space], self._parts[""]
        broken = {part: part.split() for part in missing if "\n" in part}
        broken = {part: lines for part, lines in broken.items() if len(lines) > 1 and "\n".join(lines) == part}
        if not broken:
            return missing
        self._learn({lines[0] for lines in broken.values()}.difference(parts), space)
        self._learn({line for lines in broken.values() for line in lines[1:]}.difference(starts), "")
        for part, lines in broken.items():
            parts[part] = self._newline.join([parts[lines[0]], *map(starts.__getitem__, lines[1:])])
        return missing.difference(parts)

    def _learn(self, missing: set[str], space: str) -> None:
        """Encode new parts. Punctuation after a letter always starts a token of its own."""
        missing = self._learn_lines(missing, space)
        parts, known = self._parts[space], self._stems[space]
        stem_of = {part: part.rstrip(PUNCTUATION) for part in missing}
        stems = [stem for stem in set(stem_of.values()).difference(known) if stem.isalpha()]
        if stems:
            known.update(zip(stems, self._word_ids(stems, space), strict=True))
        rest = []
        for part, stem in stem_of.items():
            ids = known.get(stem)
            if ids is None:
                rest.append(part)
                continue
            tail = part[len(stem):]
            if tail not in self._tails:
                self._tails[tail] = self._ids([tail])[0]
            parts[part] = ids + self._tails[tail]
        parts.update(zip(rest, self._ids([space + part for part in rest]), strict=True))

    def _encode_words(self, texts: list[str]) -> list[bytes]:
        """Like ``encode`` for a tokenizer that sees lower-case words only."""
        encoded: list[bytes] = []
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            if len(self._words) > CACHED_WORDS:
                self._forget()
            # Bytes are cut at ASCII white space and lowered from A to Z only, which is always safe.
            split = [text.encode().lower().split() for text in texts[start:start + TEXTS_AT_ONCE]]
            missing = {word: word.decode() for word in set(chain.from_iterable(split)).difference(self._words)}
            if missing:
                self._learn(set(missing.values()), "")
                self._words.update(zip(missing, map(self._parts[""].pop, missing.values()), strict=True))
            encoded += [b"".join(map(self._words.__getitem__, words)) for words in split]
        return encoded

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if self._only_words:
            return self._encode_words(texts)
        encoded: list[bytes] = []
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            if sum(map(len, self._parts.values())) > CACHED_PARTS:
                self._forget()
            split = [_CUT.split(text) if _SPACED.search(text) else text.split(" ")
                     for text in texts[start:start + TEXTS_AT_ONCE]]
            firsts = [parts.pop(0) for parts in split]
            self._learn(set(firsts).difference(self._parts[""]), "")
            self._learn(set(chain.from_iterable(split)).difference(self._parts[self._space]), self._space)
            start_ids, ids = self._parts[""].__getitem__, self._parts[self._space].__getitem__
            encoded += [start_ids(first) + b"".join(map(ids, parts))
                        for first, parts in zip(firsts, split, strict=True)]
        return encoded


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The encoder of this process for a tokenizer file; tasks of one worker share it."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    return TextEncoder(path)
