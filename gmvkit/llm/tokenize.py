"""Fast exact tokenization of many texts with a ``tokenizers`` definition."""

from __future__ import annotations

import bisect
import functools
import itertools
import json
import os
import re

import numpy as np

#: Pieces that can't be encoded on their own: white space at the end, characters that
#: Python and the tokenizer may class differently, the letter whose lower case ends
#: in a combining mark.
_UNSURE = re.compile(r"\s\Z|[\x1c-\x1f\x85\u180e\u0130]")
#: Distinct words whose ids a worker keeps, some 160 bytes each.
REMEMBERED_WORDS = 1_200_000


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """The JSON text of a tokenizer file; ``folder`` defaults to $TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class TextEncoder:
    """Token ids of whole texts, remembering the ids of words already seen.

    For tokenizers that always start a new token where white space follows
    another character, a text's ids are those of its words (each with the space
    or line feed before it) one after another, so each distinct word is encoded
    once.  Texts for which that is unsure, such as those with double spaces,
    are encoded whole.  At most ``remember`` words are kept.
    """

    def __init__(self, definition: str, remember: int = REMEMBERED_WORDS):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        special = [re.escape(t["content"]) for t in json.loads(definition).get("added_tokens", []) if t["content"]]
        #: Pieces with a special token, whose neighbours may depend on it, are encoded with the whole text.
        self._unsure = re.compile("|".join([_UNSURE.pattern, *special]))
        self._known: dict[str, bytes] = {}
        self._remember = remember

    def whole(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, words: list[str]) -> None:
        """Encode new words as one text and tell their ids apart by character offsets."""
        found = self._tokenizer.encode("".join(words), add_special_tokens=False)
        ends = list(itertools.accumulate(map(len, words)))
        starts = [x[0] for x in found.offsets]
        ids, low = np.array(found.ids, "<u4").tobytes(), 0
        for word, end in zip(words, ends):
            high = bisect.bisect_left(starts, end, low)
            self._known[word] = ids[4 * low:4 * high]
            low = high

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian unsigned 32-bit integers; null counts as empty."""
        if not text:
            return b""
        if "\0" in text:
            return self.whole(text)
        words = text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")
        if not words[0]:
            del words[0]
        known = self._known
        try:
            return b"".join(map(known.__getitem__, words))
        except KeyError:
            new = dict.fromkeys(words)  # in order: only a text's first word may lack the space
            new = [x for x in new if x not in known]
        if any(map(self._unsure.search, new)):
            return self.whole(text)
        self._learn(new)
        ids = b"".join(map(known.__getitem__, words))
        full = len(known) > self._remember
        for word in new:
            if full or len(word) > 64:
                del known[word]
        return ids


@functools.lru_cache(maxsize=2)
def shared_encoder(definition: str, remember: int = REMEMBERED_WORDS) -> TextEncoder:
    """One encoder per Python worker, kept between its tasks."""
    return TextEncoder(definition, remember)
