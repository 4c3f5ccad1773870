"""Fast token ids for texts whose words repeat."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, filterfalse

import numpy as np
from tokenizers import Tokenizer


# A stop or comma between a letter and white space.
_STOP = re.compile(rb"(?<=[a-z])([.,])(?=\s|\Z)")
_LETTERS = re.compile(rb"[a-z]+").fullmatch


class WordEncoder:
    """Token ids of texts, remembering those of each word.

    Works for tokenizers that drop white space and never join words across
    it.  New words are encoded many at a time, parted by the tokenizer's
    last special token.  At most ``most_words`` words are remembered.
    """

    def __init__(self, definition: str, most_words: int = 500_000) -> None:
        # Each task has one core; threads of the tokenizer would only wait for each other.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        special = {i: t.content for i, t in self.tokenizer.get_added_tokens_decoder().items() if t.special}
        self.part_id = max(special)
        self.part = special[self.part_id]
        self.special = [t.encode() for t in special.values()]
        self.known: dict[bytes, bytes] = {}
        self.most_words = most_words
        units = [t.id for w in ("day", ".", "no", ",") for t in self.tokenizer.model.tokenize(w)]
        self.folds = self._ids("Day. NO,").tolist() == self._ids("day . no ,").tolist() == units

    def encode(self, text: str | None) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text; texts given together cost less."""
        split = [self._words(text or "") for text in texts]
        if len(self.known) > self.most_words:
            self.known.clear()
        self._learn(set(filterfalse(self.known.__contains__, chain.from_iterable(split))))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def _words(self, text: str) -> list[bytes]:
        data = text.encode()
        if self.folds:
            # Fewer different words are left when capitals and final stops are apart.
            folded = data.lower()
            if not any(s in folded for s in self.special):
                data = _STOP.sub(rb" \1", folded)
        return data.split()

    def _learn(self, words: set[bytes], together: int = 50) -> None:
        # A word that holds a special token's text would be parted itself.
        odd = [w for w in words if b"<" in w and any(s in w for s in self.special)]
        for word in odd:
            self.known[word] = self._ids(word.decode()).tobytes()
        plain = words.difference(odd)
        if self.folds:
            # A word of small letters is one unit, which the model takes without further steps.
            letters = [w for w in plain if _LETTERS(w)]
            for word in letters:
                self.known[word] = array("I", [t.id for t in self.tokenizer.model.tokenize(word.decode())]).tobytes()
            plain = plain.difference(letters)
        plain = list(plain)
        groups = [plain[at : at + together] for at in range(0, len(plain), together)]
        joined = [self.part.join(w.decode() for w in some) for some in groups]
        for some, encoding in zip(groups, self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)):
            ids = np.array(encoding.ids, "<u4")
            ends = np.append(np.flatnonzero(ids == self.part_id), len(ids)) * 4
            data, start = ids.tobytes(), 0
            for word, end in zip(some, ends.tolist()):
                self.known[word] = data[start:end]
                start = end + 4

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> WordEncoder:
    """The encoder of this process, which keeps the words it knows from task to task."""
    return WordEncoder(definition)


def bounded_groups(texts: list[str | None], most_chars: int = 2_000_000) -> Iterator[list[str | None]]:
    """Consecutive texts, few enough at a time for bounded memory; a longer text comes alone."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text or "") > most_chars:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text or "")
    if group:
        yield group
