"""Token ids of whole texts from a tokenizers file whose tokens never span white space."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np

from flowlens.llm import letter_words

#: Words whose ids a worker keeps at most; then it forgets those it met only once.
MAX_WORDS = 500_000


class WordTokenizer:
    """Encodes texts word by word, each distinct word once.

    This equals encoding the whole text if the tokenizer drops white space, which is
    checked; a tokenizer that keeps it raises ValueError.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        whole = self.tokenizer.encode("a b \n c", add_special_tokens=False).ids
        if whole != [i for word in "abc" for i in self.tokenizer.encode(word, add_special_tokens=False).ids]:
            raise ValueError("the tokenizer keeps white space; its texts can't be encoded word by word")
        # Where case doesn't change a word's ids, "The" needs no run of its own.
        self.folds_case = self._encode_all(["THE", "É"]) == self._encode_all(["the", "é"])
        steps = json.loads(definition)
        self.merges = letter_words.LetterMerges(steps) if letter_words.fits(steps) else None
        self.known: dict[str, bytes] = {}
        self.repeated: set[str] = set()

    def _encode_all(self, words: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _encode_words(self, words: set[str]) -> dict[str, bytes]:
        """Ids of each word, and of the words of letters that some are with marks at their end."""
        cores = {}
        if self.merges:
            cores = {word: core for word in words if letter_words.is_letters(core := word.rstrip(letter_words.MARKS))}
        ids = self.merges.encode(list(set(cores.values()).difference(self.known))) if cores else {}
        closed = {word: core for word, core in cores.items() if len(word) > len(core)}
        marks = list({word[len(core):] for word, core in closed.items()})
        others = list(words.difference(cores))
        whole = dict(zip(marks + others, self._encode_all(marks + others), strict=True))
        ids.update((word, (ids.get(core) or self.known[core]) + whole[word[len(core):]]) for word, core in closed.items())
        ids.update((word, whole[word]) for word in others)
        return ids

    def _learn(self, words: set[str]) -> None:
        new = words.difference(self.known)
        self.repeated |= words - new
        if len(self.known) + len(new) > MAX_WORDS:
            # Where most words repeat, only those of these texts stay.
            kept = self.repeated if 2 * len(self.repeated) < MAX_WORDS else words - new
            self.known = {word: self.known[word] for word in kept}
            self.repeated = set()
        self.known.update(self._encode_words(new))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit bytes."""
        split = []
        for text in texts:
            # Special tokens tell case apart, and these letters have more than one lower-case form.
            if self.folds_case and not ("<" in text or "Σ" in text or "İ" in text):
                text = text.lower()
            split.append(text.replace("\n", " ").split(" "))
        self._learn({word for words in split for word in words})
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def read_definition(path: str) -> str:
    """The tokenizer's definition, checked to be one."""
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    if "model" not in json.loads(definition):
        raise ValueError(f"{path} is no tokenizer definition")
    return definition
