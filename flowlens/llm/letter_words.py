"""Token ids of words of lower-case letters, merged side by side.

Byte-pair encoding joins the pair of lowest rank in a word, again and again.  Words of
equal length fill one matrix, and each step does one such merge in every row.
"""

from __future__ import annotations

import string
import unicodedata

import numpy as np

#: The split that keeps a run of letters, and one of marks, as a word of its own.
WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Bytes of the longest word merged here, since each merge is a step for all words.
LONGEST = 32
#: Marks that may follow a word and then are a word of their own.
MARKS = string.punctuation.replace("<", "")


def is_letters(word: str) -> bool:
    """Whether ``LetterMerges`` takes the word: Latin, Greek or Cyrillic letters in normal form."""
    return word.isalpha() and word.islower() and (
        len(word) <= LONGEST if word.isascii()
        else max(word) < "\u0530" and unicodedata.is_normalized("NFC", word) and len(word.encode()) <= LONGEST)


def fits(definition: dict) -> bool:
    """Whether runs of letters and of marks are words of a plain byte-level BPE model.

    Special tokens begin with '<', so words without it hold none.
    """
    model, split = definition["model"], definition["pre_tokenizer"] or {}
    steps = [{k: v for k, v in step.items() if k != "trim_offsets"} for step in split.get("pretokenizers", [])]
    return (steps == [{"type": "Split", "pattern": {"Regex": WORD_SPLIT}, "behavior": "Removed", "invert": True},
                      {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False}]
            and {step["type"] for step in (definition["normalizer"] or {}).get("normalizers", [])} <= {"NFC", "Lowercase", "Replace"}
            and model["type"] == "BPE" and definition["post_processor"] is None
            and not any(model.get(k) for k in ("dropout", "unk_token", "continuing_subword_prefix", "byte_fallback", "ignore_merges"))
            and all(token["content"].startswith("<") for token in definition["added_tokens"]))


class LetterMerges:
    """The merges of a tokenizer definition that ``fits``."""

    def __init__(self, definition: dict):
        vocabulary, suffix = definition["model"]["vocab"], definition["model"]["end_of_word_suffix"] or ""
        shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
        hidden = iter(range(256, 512))
        symbols = [chr(byte if byte in shown else next(hidden)) for byte in range(256)]
        self.inner = np.array([vocabulary[s] for s in symbols], np.int32)
        self.last = np.array([vocabulary[s + suffix] for s in symbols], np.int32)
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in definition["model"]["merges"]]
        self.made = np.array([vocabulary[left + right] for left, right in pairs], np.int32)
        #: Stands after a word's last symbol and is in no pair.
        self.end = max(vocabulary.values()) + 1
        #: A hash table of the pairs, where a taken slot sends a pair on to the next one.
        self.slots = np.full(1 << max(18, (4 * len(pairs)).bit_length()), -1, np.int64)
        self.ranks = np.full(len(self.slots), len(pairs), np.int32)
        keys = np.array([vocabulary[left] * (self.end + 1) + vocabulary[right] for left, right in pairs], np.int64)
        for rank, (key, slot) in enumerate(zip(keys.tolist(), self._slot(keys).tolist(), strict=True)):
            while self.slots[slot] >= 0:
                slot = (slot + 1) % len(self.slots)
            self.slots[slot], self.ranks[slot] = key, rank

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.int64) & (len(self.slots) - 1)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of pairs; the number of merges stands for none."""
        keys = left.astype(np.int64) * (self.end + 1) + right
        slot = self._slot(keys)
        held = self.slots[slot]
        further = np.flatnonzero((held != keys) & (held >= 0))
        while len(further):
            slot[further] = (slot[further] + 1) % len(self.slots)
            held = self.slots[slot[further]]
            further = further[(held != keys[further]) & (held >= 0)]
        return self.ranks[slot]

    def encode(self, words: list[str]) -> dict[str, bytes]:
        """Ids of each word as little-endian unsigned 32-bit bytes."""
        data = np.frombuffer("\n".join([*words, "\n" * LONGEST]).encode(), np.uint8)
        ends = np.flatnonzero(data == ord("\n"))[:len(words)]
        starts = np.append(0, ends[:-1] + 1)[:len(words)]
        sizes = ends - starts
        order, counts, ids = [], [], []
        for width in range(4, LONGEST + 4, 4):
            word = np.flatnonzero((sizes > width - 4) & (sizes <= width))
            size = sizes[word, None]
            chars, place = data[starts[word, None] + np.arange(width)], np.arange(width)
            symbols = np.full((len(word), width + 1), self.end, np.int32)
            symbols[:, :-1] = np.where(place < size - 1, self.inner[chars], np.where(place < size, self.last[chars], self.end))
            ranks = np.full(symbols.shape, len(self.made), np.int32)
            ranks[:, :-1] = self._rank(symbols[:, :-1].ravel(), symbols[:, 1:].ravel()).reshape(len(word), width)
            while len(word):
                place = ranks.argmin(axis=1)
                lowest = ranks[np.arange(len(word)), place]
                merged = lowest < len(self.made)
                if not merged.all():
                    done = symbols[~merged]
                    real = done != self.end
                    order.append(word[~merged])
                    counts.append(real.sum(axis=1))
                    ids.append(done[real])
                    word, symbols, ranks, place, lowest = (x[merged] for x in (word, symbols, ranks, place, lowest))
                row = np.arange(len(word))
                symbols[row, place] = self.made[lowest]
                kept = np.ones(symbols.shape, bool)
                kept[row, place + 1] = False
                symbols, ranks = (x[kept].reshape(len(word), x.shape[1] - 1) for x in (symbols, ranks))
                # Before the first symbol comes the last column, which is in no pair.
                for left in (place - 1, place):
                    ranks[row, left] = self._rank(symbols[row, left], symbols[row, left + 1])
        if not words:
            return {}
        joined = np.concatenate(ids).astype("<u4").tobytes()
        ends = (4 * np.cumsum(np.concatenate(counts))).tolist()
        return {words[word]: joined[start:end] for word, start, end in
                zip(np.concatenate(order).tolist(), [0, *ends], ends)}
