"""SentencePiece encoding and decoding by vectorised merge rounds.

The BPE merges of all distinct words of a batch run together on flat numpy arrays.
In each round every word finds its lowest pair rank (a segmented minimum) and merges
the leftmost pair of that rank; the arrays are then compacted, and words without a
mergeable pair leave.  Ids equal those of the sentencepiece library without begin or
end ids.
"""

from __future__ import annotations

import codecs
import heapq
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.functions import arrow_udf

from flowlens.llm.arrow_text import WordCache, int_lists, text_chunks

SPACE = "▁"
NO_PAIR = np.iinfo(np.int32).max
#: Symbols from which a word, such as a long run of spaces, merges through a heap:
#: rounds over its whole length would take time that grows with the square of it.
LONG_WORD = 2_000

codecs.register_error("one_mark_per_byte", lambda error: ("�", error.start + 1))


class PieceCodec:
    """Encoder and decoder of one BPE model with byte fallback and identity
    normalisation; raises ValueError for a model of another kind."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        norm, trainer = proto.normalizer_spec, proto.trainer_spec
        if (trainer.model_type != trainer.BPE or not trainer.byte_fallback or norm.precompiled_charsmap
                or norm.remove_extra_whitespaces or not norm.add_dummy_prefix or not norm.escape_whitespaces):
            raise ValueError("needs a BPE model with byte fallback, a leading space and no normalisation")
        kinds = proto.SentencePiece
        normal = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == kinds.NORMAL}
        if any(SPACE in piece.lstrip(SPACE) for piece in normal):
            raise ValueError("pieces that span words can't be encoded word by word")
        self.byte_ids = np.zeros(256, np.int32)
        self.pieces: list[bytes] = []
        #: Ids whose text keeps its first space at the start of a decoded text.
        self.verbatim = {i for i, p in enumerate(proto.pieces) if p.type in (kinds.BYTE, kinds.UNKNOWN)}
        for i, p in enumerate(proto.pieces):
            if p.type == kinds.BYTE:
                self.byte_ids[int(p.piece[3:5], 16)] = i
                self.pieces.append(bytes([int(p.piece[3:5], 16)]))
            elif p.type == kinds.UNKNOWN:
                self.pieces.append(trainer.unk_surface.encode())
            elif p.type == kinds.NORMAL:
                self.pieces.append(p.piece.replace(SPACE, " ").encode())
            else:
                self.pieces.append(b"")
        self._index_pairs(normal, {i: p.score for i, p in enumerate(proto.pieces)})
        # A line feed in no piece ends every merge, so that words around it repeat more often.
        self.words = re.compile(r" *[^ \n]+| +|\n" if not any("\n" in p for p in normal) else r" *[^ ]+| +").findall
        self.cache = WordCache(self.encode_words)

    def _index_pairs(self, normal: dict[str, int], scores: dict[int, float]) -> None:
        """Characters as symbols, and each pair of symbols that makes a piece."""
        symbols = dict(normal)
        for piece in normal:
            for char in piece:
                symbols.setdefault(char, len(self.pieces) + len(symbols))
        self.char_ids = np.full(0x110001, -1, np.int32)
        self.char_ids[[ord(s) for s in symbols if len(s) == 1]] = [i for s, i in symbols.items() if len(s) == 1]
        self.char_ids[ord(" ")] = self.char_ids[ord(SPACE)]
        order = {score: rank for rank, score in enumerate(sorted({scores[i] for i in normal.values()}, reverse=True))}
        ranks = {piece: order[scores[i]] for piece, i in normal.items()}
        self.width = max(symbols.values()) + 1
        pairs = []
        self.one_by_one = np.zeros(self.width, bool)
        for piece, i in normal.items():
            for cut in range(1, len(piece)):
                left, right = piece[:cut], piece[cut:]
                if left in symbols and right in symbols:
                    pairs.append((symbols[left] * self.width + symbols[right], ranks[piece], i))
                # Where a merged piece can go on to one of the same or a lower rank, that
                # merge comes before the next one of this piece.
                for part in (left, right):
                    if part in normal and ranks[part] >= ranks[piece]:
                        self.one_by_one[normal[part]] = True
        keys, pair_ranks, merged = np.array(sorted(pairs), np.int64).T
        self.keys = np.append(keys, np.iinfo(np.int64).max)
        self.pair_ranks = np.append(pair_ranks, NO_PAIR).astype(np.int32)
        self.merged = np.append(merged, -1).astype(np.int32)

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Positions of pairs in the pair table; its last entry stands for none."""
        keys = left.astype(np.int64) * self.width + right
        at = np.searchsorted(self.keys, keys)
        at[(self.keys[at] != keys) | (left < 0) | (right < 0)] = len(self.keys) - 1
        return at

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word as little-endian 32-bit bytes."""
        chars = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int32)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        done: list = [b""] * len(words)
        starts = np.cumsum(lengths) - lengths
        long = np.flatnonzero(lengths >= LONG_WORD)
        for word in long:
            done[word] = self._ids(*self._merge_long(chars[starts[word]:starts[word] + lengths[word]]))
        short = np.flatnonzero((lengths > 0) & (lengths < LONG_WORD))
        if len(long):
            chars = chars[np.repeat(lengths < LONG_WORD, lengths)]
        self._merge_rounds(chars, short, lengths[short], done)
        return done

    def _merge_rounds(self, chars: np.ndarray, words: np.ndarray, lengths: np.ndarray, done: list) -> None:
        symbols = self.char_ids[chars]
        # A character that is in no piece never merges; its symbol is its negative code.
        symbols = np.where(symbols < 0, -1 - chars, symbols)
        word_of = np.repeat(np.arange(len(words)), lengths)
        pair = np.full(len(symbols), len(self.keys) - 1)
        if len(symbols) > 1:
            pair[:-1] = self._find(symbols[:-1], symbols[1:])
            pair[:-1][word_of[1:] != word_of[:-1]] = len(self.keys) - 1
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, word_of[1:] != word_of[:-1]])
            rank = self.pair_ranks[pair]
            lowest = np.minimum.reduceat(rank, starts)
            ended = lowest == NO_PAIR
            sizes = np.diff(np.r_[starts, len(symbols)])
            if ended.any():
                gone = np.repeat(ended, sizes)
                self._store(symbols[gone], words[word_of[starts[ended]]], sizes[ended], done)
                symbols, word_of, pair, rank = (x[~gone] for x in (symbols, word_of, pair, rank))
                lowest, sizes = lowest[~ended], sizes[~ended]
                if not len(symbols):
                    return
            merge = np.flatnonzero(rank == np.repeat(lowest, sizes))
            follows = np.r_[False, (merge[1:] == merge[:-1] + 1)]
            first_of_run = np.maximum.accumulate(np.where(follows, 0, np.arange(len(merge))))
            first_of_word = np.r_[True, word_of[merge[1:]] != word_of[merge[:-1]]]
            made = self.merged[pair[merge]]
            # Overlapping pairs merge from the left; one_by_one pieces one a round.
            take = ((np.arange(len(merge)) - first_of_run) % 2 == 0) & (first_of_word | ~self._lone(made, first_of_word))
            merge, made = merge[take], made[take]
            symbols[merge] = made
            keep = np.ones(len(symbols), bool)
            keep[merge + 1] = False
            at = merge - np.arange(len(merge))
            symbols, word_of, pair = symbols[keep], word_of[keep], pair[keep]
            changed = np.concatenate([at, at[at > 0] - 1])
            changed = changed[changed < len(symbols) - 1]
            pair[-1] = len(self.keys) - 1
            found = self._find(symbols[changed], symbols[changed + 1])
            found[word_of[changed] != word_of[changed + 1]] = len(self.keys) - 1
            pair[changed] = found

    def _lone(self, made: np.ndarray, first_of_word: np.ndarray) -> np.ndarray:
        """Whether only the first merge of a word may happen in this round."""
        return np.maximum.reduceat(self.one_by_one[made], np.flatnonzero(first_of_word))[np.cumsum(first_of_word) - 1]

    def _merge_long(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same merge order for one long word, through a heap of its pairs."""
        ids = self.char_ids[chars]
        symbols = np.where(ids < 0, -1 - chars, ids).tolist()
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        found = self._find(np.array(symbols[:-1]), np.array(symbols[1:]))
        heap = [(int(r), i, symbols[i], symbols[i + 1], int(self.merged[at]))
                for i, (r, at) in enumerate(zip(self.pair_ranks[found], found, strict=True)) if r != NO_PAIR]
        heapq.heapify(heap)
        alive = [True] * len(symbols)
        while heap:
            _, i, left, right, made = heapq.heappop(heap)
            j = after[i]
            if not alive[i] or symbols[i] != left or j >= len(symbols) or symbols[j] != right:
                continue
            symbols[i], alive[j], after[i] = made, False, after[j]
            if after[j] < len(symbols):
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(symbols):
                    at = int(self._find(np.array([symbols[a]]), np.array([symbols[b]]))[0])
                    if self.pair_ranks[at] != NO_PAIR:
                        heapq.heappush(heap, (int(self.pair_ranks[at]), a, symbols[a], symbols[b], int(self.merged[at])))
        kept = np.array(symbols)[np.array(alive)]
        return kept, np.array([len(kept)])

    def _ids(self, symbols: np.ndarray, sizes: np.ndarray) -> bytes:
        done = [b""]
        self._store(symbols, np.array([0]), sizes, done)
        return done[0]

    def _store(self, symbols: np.ndarray, words: np.ndarray, sizes: np.ndarray, done: list) -> None:
        """Write the words' ids; characters outside the vocabulary become bytes."""
        outside = (symbols < 0) | (symbols >= len(self.pieces))
        if outside.any():
            if (symbols >= len(self.pieces)).any():
                code = {int(i): c for c, i in enumerate(self.char_ids) if i >= len(self.pieces)}
                symbols = np.array([-1 - code[s] if s >= len(self.pieces) else s for s in symbols.tolist()])
            parts = [self.byte_ids[list(chr(-1 - s).encode("utf-8", "replace"))] if s < 0 else [s]
                     for s in symbols.tolist()]
            grown = np.fromiter(map(len, parts), np.int64, len(parts))
            sizes = np.add.reduceat(grown, np.cumsum(sizes) - sizes)
            symbols = np.concatenate(parts)
        data = symbols.astype("<i4").tobytes()
        ends = (np.cumsum(sizes) * 4).tolist()
        start = 0
        for word, end in zip(words.tolist(), ends, strict=True):
            done[word] = data[start:end]
            start = end

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts as little-endian 32-bit bytes; an empty text has none."""
        split = [self.words(" " + text.replace(SPACE, " ")) if text else [] for text in texts]
        self.cache.add_missing({word for words in split for word in words})
        return [b"".join(map(self.cache.__getitem__, words)) for words in split]

    def decode(self, ids: list[int]) -> str:
        """The text of an id sequence, without the space that encoding puts first."""
        data = b"".join(map(self.pieces.__getitem__, ids))
        if ids and ids[0] not in self.verbatim:
            data = data.removeprefix(b" ")
        return data.decode("utf-8", "one_mark_per_byte")


@lru_cache(maxsize=1)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def encoder(spark: SparkSession, model_path: str):
    """A column function from text to its ids (array<int>).

    A null or empty text has no ids.  ``model_path`` is read on the driver and the
    model, whose size is that of one vocabulary, is broadcast.
    """
    model = _shared_model(spark, model_path)

    def encode(texts: pa.Array) -> pa.Array:
        codec = _codec(model.value)
        return int_lists([ids for chunk in text_chunks(texts) for ids in codec.encode(chunk)])

    return arrow_udf(encode, "array<int>")


def decoder(spark: SparkSession, model_path: str):
    """A column function from ids to their text; null ids count as none."""
    model = _shared_model(spark, model_path)

    def decode(ids: pa.Array) -> pa.Array:
        codec = _codec(model.value)
        return pa.array([codec.decode(row.values.to_numpy().tolist() if row.is_valid else []) for row in ids], pa.string())

    return arrow_udf(decode, "string")


def round_trip(spark: SparkSession, model_path: str):
    """A column function from text to struct<ids, text>: its ids and the text decoded
    from them, in one pass through one Python worker."""
    model = _shared_model(spark, model_path)

    def code(texts: pa.Array) -> pa.Array:
        codec = _codec(model.value)
        ids = [row for chunk in text_chunks(texts) for row in codec.encode(chunk)]
        decoded = pa.array((codec.decode(np.frombuffer(row, "<i4").tolist()) for row in ids), pa.string())
        return pa.StructArray.from_arrays([int_lists(ids), decoded], ["ids", "text"])

    # Else the optimizer would run this once for each use of its fields.
    return arrow_udf(code, "struct<ids: array<int>, text: string>").asNondeterministic()


def _shared_model(spark: SparkSession, model_path: str):
    with open(model_path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())
