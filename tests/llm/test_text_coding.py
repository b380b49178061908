import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flowlens.llm import packing, sentencepiece_codec, word_tokens
from flowlens.llm.sentencepiece_codec import LONG_WORD, PieceCodec
from flowlens.llm.word_tokens import WordTokenizer, read_definition

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
#: Made-up snippets that are joined at random.
SNIPPETS = ["a", "The", "the ", " in", "don't", ".", ",", "  ", "\n", "\t", "é", "É", "İ", "Σ", "ß", "한", "中文", "𐍈", "▁", "12",
            "<s>", "<|endoftext|>", "\x00", "　", "!!", " " * 9]


def texts(n, seed=0):
    pick = random.Random(seed)
    return ["".join(pick.choices(SNIPPETS, k=pick.randrange(30))) for _ in range(n)]


def test_pieces_equal_the_library():
    codec, library = PieceCodec(open(MODEL, "rb").read()), sentencepiece.SentencePieceProcessor(model_file=MODEL)
    given = [*texts(3000), "", " " * (LONG_WORD + 7) + "the end", "ab" * LONG_WORD]
    for text, ids in zip(given, codec.encode(given), strict=True):
        ids = np.frombuffer(ids, "<i4").tolist()
        assert ids == library.encode(text)
        assert codec.decode(ids) == library.decode(ids)


def test_any_ids_decode_as_in_the_library():
    codec, library = PieceCodec(open(MODEL, "rb").read()), sentencepiece.SentencePieceProcessor(model_file=MODEL)
    pick = random.Random(1)
    for _ in range(2000):
        ids = [pick.randrange(3, 400 if pick.random() < 0.5 else 32000) for _ in range(pick.randrange(10))]
        assert codec.decode(ids) == library.decode(ids)


def test_round_trip_column_handles_null(spark):
    rows = spark.createDataFrame([(1, "Hello world", "x"), (2, None, "y"), (3, "", "z")], "doc_id long, text string, ids string")
    coded = {r.doc_id: r.c for r in rows.select("doc_id", sentencepiece_codec.round_trip(spark, MODEL)("text").alias("c")).collect()}
    assert coded[1].text == "Hello world" and len(coded[1].ids) > 1
    assert coded[2].ids == coded[3].ids == [] and coded[2].text == coded[3].text == ""


def test_word_ids_equal_the_library():
    ours, library = WordTokenizer(read_definition(WORDS)), Tokenizer.from_file(WORDS)
    given = texts(3000, seed=2)
    for text, ids in zip(given, ours.encode(given), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_word_ids_stay_right_when_words_are_forgotten(monkeypatch):
    monkeypatch.setattr(word_tokens, "MAX_WORDS", 300)
    ours, library = WordTokenizer(read_definition(WORDS)), Tokenizer.from_file(WORDS)
    for seed in range(30):
        given = texts(20, seed)
        for text, ids in zip(given, ours.encode(given), strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert len(ours.known) <= 600


def test_words_of_letters_merge_without_the_library(monkeypatch):
    ours, library = WordTokenizer(read_definition(WORDS)), Tokenizer.from_file(WORDS)
    pick = random.Random(3)
    # Made-up words, some with marks at their end.
    words = {"".join(pick.choices(letters, k=pick.randint(1, 14))) + pick.choice(["", "", ",", "...", "'", "$%&"])
             for letters in ("aeinrst", "ab", "éèüñaeßœ", "αβγός", "жийка") for _ in range(800)} | {"the" * 10 + "re", "a" * 32}
    given, encode = [], ours._encode_all
    monkeypatch.setattr(ours, "_encode_all", lambda some: given.extend(some) or encode(some))
    for word, ids in zip(words, ours.encode(list(words)), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(word, add_special_tokens=False).ids, word
    assert not any(char.isalpha() for word in given for char in word)


@pytest.mark.parametrize("seed", range(5))
def test_plan_holds_every_piece_in_few_sequences(seed):
    pick = random.Random(seed)
    lengths = Counter(min(100, int(pick.expovariate(1 / 30)) + 1) for _ in range(400))
    plan = packing.plan_sequences(lengths, 100)
    placed = Counter()
    for sequence, times in plan:
        assert sum(sequence) <= 100
        placed.update({length: n * times for length, n in Counter(sequence).items()})
    assert placed == lengths
    assert sum(times for _, times in plan) <= -(-sum(k * n for k, n in lengths.items()) // 100) + 1


def test_plan_finds_the_optimum_where_the_first_descent_misses_it():
    # 6+2+2, 5+5 and 4+3+3 fill three sequences; all pieces add up to just that.
    assert sum(times for _, times in packing.plan_sequences({6: 1, 2: 2, 5: 2, 4: 1, 3: 2}, 10)) == 3
    assert packing.plan_sequences({}, 10) == []


def test_packed_pieces_are_gapless(spark):
    rows = [(i, " ".join(["word"] * (i % 23))) for i in range(200)] + [(200, None), (201, ""), (202, "long " * 95)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    pieces = packing.token_pieces(spark, documents, WORDS, capacity=40).select("doc_id", "piece", "start", "length").checkpoint()
    packed = packing.pack(pieces, capacity=40).toPandas()
    assert len(packed) == pieces.count() and not packed.duplicated(["doc_id", "piece"]).any()
    assert packed[packed.doc_id == 202].sort_values("piece").length.tolist() == [40, 40, 16]
    assert packed[packed.doc_id == 200].length.tolist() == [1]
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum().tolist()[:-1]] and sequence.length.sum() <= 40


def test_nothing_packs_to_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, piece int, start long, length long")
    assert packing.pack(empty).count() == 0


def best_fit_decreasing(lengths, capacity):
    """Sequences needed when each piece goes where it leaves the least room, longest first."""
    rooms = []
    for length in sorted(lengths, reverse=True):
        room = min((room for room in rooms if room >= length), default=None)
        if room is None:
            room = capacity
        else:
            rooms.remove(room)
        rooms.append(room - length)
    return len(rooms)


def test_plans_need_no_more_sequences_than_best_fit():
    rng = random.Random(5)
    for _ in range(100):
        capacity = rng.choice([12, 40, 100])
        least = rng.randint(1, capacity // 3)
        lengths = [rng.randint(least, rng.choice([capacity // 2, capacity])) for _ in range(rng.randint(1, 120))]
        plan = packing.plan_sequences(Counter(lengths), capacity)
        assert Counter(length for pattern, times in plan for length in pattern * times) == Counter(lengths)
        assert all(sum(pattern) <= capacity for pattern, _ in plan)
        assert sum(times for _, times in plan) <= best_fit_decreasing(lengths, capacity)


def fewest_sequences(lengths, capacity):
    """The optimum, by trying every place for every piece."""
    def place(at, rooms):
        if at == len(lengths):
            return len(rooms)
        options = {room: place(at + 1, [*rooms[:i], room - lengths[at], *rooms[i + 1:]])
                   for i, room in enumerate(rooms) if room >= lengths[at]}
        return min([*options.values(), place(at + 1, [*rooms, capacity - lengths[at]])])

    return place(0, [])


def test_small_plans_are_optimal():
    rng = random.Random(6)
    for _ in range(40):
        lengths = [rng.randint(2, 12) for _ in range(7)]
        assert sum(times for _, times in packing.plan_sequences(Counter(lengths), 20)) == fewest_sequences(lengths, 20)


def test_packing_replaces_and_keeps_columns_of_clashing_names(spark):
    rows = [(at % 5, 10 if at % 3 else 4, -1, "a", "b", "c") for at in range(60)]
    pieces = spark.createDataFrame(rows, "doc_id long, length long, offset long, part string, place string, first string")
    packed = packing.pack(pieces, capacity=10).toPandas()
    assert list(packed.columns) == ["doc_id", "length", "part", "place", "first", "sequence_id", "offset"]
    assert len(packed) == 60 and set(packed.part) == {"a"} and set(packed.place) == {"b"}
    assert packed.groupby("sequence_id").length.sum().max() <= 10 and packed.sequence_id.nunique() == 50
    assert len(packed[["sequence_id", "offset"]].drop_duplicates()) == 60
