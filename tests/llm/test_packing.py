"""Tokenising and packing: exact round trips, and plans against a brute-force search."""

import os
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from talentrank.llm import packing


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def fewest(lengths, capacity):
    """The smallest number of sequences, by trying every place for every piece."""
    best = len(lengths)

    def put(i, room):
        nonlocal best
        if len(room) >= best:
            return
        if i == len(lengths):
            best = len(room)
            return
        for k in {r: k for k, r in enumerate(room) if r >= lengths[i]}.values():
            put(i + 1, [r - lengths[i] * (j == k) for j, r in enumerate(room)])
        put(i + 1, [*room, capacity - lengths[i]])

    put(0, [])
    return best


def test_plans_use_every_piece_once_in_few_sequences():
    rng = random.Random(1)
    over = 0
    for _ in range(200):
        lengths = sorted((rng.randint(1, 20) for _ in range(rng.randint(0, 10))), reverse=True)
        made = packing.plan(Counter(lengths), 20)
        used = Counter()
        for own, times in made:
            assert sum(own) <= 20
            for n in own:
                used[n] += times
        assert used == Counter(lengths)
        over += sum(times for _, times in made) - fewest(lengths, 20)
    assert over <= 4  # of about 600 sequences


def test_exact_combinations_fill_sequences_to_the_last_token():
    counts = {7: 10**9, 5: 10**9, 3: 2 * 10**9, 2: 10**9, 1: 10**9}  # 7 + 2 + 1, 5 + 3 + 2 and the like
    assert sum(times for _, times in packing.plan(counts, 21)) == -(-sum(n * k for n, k in counts.items()) // 21)
    assert packing.plan({}, 21) == []


def test_ids_are_those_of_the_tokenizer(vocabulary, monkeypatch):
    with open(vocabulary, encoding="utf-8") as file:
        encoder = packing.Encoder(file.read())
    whole = Tokenizer.from_file(vocabulary)
    whole.encode_special_tokens = True
    rng = random.Random(2)
    texts = ["", " ", "It's <|endoftext|> not the end", "a\r\n\r\n \t b　c ", "x" + " " * 200_000 + "y", "née 東京 👩‍👧 ½", "\x00\x1f "]
    texts += ["".join(rng.choices("ab Z9.'s\n é　", k=300)) for _ in range(50)]
    for chunk in (packing.CHUNK, 20):
        monkeypatch.setattr(packing, "CHUNK", chunk)
        for text in texts:
            assert encoder.ids(text).tolist() == whole.encode(text, add_special_tokens=False).ids, text[:50]
    assert encoder.ids(None).tolist() == []


def test_documents_come_back_from_their_sequences(spark, vocabulary):
    rng = random.Random(3)
    texts = [None, "", "same", "same", "word " * 500] + [" ".join(rng.choices(["bread", "oven", "yeast", "é"], k=rng.randint(1, 90))) for _ in range(80)]
    rows = [(i if i != 2 else None, t, "made up") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[9]], "doc_id long, text string, offset string")
    cut = packing.pieces(docs, vocabulary, capacity=64)
    placed = packing.place(cut.withColumn("offset", F.lit("replaced")), capacity=64)
    out = placed.collect()
    by_sequence = {}
    for r in sorted(out, key=lambda r: (r.sequence_id, r.offset)):
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for own in by_sequence.values():
        assert own[0].offset == 0 and own[-1].offset + own[-1].length <= 64
        assert all(a.offset + a.length == b.offset for a, b in pairwise(own))
    assert len(by_sequence) <= -(-sum(r.length for r in out) // 64) + 1
    ids = {r.sequence_id: np.frombuffer(r.ids, "<u4") for r in packing.sequences(placed).collect()}
    whole = Tokenizer.from_file(vocabulary)
    got = {}
    for r in sorted(out, key=lambda r: r.piece):
        piece = ids[r.sequence_id][r.offset:r.offset + r.length]
        assert piece.tobytes() == r.ids and r.start == len(got.get(r.doc_id, [])) * (r.piece > 0)
        if r.doc_id not in (9,):  # the repeated document
            got[r.doc_id] = [*got.get(r.doc_id, []), *piece.tolist()]
    assert got.keys() == {i for i, _, _ in rows} - {9}
    for doc_id, text, _ in rows:
        if doc_id != 9:
            assert got[doc_id] == [*whole.encode(text or "").ids, packing.END]
    pieces = sorted((r.piece, r.length) for r in out if r.doc_id == 4)
    assert len(pieces) > 2 and {n for _, n in pieces[1:]} == {64} and len([r for r in out if r.doc_id == 9]) % 2 == 0
    assert packing.place(cut.limit(0)).count() == 0
