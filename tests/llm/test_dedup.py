"""Line dedup, SimHash groups and components against brute-force versions on small made-up texts."""

import itertools
import random

import xxhash

from talentrank.llm import line_dedup, simhash_dedup
from talentrank.llm.components import connected_components

DOCS = "doc_id long, text string, lang string"


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))


def test_later_passages_go_and_the_first_stays(spark):
    rng = random.Random(1)
    passage = [words(rng, 20), "", words(rng, 25), words(rng, 12)]
    own = [words(rng, 15) for _ in range(6)]
    copy = "\n".join(words(rng, 9) for _ in range(10))
    rows = [
        (1, "\n".join([own[0], *passage, own[1]]), "en"),
        (2, "\n".join([own[2], *passage, own[3]]), "en"),
        (3, "\n".join([*passage[:1], own[4]]), None),  # 20 shared words are too few
        (4, copy, "en"), (5, copy, "en"), (6, None, "en"), (7, "", "en"), (None, own[5], "en"), (8, own[5], "en"), (8, own[5], "en"),
    ]
    out = line_dedup.remove_repeats(spark.createDataFrame(rows, DOCS)).collect()
    assert len(out) == len(rows)
    got = {r.doc_id: (r.text, r.removed_words) for r in out}
    assert got[1] == (rows[0][1], 0)
    assert got[2] == ("\n".join([own[2], own[3]]), 57)
    assert got[3] == (rows[2][1], 0)
    assert got[4] == (copy, 0) and got[5] == ("", 90)
    assert got[6] == (None, 0) and got[7] == ("", 0) and got[8] == (own[5], 0)


def repeated_lines(docs, least):
    """Every line inside a run of lines with `least` words that occurs earlier, by comparing all runs."""
    seen, gone = {}, set()
    runs = []
    for doc, text in docs:
        lines = [(i, x) for i, x in enumerate(text.split("\n")) if x.split()]
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                if sum(len(x.split()) for _, x in lines[a:b]) >= least:
                    runs.append((doc, lines[a][0], [i for i, _ in lines[a:b]], tuple(x for _, x in lines[a:b])))
    for doc, start, places, key in sorted(runs):
        if seen.setdefault(key, (doc, start)) != (doc, start):
            gone |= {(doc, i) for i in places}
    return gone


def test_repeats_equal_brute_force(spark):
    rng = random.Random(7)
    pool = [words(rng, rng.randint(1, 6)) for _ in range(8)]
    docs = [(i, "\n".join(rng.choice([*pool, words(rng, 4)]) for _ in range(rng.randint(1, 14)))) for i in range(60)]
    gone = repeated_lines(docs, 10)
    want = {d: "\n".join(x for i, x in enumerate(t.split("\n")) if (d, i) not in gone) for d, t in docs}
    out = line_dedup.remove_repeats(spark.createDataFrame([(d, t, "en") for d, t in docs], DOCS), min_words=10).collect()
    assert gone and {r.doc_id: r.text for r in out} == want


def fingerprint(text):
    tokens = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").replace("\n", " ").split(" ") if w]
    if not tokens:
        return 0
    shingles = [" ".join(tokens[i:i + 3]) for i in range(max(1, len(tokens) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_equal_brute_force(spark):
    rng = random.Random(3)
    base = [words(rng, 300).split(" ") for _ in range(6)]
    rows = [(None, "", "en"), (90, None, "en"), (91, " \n", "en"), (92, "Éa B", "en"), (92, "Éa B", "en")]
    for i in range(60):
        text = list(base[i % 6])
        for _ in range(rng.randint(0, 3)):
            text[rng.randrange(300)] = "changed"
        rows.append((i, " ".join(text).title() if i % 5 == 0 else " ".join(text), "en"))
    prints = [fingerprint(t) for _, t, _ in rows]
    root = list(range(len(rows)))
    for _ in rows:
        for a, b in itertools.combinations(range(len(rows)), 2):
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                root[a] = root[b] = min(root[a], root[b])
    smallest = {r: min((rows[i][0] for i in range(len(rows)) if root[i] == r and rows[i][0] is not None), default=None) for r in set(root)}
    want = sorted(((str(d), f"{prints[i]:016x}", smallest[root[i]]) for i, (d, _, _) in enumerate(rows)))
    out = simhash_dedup.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((str(r.doc_id), r.fingerprint, r.component_id) for r in out) == want
    assert len({w[2] for w in want}) < len(rows) - 10


def test_masks_cover_every_pair_of_bits():
    tables = simhash_dedup.masks()
    for a, b in itertools.combinations_with_replacement(range(64), 2):
        assert any(not m & (1 << a) and not m & (1 << b) for m in tables)


def test_components_of_chains_rings_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 201), (201, 202), (202, 200), (300, 300)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)} | {200: 200, 201: 200, 202: 200}


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert line_dedup.remove_repeats(none).count() == 0
    assert simhash_dedup.keep_one_each(none).count() == 0
