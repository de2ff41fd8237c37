"""The other corpus operators on small made-up rows: brute force, round trips and held-out accuracy."""

import base64
import gzip
import hashlib
import json
import pathlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from talentrank.llm import decontaminate, graded_quality, html_text, language_id, mixing, quality_rules, tool_calls, warc

DOCS = "doc_id long, text string, lang string, source string"


def brute_features(text):
    text = text or ""
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(tokens[i:i + 5]) for i in range(len(tokens) - 4)]
    twice = {w for w, n in Counter(windows).items() if n > 1}
    covered = {i + k for i, w in enumerate(windows) if w in twice for k in range(5)}
    lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\f\r")]
    return (len(tokens), sum(map(len, tokens)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered))


def test_quality_features_and_verdicts(spark):
    rng = random.Random(2)
    texts = [None, "", " \n\t", "é " * 30, "a b c d e a b c d e", "one two\n\none two\n \nsix #*", "word\x0b" * 4000]
    texts += [" ".join(rng.choice("ab") for _ in range(rng.randint(5, 60))) for _ in range(20)]
    texts += ["Plain words about bread and how long it should rest before the oven is hot enough for baking.",
              "BUY!! NOW!! CHEAP!! SHOES!! FOR!! EVERYBODY!! IN!! TOWN!! AND!! BEYOND!! TODAY!!"]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCS)
    out = {r.doc_id: r for r in quality_rules.quality_report(docs).collect()}
    for i, text in enumerate(texts):
        r, want = out[i], brute_features(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, text
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert not (r.base_failed and r.kept)
    assert out[len(texts) - 2].kept and out[len(texts) - 1].failed_rule == "capitals"
    assert {r.doc_id for r in quality_rules.keep_good(docs).collect()} == {i for i, r in out.items() if r.kept}
    assert quality_rules.keep_good(docs.limit(0)).count() == 0


def test_rules_are_tried_by_rejections_per_second():
    assert quality_rules.order_rules({"slow": (2.0, 0.5), "fast": (0.1, 0.1), "idle": (0.1, 0.0)}) == ["fast", "slow", "idle"]


def test_passages_are_found_whole_edited_and_not_elsewhere(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefghij", k=4))
    items = [[word() for _ in range(rng.randint(16, 60))] for _ in range(30)]
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(90, None), (91, "too short")], "item_id long, text string")
    rows = [(100, None, None, None), (101, "", None, None), (91, "not, Too short!", None, None), (102, "short too", None, None)]
    for i, item in enumerate(items):
        edited = list(item)
        for _ in range(int(0.125 * len(item))):
            edited[rng.randrange(len(edited))] = "edited"
        around = [word() for _ in range(200)]
        rows.append((i, " ".join([*around[:i * 5], *(item if i % 2 else edited), *around[i * 5:]]).upper() + ".", None, None))
        rows.append((1000 + i, " ".join(around + item[: len(item) // 2]), None, None))
    found = {(r.doc_id, i) for r in decontaminate.contaminated(spark.createDataFrame(rows, DOCS), bench).collect() for i in r.item_ids}
    assert (91, 91) in found  # a short item, word for word
    found.remove((91, 91))
    assert found <= {(i, i) for i in range(30)}
    assert {(i, i) for i in range(1, 30, 2)} <= found and len(found) >= 29


def test_long_passages_are_found_with_unknown_words_throughout():
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefghij", k=4))
    items = [[word() for _ in range(400)] for _ in range(20)]
    index = decontaminate.ItemIndex([(i, " ".join(words)) for i, words in enumerate(items)])
    for i, item in enumerate(items):
        # Made-up edits: every eighth word is one that no item has.
        edited = [f"new{k}" if k % 8 == 0 else w for k, w in enumerate(item)]
        assert [(found, distance) for found, distance, _ in index.find(" ".join([word(), *edited, word()]))] == [(i, 50)]


def test_mix_meets_targets_and_repeats_exactly(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(["w"] * rng.randint(0, 80)), None, rng.choice(["a", "a", "a", "a", "b", "c", None])) for i in range(600)]
    rows += [(600, None, None, "a"), (601, "w " * 5000, None, "b"), (601, "w " * 5000, None, "b")]
    docs = spark.createDataFrame(rows, DOCS)
    out = mixing.mix(docs).collect()
    assert len(out) == len(rows)
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len((text or "").split())
    # Share by weight, stop at three times the size, and share the rest again until nothing is over.
    weights, capped = {"a": 1, "b": 2, "c": 3, None: 1}, {}
    while True:
        level = (sum(sizes.values()) - sum(capped.values())) / sum(w for s, w in weights.items() if s not in capped)
        over = {s: 3 * sizes[s] for s, w in weights.items() if s not in capped and w * level > 3 * sizes[s]}
        if not over:
            break
        capped |= over
    taken = Counter()
    for r in out:
        taken[r.source] += r.taken
        assert r.taken <= 3 * r.size and r.source_size == sizes[r.source]
        assert r.target == pytest.approx(capped.get(r.source, weights[r.source] * level))
    assert all(taken[r.source] == pytest.approx(r.target, rel=0.02) for r in out)
    key = lambda rows: sorted((r.doc_id, r.taken, r.first_slot or -1) for r in rows)
    assert key(mixing.mix(docs.repartition(5)).collect()) == key(out)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_every_use_of_a_document_has_its_place_in_the_mix(spark):
    rng = random.Random(6)
    rows = [(i, "w " * rng.choice([0, 3, 40, 900]), None, rng.choice(["a", "a", "a", "b", None])) for i in range(300)] + [(300, None, None, "c")]
    docs = spark.createDataFrame(rows, DOCS)
    whole = {r.doc_id: r for r in mixing.mix(docs, blocks=64).collect()}
    pieces = sorted(mixing.mix_order(docs, blocks=64).collect(), key=lambda r: (r.slot, r.source or "", r.position))
    taken, first, run, block = Counter(), {}, Counter(), Counter()
    for r in pieces:
        # Read in slot order, the pieces of a source follow each other without a gap.
        assert r.position == run[r.source] and 0 <= r.from_word < r.to_word <= whole[r.doc_id].size
        run[r.source] += r.to_word - r.from_word
        block[r.source, r.slot] += r.to_word - r.from_word
        taken[r.doc_id] += r.to_word - r.from_word
        first.setdefault(r.doc_id, r.slot)
    assert {i: (taken[i], first.get(i)) for i in whole} == {i: (r.taken, r.first_slot) for i, r in whole.items()}
    for source in run:
        own = [words for (name, _), words in block.items() if name == source]
        assert max(own) - min(own) <= 1
    assert mixing.mix_order(docs.limit(0)).count() == 0


def test_small_sources_reach_their_targets_beside_a_large_one(spark):
    # 16 slots of about 1,900 words: one source fills a little more than a slot, the others far less.
    words = {"large": [100] * 280, "middle": [100] * 20, "small": [5, 3, 0], "tiny": [1]}
    rows = [(i, "w " * n, None, source) for i, (source, n) in enumerate((s, n) for s, sizes in words.items() for n in sizes)]
    out = mixing.mix(spark.createDataFrame(rows, DOCS), blocks=16).collect()
    taken, target = Counter(), {r.source: r.target for r in out}
    for r in out:
        taken[r.source] += r.taken
        assert (r.first_slot is not None and 0 <= r.first_slot < 16) == (r.taken > 0)
    assert all(taken[s] == pytest.approx(target[s], abs=0.5) for s in words)
    assert {(r.size, r.taken) for r in out if r.source in ("small", "tiny")} == {(5, 15), (3, 9), (0, 0), (1, 3)}


def test_archives_read_back_exactly(spark, scratch_dir):
    html = ["<p>é\r\n\r\n</p>", "same", "same", None, "", "x" * 200_000, "same"]
    rows = [(i, f"http://example.org/{i}" if i else None, h) for i, h in enumerate(html)]
    index = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"file://{scratch_dir}/warc", archive_bytes=1000)
    got = {r.record_id: r for r in warc.read_records(index).collect()}
    for i, h in enumerate(html):
        r, raw = got[f"urn:page:{i}"], (h or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode())
        newest = max(k for k, other in enumerate(html) if (other or "") == (h or ""))
        assert (r.record_type, r.refers_to) == (("response", None) if newest == i else ("revisit", f"urn:page:{newest}"))
        assert r.payload is None if newest != i else bytes(r.payload) == raw
    assert warc.read_records(index.where("page_id = 5")).count() == 1
    # Any gzip reader can read an archive whole.
    whole = b"".join(gzip.decompress(p.read_bytes()) for p in pathlib.Path(scratch_dir, "warc", "archives").glob("*.warc.gz"))
    assert whole.count(b"WARC/1.1\r\n") == len(html)


def test_language_of_unseen_texts(spark):
    rng = random.Random(8)
    # Invented languages, told apart by their syllables.
    syllables = {"aa": ["ka", "tu", "mo", "li"], "bb": ["sch", "err", "ung", "ein"], "cc": ["ção", "ñe", "lle", "qui"]}
    rows = [(i, " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(rng.randint(3, 200))), lang, None)
            for i in range(300) for lang in [rng.choice(list(syllables))]]
    docs = spark.createDataFrame([*rows, (900, None, "aa", None), (901, "123 !", "aa", None), (None, "katumo", None, None)], DOCS)
    out = language_id.predict(docs, language_id.train(docs)).join(docs, "doc_id").withColumn("held", language_id.held_out(F.col("doc_id"))).collect()
    held = [r for r in out if r.held and r.doc_id < 900]
    assert len(held) > 30 and sum(r.lang == r.lang_pred for r in held) / len(held) > 0.95
    assert {(r.lang_pred, r.score) for r in out if r.doc_id >= 900} == {("und", 0.0)}
    assert language_id.predict(docs, None).where("lang_pred != 'und'").count() == 0


def test_article_text():
    page = """<html><head><title>no</title></head><body><nav><a href=/>Home</a></nav><div class="sidebar">no</div>
    <div><h1>Bread &amp; butter</h1><section><p>First  paragraph of the article,<br>long enough<p>and another one that is long too.</section>
    <section><p>A later section belongs to the article as well.</p></section></div>
    <div id="comments"><p>A reader comment that is just as long as the text.</p></div><script>var x = "<p>no</p>"</script><footer>no</footer>"""
    assert html_text.main_text(page) == ("Bread & butter\n\nFirst paragraph of the article, long enough\n\nand another one that is long too."
                                         "\n\nA later section belongs to the article as well.")
    assert [html_text.main_text(x) for x in (None, "", "<p>", "plain", "</div></p>")] == ["", "", "", "plain", ""]


def test_wrappers_named_like_furniture_keep_their_article():
    text = "A long first paragraph of the article, with enough words to be read."
    for name in ("class='layout has-sidebar'", "class='post comments-open'", "id='search-result-page'", "class='page social'"):
        for tag in ("div", "article"):
            page = f"<body><div {name}><{tag}><p>{text}</p><p>{text}</p></{tag}></div><div class='box ad'><p>Buy these shoes now.</p></div></body>"
            assert html_text.main_text(page) == f"{text}\n\n{text}", (name, tag)


def test_capitals_count_over_the_whole_text():
    plain, loud = "plain words about bread " * 300, "LOUD WORDS ABOUT SHOES " * 300
    marked = lambda text: graded_quality.HASHED - graded_quality.SURFACE + 2 in graded_quality.features(text)
    assert marked(plain + loud) and marked(loud + plain)
    assert not marked(plain) and not marked(loud + plain * 3)


def test_grades_are_ordered(spark):
    rng = random.Random(9)
    # Made-up ratings: one telling word per grade among neutral ones.
    rows = [(i, " ".join([*rng.choices("abcdefghijklmnop", k=12), ["awful", "dull", "fine"][i % 3]]), i % 3) for i in range(300)]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", 2)], "doc_id long, text string, grade int")
    model = graded_quality.train(docs, docs)
    assert (model.thresholds[1:] > model.thresholds[:-1]).all()
    out = {r.doc_id: r for r in graded_quality.score(docs, model).collect()}
    assert sum(round(out[i].expected_grade) == g for i, _, g in rows) > 290
    assert not out[900].kept and not out[901].kept


def test_calls_are_linked_ordered_and_checked(spark):
    # Made-up calls: a chain, a ring, bad arguments, a missing result.
    ok = json.dumps({"b": 1, "a": "é"})
    calls = spark.createDataFrame([
        (1, "x", 1, "add", ok, None), (1, "y", 3, "add", ok, ["x"]), (1, "z", 2, "add", ok, ["y", "x"]),
        (1, "r", 4, "add", ok, ["s"]), (1, "s", 5, "add", ok, ["r"]), (2, "x", 1, "add", '{"b": true}', []),
        (2, "w", 2, "none", "{", []), (2, "u", 3, "add", ok, [])],
        "conv_id long, call_id string, turn long, name string, arguments string, needs array<string>")
    results = spark.createDataFrame([(1, c, "done") for c in "xyzrs"] + [(2, "x", "done"), (2, "q", "lost"), (2, None, "lost")], "conv_id long, call_id string, content string")
    tools = {"add": {"type": "object", "required": ["a"], "properties": {"a": {"type": "string"}, "b": {"type": "integer"}}}}
    out = {(r.conv_id, r.call_id): r for r in tool_calls.link_calls(calls, results, tools).collect()}
    assert [out[1, c].step for c in "xyzrs"] == [0, 1, 2, None, None]
    assert [out[k].status for k in ((1, "z"), (1, "r"), (2, "x"), (2, "w"), (2, "u"))] == ["ok", "unordered", "invalid", "invalid", "unanswered"]
    assert out[2, "x"].problems == ["/a: missing", "/b: not integer"]
    assert out[1, "x"].line == '{"call":{"arguments":{"a":"é","b":1},"id":"x","name":"add"},"result":"done"}'


def test_articles_are_whole_whatever_marks_or_wraps_them():
    # Made-up pages.
    text = ["A long first paragraph of the article, with enough words to be read.", "Another paragraph that says more about it, at some length.",
            "The second story has a paragraph of its own, which is long as well."]
    one, two, three = (f"<p>{t}</p>" for t in text)
    pages = {
        f"<body><form action=/><nav><a href=/>Home</a></nav><div>{one}{two}</div><input></form></body>": text[:2],
        f"<!DOCTYPE html><head><title>no</title><meta charset=utf-8><div>{one}{two}</div>": text[:2],
        f"<title>no</title><div>{one}{two}</div>": text[:2],
        f"<body><article><div>{one}</div><div>{two}</div></article><article>{three}</article></body>": text,
        f"<body><nav>no</nav><h1>Bread</h1>{one}<div class=ad>no</div><article>{two}{three}</article></body>": ["Bread", *text],
        f"<main>{one}{two}<div class='comment-list'><p>A reader liked it, and says so here.</p></div></main>": text[:2],
        f"<article>{one}<ul class='share-buttons'><li>Send</ul>{two}<div id=related_posts><p>Read this next</p></div></article>": text[:2],
        f"<article>{one}<section class='related-work'>{two}</section><form><p>Sign up for letters</p></form></article>": text[:2],
        f"<body><article>{one}{two}</article><article><a href=/next>Read the next story, about how to build an oven</a></article></body>": text[:2],
    }
    for page, want in pages.items():
        assert html_text.main_text(page) == "\n\n".join(want), page


def test_deep_and_long_pages():
    assert html_text.main_text("<div>" * 5000 + "deep" + "</div>" * 5000) == "deep"
    assert len(html_text.main_text("<article>" + "<p>word word</p>" * 50_000).split()) == 100_000


def test_recall_of_edited_passages():
    rng = random.Random(12)
    word = lambda: "".join(rng.choices("abcdefghij", k=4))
    items = [[word() for _ in range(n)] for n in (1, 3, 7, 8, 9, 16, 40, 120) for _ in range(10)]
    index = decontaminate.ItemIndex([(i, " ".join(words)) for i, words in enumerate(items)])
    met = 0
    for i, item in enumerate(items):
        edited = list(item)
        for _ in range(int(decontaminate.MAX_EDITS * len(item))):  # replaced, dropped or doubled words
            at = rng.randrange(len(edited))
            edited[at:at + 1] = rng.choice([["made-up"], [], [edited[at]] * 2])
        around = [word() for _ in range(60)]
        met += i in [found for found, *_ in index.find(" ".join([*around[:20], *edited, *around[20:]]))]
    assert met >= 0.97 * len(items)


def test_odd_calls_are_kept_and_told_apart(spark):
    # Made-up calls: half a surrogate pair, endless nesting, and calls without an id.
    deep = "[" * 100_000 + "]" * 100_000
    calls = spark.createDataFrame([
        (1, "x", 1, "add", r'{"a":"\ud800"}', None), (1, "y", 2, "add", deep, None), (1, None, 3, "add", '{"a":1}', None),
        (1, None, 3, "add", '{"a":1}', ["x"]), (1, None, 3, "add", '{"a":1}', ["x"]), (None, "z", 4, "add", '{"a":1}', None),
        (1, "x", 9, "add", "{}", None)], "conv_id long, call_id string, turn long, name string, arguments string, needs array<string>")
    results = spark.createDataFrame([(1, "x", "done"), (1, None, "lost"), (None, "z", "lost")], "conv_id long, call_id string, content string")
    out = tool_calls.link_calls(calls, results, {"add": {"type": "object"}}).collect()
    assert sorted((r.conv_id or 0, r.call_id or "", r.turn, r.step, r.status) for r in out) == [
        (0, "z", 4, 0, "unanswered"), (1, "", 3, 0, "unanswered"), (1, "", 3, 1, "unanswered"), (1, "", 3, 1, "unanswered"),
        (1, "x", 1, 0, "ok"), (1, "y", 2, 0, "invalid")]
    assert r'{"a":"\ud800"}' in next(r.line for r in out if r.call_id == "x")
    assert next(r.problems for r in out if r.call_id == "y") == ["/: nested too deeply"]


def test_without_two_grades_nothing_is_kept(spark):
    docs = spark.createDataFrame([(1, "bread", 2), (2, None, None)], "doc_id long, text string, grade int")
    for rows in (docs, docs.limit(0)):
        assert graded_quality.train(rows, rows) is None
        assert [(r.expected_grade, r.kept) for r in graded_quality.score(rows, None).collect()] == [(None, False)] * rows.count()
