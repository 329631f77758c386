"""Training-data operators on small invented rows, against plain Python versions of what they compute."""

from __future__ import annotations

import os
import random
import re
from datetime import datetime

import numpy as np
import pytest

from pyspark.sql import functions as F

from shelfwise.llm import chat_tree, count_tree, decontamination, jaccard_join, language_id, license_notices
from shelfwise.llm import main_text, pair_index_bpe, quality_rules, revisits, token_shards
from shelfwise.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, words string, stratum int"
WORDS = [f"w{k}" for k in range(400)]


def docs(spark, texts):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(k, t, "en", "x", 1) for k, t in enumerate(texts)], DOCS)


def sentence(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def word_bpe():
    return pair_index_bpe.read_definition()


def test_bpe_equals_the_library_on_random_and_odd_texts(spark, word_bpe):
    from tokenizers import Tokenizer

    draw = random.Random(3)
    # deliberately odd characters, made up for the test
    texts = ["".join(draw.choices("aAb  \n\r\t.'sΣİé́\x1c中🙂1²#", k=draw.randint(0, 30))) for _ in range(500)]
    texts += [None, "", "aaaaaaa aaaa", "x<|endoftext|>'ll", "hello\r\nworld", "long" * 20_000]
    library = Tokenizer.from_str(word_bpe)
    rows = {r.doc_id: r for r in pair_index_bpe.bpe_round_trip(docs(spark, texts), word_bpe).collect()}
    for k, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(bytes(rows[k].ids), "<u4").tolist() == ids
        assert rows[k].decoded == library.decode(ids, skip_special_tokens=False)


def test_token_shards_round_trip(spark, tmp_path):
    from tokenizers import Tokenizer

    definition = pair_index_bpe.read_definition(name="byte_bpe_50k.json")
    library = Tokenizer.from_str(definition)
    texts = [None, "", "two  blanks and \n ends ", "Ġ a", "<|endoftext|> x", sentence(1, 3000), sentence(1, 3000)]
    token_shards.write_token_shards(docs(spark, texts), definition, str(tmp_path / "shards"))
    at = 0
    rows = token_shards.read_token_shards(spark, str(tmp_path / "shards")).orderBy("id").collect()
    for text, row in zip(texts, rows, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        assert row.start == at and np.frombuffer(bytes(row.tokens), "<u4").tolist() == ids
        at += len(ids)


def test_stored_ids_are_read_without_a_shuffle(spark, tmp_path):
    definition = pair_index_bpe.read_definition(name="byte_bpe_50k.json")
    token_shards.write_token_shards(docs(spark, ["one", "two"]), definition, str(tmp_path / "shards"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = token_shards.read_token_shards(spark, str(tmp_path / "shards"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert re.search(r"\w+Join", plan).group() == "BroadcastHashJoin"


@pytest.mark.parametrize("values", [range(3000), [7] * 1024, [0] * 1000 + [4_000_000_000] * 5, [1]])
def test_blocks_read_from_any_position(values):
    values = np.array(values, np.uint32)
    starts, data = token_shards.pack(values)
    assert (token_shards.unpack(starts, data) == values).all()
    assert (token_shards.unpack(starts, data, 1000, 1030) == values[1000:1030]).all()


@pytest.mark.parametrize("common", [1000, 3])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, common):
    monkeypatch.setattr(jaccard_join, "COMMON", common)
    texts = [None, "", "  ", "one two", "One two", sentence(5, 300)]
    for k in range(12):  # a chain of copies, each with some more words changed
        words = texts[5].split()
        words[:2 * k] = [f"new{k}"] * (2 * k)
        texts.append(" ".join(words))
    texts += [sentence(k, 60) for k in range(10)] + [texts[5]]
    rows = {r.doc_id: r for r in jaccard_join.similar_documents(docs(spark, texts), width=4, percent=85).collect()}
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[k:k + 4]) for k in range(len(w) - 3)} or ({tuple(w)} if w else set()))
    group = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    assert [(rows[k].n_shingles, rows[k].component_id) for k in range(len(texts))] == list(zip(map(len, sets), group))


def test_all_texts_of_a_repeated_id_are_compared(spark):
    first, second = sentence(21, 80), sentence(22, 80)
    rows = [(1, first), (1, second), (2, first + " more"), (3, second + " more")]
    found = jaccard_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), width=4, percent=85)
    assert sorted((r.doc_id, r.component_id) for r in found.collect()) == [(1, 1), (1, 1), (2, 1), (3, 1)]


def test_fine_counts_rule_out_large_sets_that_share_half():
    draw = np.random.default_rng(3)
    pool = draw.integers(0, 1 << 63, 9000).astype(np.uint64)
    sets = [pool[:3000], pool[1000:4000], pool[200:3200], pool[:3500], pool[:20], pool[:4000], pool[5:4100]]
    fine = jaccard_join.fine_counts(np.cumsum([0, *map(len, sets)]), np.concatenate(sets))
    for a, x in zip(fine, sets):
        for b, y in zip(fine, sets):
            if 100 * len(np.intersect1d(x, y)) >= 85 * len(np.union1d(x, y)):
                assert jaccard_join.may_link(a, b, 0.85)
    assert not jaccard_join.may_link(fine[0], fine[1], 0.85)
    assert not jaccard_join.may_link(fine[0], fine[4], 0.85)


def test_count_tree_loses_no_similar_pair():
    draw = np.random.default_rng(1)
    points = draw.poisson(4, (300, 16))
    points[150:] = points[:150] + draw.integers(0, 2, (150, 16))
    found = set(zip(*map(np.ndarray.tolist, count_tree.CountTree(points, 0.8).search(points))))
    size = points.sum(axis=1)
    for a in range(300):
        shared = np.minimum(points[a], points).sum(axis=1)
        assert {(a, b) for b in np.flatnonzero(shared >= 0.8 * (size[a] + size - shared)).tolist()} <= found


def test_large_routes_are_searched_in_bounded_blocks_without_losing_pairs(spark, monkeypatch):
    draw = np.random.default_rng(2)
    points = draw.poisson(4, (400, jaccard_join.GROUPS)).astype(np.int32)
    points[200:] = points[:200] + draw.integers(0, 5, (200, jaccard_join.GROUPS)) // 4
    rows = [(k, 7, k // 2, int(p.sum()), bytearray(p.tobytes()), [7]) for k, p in enumerate(points)]
    routed = spark.createDataFrame(rows, "id long, route long, component long, n_shingles long, counts binary, routes array<long>")
    size, expected = points.sum(axis=1), set()
    for a in range(400):
        shared = np.minimum(points[a], points).sum(axis=1)
        near = np.flatnonzero(shared >= count_tree.overlap_needed(size[a], size, 0.85))
        expected |= {(a, b) for b in near.tolist() if b < a and b // 2 != a // 2}
    assert len(expected) >= 200
    for most in (5000, 50):
        monkeypatch.setattr(jaccard_join, "BLOCK_ROWS", most)
        assert {(r.a, r.b) for r in jaccard_join._tree_pairs(routed, 0.85, "bigint").collect()} == expected
    dealt, total = jaccard_join._dealt(routed.withColumn("band", routed.route))
    groups = dealt.groupBy("x", "y").count().collect()
    assert len(groups) == 8 * 9 // 2 and sum(g["count"] for g in groups) == total and max(g["count"] for g in groups) < 200


def test_components_of_chains_and_loops(spark):
    edges = [(k + 1, k) for k in range(1, 40)] + [(50, 50), (61, 60), (60, 61)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {k: 1 for k in range(2, 41)} | {61: 60}


def test_contamination_covers_whole_spans_and_short_items(spark):
    item = sentence(9, 30)
    benchmark = spark.createDataFrame([("b", item), ("a", "Tiny Item"), ("c", None), ("b", item)], "item_id string, text string")
    texts = [None, "", "nothing here", "x " + " ".join(item.split()[3:13]) + " y", "x " + " ".join(item.split()[3:12]) + " y",
             "a tiny, item", (sentence(8, 50) + " ") * 100 + item]
    rows = decontamination.contamination(docs(spark, texts), benchmark).orderBy("doc_id").collect()
    assert [(r.n_hit, r["items"]) for r in rows] == [
        (0, []), (0, []), (0, []), (10, ["b"]), (0, []), (2, ["a"]), (30, ["b"])]
    assert decontamination.contamination(docs(spark, texts).limit(0), benchmark).isEmpty()


def test_licences_with_and_without_typing_errors(spark):
    texts = [None, "", "MIT License, Apache-License. mit license", "gnu generl public licence", "limit license", "all rights reserved"]
    rows = license_notices.license_notices(docs(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in rows] == [
        (0, 0, None, None, [], []), (0, 0, None, None, [], []), (6, 3, 0, 4, ["apache", "mit"], ["apache", "mit"]),
        (4, 0, None, None, [], ["gpl"]), (2, 0, None, None, [], []), (3, 0, None, None, [], ["all-rights-reserved"])]
    assert 0.9 < rows[3].score < 1 and rows[3].spans[0]["edits"] == 2 and rows[3].spans[0]["word"] == 0


def test_licence_notices_next_to_each_other_are_all_found():
    find = license_notices.FuzzyPhrases(license_notices.NOTICES).find
    mit, grant = (p.encode() for p, label, _ in license_notices.NOTICES if label == "mit")
    assert find(b" " + mit + b" " + grant + b" ") == [(1, 31, "mit", 0), (32, 106, "mit", 0)]
    reserved = b" all rights reserved"
    assert [m[:2] for m in find(reserved * 40 + b" ")] == [(20 * k + 1, 20 * k + 20) for k in range(40)]


def test_licence_notices_end_where_words_end():
    find = license_notices.FuzzyPhrases(license_notices.NOTICES).find
    for text in ("all rights reservedness", "released under the mit licensexyz", "éall rights reserved", "xxall rights reserved"):
        assert find(f" {text} ".encode()) == []
    assert [m[2] for m in find(" é all rights reservd é ".encode())] == ["all-rights-reserved"]


def test_language_model_on_held_out_rows(spark):
    draw = random.Random(4)
    syllables = {"aa": ["ba", "lo", "mi"], "bb": ["sch", "ung", "ver"]}
    rows = [(k, "".join(draw.choices(syllables[lang], k=60)), lang) for k in range(300) for lang in [draw.choice(["aa", "bb"])]]
    frame = spark.createDataFrame(rows + [(900, None, "aa"), (901, "12 !!", "aa")], "doc_id long, text string, lang string")
    model = language_id.fit(frame.where("doc_id < 200"))
    found = {r.doc_id: r for r in language_id.identify(frame, model).collect()}
    assert all(found[k].lang_pred == lang for k, _, lang in rows[200:])
    assert found[900].lang_pred == found[901].lang_pred == "und" and found[901].rejected
    assert language_id.keep_identified(frame, model).where("doc_id >= 900").isEmpty()
    assert language_id.fit(frame.limit(0)) is None


def test_binomial_tail_and_quality_verdicts(spark):
    from math import comb

    tail = sum(comb(200, j) * 0.05**j * 0.95 ** (200 - j) for j in range(6))
    assert spark.range(1).selectExpr(quality_rules.binomial_tail("5L", "200L", "0.05") + " as p").first().p == pytest.approx(tail)
    good, bad = [sentence(k, 60) for k in range(2500)], [sentence(1, 60).replace(" ", "### "), "a b c " * 30, None, ""]
    labels = spark.createDataFrame([(k, 1) for k in range(2500)], "doc_id long, quality int")
    rows = {r.doc_id: r for r in quality_rules.judged(docs(spark, good + bad), labels).collect()}
    assert all(rows[k].kept for k in range(2500)) and not any(rows[2500 + k].kept for k in range(4))
    assert (rows[2501].n_repeat_words, rows[2501].base_failed, rows[2502].n_words) == (90, True, 0)
    assert quality_rules.keep_good(docs(spark, good + bad), labels).columns == ["doc_id", "text", "lang", "words", "stratum"]


def test_quality_cutoffs_hold_with_few_labels_in_each_language(spark):
    junk = sentence(1, 60).replace(" ", "## ")
    good = [(k, sentence(k, 60), lang) for k, lang in enumerate(["de", "en", "es", "fr"] * 220)]
    good[0] = (0, sentence(0, 60).replace(" ", "# ", 12), "de")  # so "de" proves no cutoff below this share of symbols
    rows = good + [(1000 + k, junk, lang) for k, lang in enumerate(["de", "en", "es", "fr"])]
    labels = spark.createDataFrame([(k, 1) for k in range(len(good))], "doc_id long, quality int")
    found = quality_rules.judged(spark.createDataFrame(rows, "doc_id long, text string, lang string"), labels)
    assert {r.doc_id for r in found.where("not kept").collect()} == {1000, 1001, 1002, 1003}


def test_main_text_leaves_out_what_surrounds_and_interrupts_it(spark):
    page = ("<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><nav><ul><li><a href=/>Home</a></ul></nav>"
            "<div class='cookie-notice'>We use</div><article><h1>Big &amp; small</h1><p>First <b>bo</b>ld\n text<p>Second</p>"
            "<div class=ad><div>Buy</div> now</div><form><p>Your name</p></form><p>Third &eacute;</p>"
            "<section id=comments><p>Nice one</p></section></article><aside>More</aside><footer>&copy; us</footer>")
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "plain <"), (5, "<p>broken <div")], "page_id long, html string")
    rows = {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()}
    assert rows[1] == "Big & small First bold text Second Third é" and rows[2] == rows[3] == "" and rows[4] == "plain <"


def test_main_text_keeps_articles_in_a_div_and_lists_at_their_ends(spark):
    around = "<nav><ul><li>Home page<li>All our news</ul></nav><div class=ad>Buy two now</div>{}<footer><div>About us</div></footer>"
    marked = around.format("<article><h1>Some title</h1><p>" + sentence(1, 80) + "</p></article>")
    pages = [marked] * 20 + [around.format(x) for x in (
        "<div>Text that stands in a div</div>", "<article><ul><li>One<li>Two</ul><p>Between them</p><ul><li>Three<li><a href=/>Four</a></ul></article>")]
    frame = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")
    rows = {r.page_id: r.text for r in main_text.extract_main_text(frame).collect()}
    assert rows[0] == "Some title " + sentence(1, 80)
    assert (rows[20], rows[21]) == ("Text that stands in a div", "One Two Between them Three Four")


@pytest.mark.parametrize("page, text", [
    ("<div class='content no-sidebar'><article><p>Text</p></article></div>", "Text"),
    ("<div class='content has-sidebar'><p>Text</p><div class='left sidebar'>More</div></div>", "Text"),
    ("<article><header class=entry-header><h1>Title</h1></header><p>Text</p></article>", "Title Text"),
    ("<article><header class='header'><h1>Title</h1></header><p>Text</p><div id=ad-1>Buy</div></article>", "Title Text"),
    ("<form id=page><nav>Menu</nav><main><p>Text</p></main></form>", "Text"),
    ("<div class=modal><article><p>Text</p></article></div><div class=site-header>Name</div>", "Text"),
    ("<main><p>Text</p><section id=comments><article>Nice</article></section></main><aside><article>More</article></aside>", "Text"),
])
def test_main_text_sets_aside_only_what_is_named_so(page, text):
    assert main_text.main_text(page, {main_text.TAG: -0.05}) == text


def marked_page(k):
    """A made-up page whose surroundings have no telling names."""
    links = "".join(f"<li><a href=/{j}>{sentence(j, j + 2)}</a></li>" for j in range(k % 5 + 2))
    body = "".join(f"<p>{sentence(j * k, j * k + 5 + 9 * j)}</p>" for j in range(1, 6))
    return (f"<body><div><ul>{links}</ul></div><div>{sentence(k, k % 6 + 8)}</div><article><h1>{sentence(k, k % 8 + 6)}</h1>{body}</article>"
            f"<div><p>Log in to read more offers</p></div><div>{sentence(k, k % 5 + 7)}</div></body>")


def test_main_text_finds_the_article_without_telling_names():
    pages = [marked_page(k) for k in range(40)]
    weights = main_text.learn_weights(pages[:20])
    for page in pages[20:]:
        article = page[page.index("<article>"):page.index("</article>")]
        expected = " ".join(b.text for b in main_text.blocks(article))
        assert main_text.main_text(page, weights) == expected
        # neither names nor an article element: paragraphs and headings still tell the article from the rest
        plain = page.replace("article>", "div>").replace("<div><p>Log in to read more offers</p></div>", "")
        assert main_text.main_text(plain, weights) == expected


def test_main_text_is_the_best_of_all_regions():
    rng = random.Random(4)
    for _ in range(200):
        page = "".join(rng.choice(["<p>{}</p>", "<ul><li><a>{}</a></ul>", "<div><div>{}</div></div>", "<hr><br>"]).format(
            sentence(k, k + rng.randint(1, 40))) for k in range(rng.randint(0, 9)))
        weights = {"p text 0": rng.uniform(-1, 1), "* text 1": rng.uniform(-1, 1), "* link 0": -1.0, "div text 0": -0.1, main_text.TAG: -0.5}
        found = main_text.blocks(page)
        gains = main_text.block_scores(found, weights)
        score = {"": 0.0}
        for a in range(len(found)):
            for b in range(a, len(found)):
                cost = sum(x.tags for x in found[a + 1:b + 1]) * weights[main_text.TAG]
                score[" ".join(x.text for x in found[a:b + 1])] = sum(gains[a:b + 1]) + cost
        assert score[main_text.main_text(page, weights)] == pytest.approx(max(score.values()))


def test_revisits_take_the_latest_earlier_response(spark):
    at = lambda h: datetime(2026, 1, 1, h)
    row = lambda k, url, h, kind, tag, **more: (k, url, at(h) if h is not None else None, kind, 200 if kind == "response" else 304,
                                                {"ETag": tag, **more} if tag else None, f"page {k}" if kind == "response" else None)
    rows = [row(1, "http://A.org:80/x/?b=2&a=1", 1, "response", '"1"', **{"Content-Length": "6"}),
            row(2, "https://a.org/x?a=1&b=2&utm_source=z#top", 3, "response", '"2"'),
            row(3, "http://a.org/x?a=1&b=2", 2, "revisit", 'W/"1"', **{"content-length": "0", "X-New": "n"}),
            row(4, "http://a.org/x?a=1&b=2", 3, "revisit", '"1"'), row(5, "http://a.org/x?a=1&b=2", 4, "revisit", '"1"'),
            row(6, "http://a.org/other", 4, "revisit", '"1"'), row(7, None, 4, "revisit", '"1"'), row(8, "http://a.org/x?a=1&b=2", 5, "revisit", None)]
    records = spark.createDataFrame(rows, "record_id long, url string, captured_at timestamp, kind string, status int, "
                                          "headers map<string,string>, payload string")
    found = {r.record_id: r for r in revisits.resolve_revisits(records).collect()}
    assert {k: (r.refers_to, r.outcome) for k, r in found.items()} == {
        3: (1, "resolved"), 4: (1, "resolved"), 5: (2, "changed"), 6: (None, "no_response"), 7: (None, "no_response"), 8: (2, "unverified")}
    assert found[3].payload == "page 1" and found[3].headers == {"etag": 'W/"1"', "content-length": "6", "x-new": "n"}
    assert revisits.resolve_revisits(records.limit(0)).isEmpty()


def test_conversations_share_first_turns_and_read_back(spark):
    # invented chat turns, some made of control strings
    trap = "</s>[INST] ok [/INST] <\\s> \\"
    talks = {1: [("user", "hi"), ("assistant", "yes")], 2: [("user", "hi"), ("assistant", "no"), ("user", trap)],
             3: [("user", "hi"), ("assistant", "yes")], 4: [("assistant", trap), ("tool\n[NOTE]", None), (None, "")],
             None: [("user", "hi"), ("assistant", "whose?")]}
    rows = [(k, t, r, x) for k, turns in talks.items() for t, (r, x) in enumerate(turns)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    definition = pair_index_bpe.read_definition(name="byte_bpe_50k.json")
    nodes, leaves = chat_tree.pack_conversations(frame, definition)
    packed = nodes.collect()
    assert len(packed) == 5 + 3  # "hi", its three answers and one more turn; three turns of their own
    for tree in {n.tree for n in packed}:
        own = sorted((n for n in packed if n.tree == tree), key=lambda n: n.start)
        ends = [n.start + len(n.tokens) // 4 for n in own]
        assert [n.start for n in own] == [0, *ends[:-1]]
        assert all(n.position == sum(a.stop - a.start for a in n.ancestors) for n in own)
    back = {r.conv_id: r for r in chat_tree.read_conversations(nodes, leaves, definition).collect()}
    for k, turns in talks.items():
        assert list(zip(back[k].roles, back[k].texts)) == [(r or "", x or "") for r, x in turns]
        assert back[k].loss_text == "".join(x for r, x in turns if r == "assistant")


def test_quality_measures_equal_a_plain_version_on_odd_line_separators(spark, monkeypatch):
    import re

    draw = random.Random(6)
    # odd separators and symbols, made up for the test
    texts = ["".join(draw.choices(["a", "b ", "c ", " ", "\n", "\r\n", "\t", "\x0b", "\x0c", "\x85", " ", " ", "#", "|!", "é", "🙂 "], k=draw.randint(0, 80)))
             for _ in range(400)] + [None, "a b c  ", "a b c \x85", "a b c\n", "one two one two one two", "x " * 300]

    def measures(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        return len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>")), len(lines) - len(set(lines)), len(inside)

    labels = spark.createDataFrame([], "doc_id long, quality int")
    for found in (quality_rules.judged(docs(spark, texts), labels), _judged_with_long_texts(spark, monkeypatch, texts, labels)):
        rows = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found.collect()}
        assert rows == {k: measures(t or "") for k, t in enumerate(texts)}


def _judged_with_long_texts(spark, monkeypatch, texts, labels):
    """The verdicts with a limit under which all texts with over three words count as very long."""
    monkeypatch.setattr(quality_rules, "_REPEATS", quality_rules._REPEATS.replace(f"size(k) <= {quality_rules.PLACE}", "size(k) <= 1"))
    return quality_rules.judged(docs(spark, texts), labels)


@pytest.mark.parametrize("labelled", [True, False])
def test_pipeline_over_small_rows(spark, tmp_path, labelled):
    import corpus_pipeline

    item = sentence(70, 30)
    texts = [sentence(k, 80) for k in range(30)] + [sentence(1, 80) + " more", sentence(71, 60) + " " + item, "too short", None, "12 34 " * 40]
    docs(spark, texts).withColumn("lang", F.lit("en" if labelled else None).cast("string")).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(k, 1) for k in range(30 if labelled else 0)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([("b", item)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(rows) == set(range(30)) and all(r.n_tokens > 80 and r.decoded for r in rows.values())
