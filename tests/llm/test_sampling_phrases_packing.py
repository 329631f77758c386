"""Importance resampling, phrase mining and sequence packing against plain Python versions, on small invented rows."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from shelfwise.llm import importance_sampling, phrase_mining, sequence_packing
from shelfwise.llm.pair_index_bpe import read_definition

SCHEMA = "doc_id long, text string, lang string, n long, size int"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def docs(spark, texts, langs=None):
    """Documents with columns whose names the operators use themselves."""
    langs = langs or ["en"] * len(texts)
    return spark.createDataFrame([(k, t, g, 1, 1) for k, (t, g) in enumerate(zip(texts, langs))], SCHEMA)


def invented(seed, n, letters="abcé", gaps="    \n.,-!\t"):
    """Words of a tiny vocabulary with odd gaps, made up for the test."""
    draw = random.Random(seed)
    return "".join("".join(draw.choices(letters, k=draw.randint(1, 2))) + draw.choice(gaps) for _ in range(n))


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return len(words), [" ".join(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)]


def test_resampling_equals_a_plain_version(spark):
    texts = [None, "", "  ", "É1 x\x00y-Z", "w" * 5000] + [invented(k, 5 * k, "abXé") for k in range(40)]
    texts += [texts[30]] * 5
    target = [invented(99, 200, "aX"), None]
    rows = importance_sampling.resample(docs(spark, texts), docs(spark, target), percent=30, min_words=20).collect()
    buckets = [[zlib.crc32(f.encode()) % 10_000 for f in features(t)[1]] for t in texts]
    s, t = Counter(b for found in buckets for b in found), Counter(zlib.crc32(f.encode()) % 10_000 for x in target for f in features(x)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    want = {k: (features(x)[0], len(b), sum(map(gain, b))) for k, (x, b) in enumerate(zip(texts, buckets))}
    assert {r.doc_id: (r.n_words, r.n_features, r.weight) for r in rows} == want
    fit = sorted((r for r in rows if r.n_words >= 20), key=lambda r: (-r.score, r.doc_id))
    assert [r["rank"] for r in fit] == [k + 1 if k < len(fit) * 30 // 100 else None for k in range(len(fit))]
    assert all(r["rank"] is None for r in rows if r.n_words < 20)
    assert importance_sampling.resample(docs(spark, texts).limit(0), docs(spark, target)).isEmpty()


def phrases(texts, langs, least, most):
    """All phrases by their definition, from counts of every run of one to four words."""
    counts, total = {}, Counter()
    for text, lang in zip(texts, langs):
        f = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            f.update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        common = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {p[i:i + k] for p, a in common.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= 80 * f[p[i:i + k]]}
        rows = []
        for p, a in common.items():
            if p not in inner:
                score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                rows.append((" ".join(p), a, left, right, total[lang], score))
        rows.sort(key=lambda r: (-r[5], -r[1], r[0].encode()))
        yield from ((lang, rank, *row) for rank, row in enumerate(rows[:most], 1))


@pytest.mark.parametrize("every", [1, 4, 32])
def test_phrases_equal_a_plain_version_however_long_the_chunks(spark, monkeypatch, every):
    monkeypatch.setattr(phrase_mining, "EVERY", every)
    texts = [None, "", " . ", "a", "The the THE the " * 50, "one\ttwo-three. " * 4] + [invented(k % 20, 60) for k in range(60)]
    langs = [("en", "de", None)[k % 3] for k in range(len(texts))]
    found = phrase_mining.collocations(docs(spark, texts, langs), least=5, most=40)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(phrases(texts, langs, 5, 40))


def test_no_documents_have_no_phrases(spark):
    assert phrase_mining.collocations(docs(spark, [None, "x y"]), least=5).isEmpty()
    assert phrase_mining.collocations(docs(spark, ["x y"]).limit(0), least=1).isEmpty()


@pytest.mark.parametrize("lengths, most", [
    ([5], 1), ([600] * 50 + [424] * 50, 50), ([500] * 9, 5), ([10] * 1000, 10), ([340, 342, 342] * 30, 30),
    (list(range(1, 1024)), 512), ([400, 300, 324] * 20 + [512] * 4, 22)])
def test_sequences_hold_each_piece_once_and_few_are_used(lengths, most):
    lengths = np.array(lengths)
    packed = sequence_packing.pack_lengths(lengths)
    assert sorted(row for s in packed for _, row in s) == list(range(len(lengths)))
    assert all(sum(lengths[row] for _, row in s) <= 1024 for s in packed) and len(packed) <= most


def test_local_search_raises_squared_fill_and_empties_sequences():
    draw = np.random.default_rng(3)
    for lengths in (draw.integers(300, 420, 600), draw.integers(200, 520, 600)):
        first = sequence_packing.best_fit(lengths, 1024)
        after = sequence_packing.OpenSequences([list(s) for s in first], 1024).search()
        squares = lambda packed: sum(sum(n for n, _ in s) ** 2 for s in packed)
        assert squares(after) > squares(first) and len(after) < len(first)


def test_packed_sequences_read_back(spark, tmp_path):
    from tokenizers import Tokenizer

    definition = read_definition(name="byte_bpe_50k.json")
    library = Tokenizer.from_str(definition)
    # odd texts made up for the test
    texts = [None, "", " two  blanks \n ", "<|endoftext|> x", "\x00 a \x00b", " lead", "x\ny z", invented(1, 4000), invented(2, 900), invented(2, 900), "ab " * 1023]
    pieces = sequence_packing.token_pieces(docs(spark, texts), definition, str(tmp_path / "pieces"))
    places = sequence_packing.place(pieces)
    packed = {r.sequence_id: r for r in sequence_packing.sequences(pieces, places).collect()}
    assert all(len(r.tokens) == 4 * sum(r.lengths) <= 4096 for r in packed.values())
    read = {k: b"" for k in range(len(texts))}
    for r in pieces.join(places, "key").orderBy("doc_id", "piece").collect():
        assert r.start * 4 == len(read[r.doc_id]) and (r.piece == 0 or r.length == 1024)
        read[r.doc_id] += bytes(packed[r.sequence_id].tokens[4 * r.offset:4 * (r.offset + r.length)])
    for k, text in enumerate(texts):
        assert np.frombuffer(read[k], "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids + [2]
    none = sequence_packing.token_pieces(docs(spark, texts).limit(0), definition, str(tmp_path / "none"))
    assert sequence_packing.place(none).isEmpty()
