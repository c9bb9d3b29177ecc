"""Phrases against a count of every one (all texts are made up)."""

import random
import re
from collections import Counter

from fleetlog.llm import collocations as mined


def expected(rows, rarest, top):
    found, words = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        counts = found.setdefault(lang, Counter())
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            piece = re.findall("[^ \t]+", piece)
            words[lang] += len(piece)
            counts.update(tuple(piece[i : i + k]) for k in range(1, 5) for i in range(len(piece) - k + 1))
    out = []
    for lang, f in found.items():
        good = {p: a for p, a in f.items() if len(p) > 1 and a >= rarest}
        around = Counter()
        for p, a in good.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    around[p[i : i + k]] = max(around[p[i : i + k]], a)
        scored = []
        for p, a in good.items():
            if 100 * around[p] < 80 * a:
                score, _, l, r = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, p.decode(), -a, l, r, words[lang], -score))
    return sorted(out)


def made_up_texts(count):
    rng = random.Random(4)
    words = ["New", "york", "city", "hall", "Ä", "über", "日本", "a\x1fb", "\x00", "the", "of", "𝒳", "｡"]
    ends = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\x0b", "?!", "\r\n"]
    texts = ["".join(rng.choice(words) + rng.choice(ends) for _ in range(rng.randint(0, 60))) for _ in range(count)]
    return [(rng.choice(["en", "de", None, "und"]), text) for text in texts]


def test_phrases_equal_a_count_of_all(spark, monkeypatch):
    rows = [*made_up_texts(200), ("en", None), ("en", ""), (None, " . "), ("de", "new york city hall " * 300), ("xx", "once")]
    table = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, phrase int")
    for block, top in ((6 << 20, 2000), (500, 7)):
        monkeypatch.setattr(mined, "BLOCK_BYTES", block)
        got = mined.collocations(table, rarest=5, top=top)
        assert sorted(map(tuple, got.collect())) == expected(rows, 5, top)
    assert mined.collocations(table.limit(0)).isEmpty()


def test_a_full_filter_changes_no_count(spark, monkeypatch):
    rows = made_up_texts(60)
    table = spark.createDataFrame(rows, "lang string, text string")
    monkeypatch.setattr(mined, "number_filter", lambda numbers: mined.np.full(1 << 17, 255, "uint8"))
    assert sorted(map(tuple, mined.collocations(table, rarest=5).collect())) == expected(rows, 5, 2000)


def test_scores_are_exact_beyond_64_bits(spark):
    a = 3 * 10**15 + 1
    phrases = spark.createDataFrame([("en", "x y", 2, a), ("en", "x", 1, a + 7), ("en", "y", 1, a + 9)], "lang string, phrase string, words int, n bigint")
    assert mined.score_phrases(phrases).first().score == 2000000 * a // (2 * a + 16)
