"""Spelling variants against a comparison of all pairs (all words are made up)."""

import random
import re
from collections import Counter
from zlib import crc32

import numpy as np

from fleetlog.llm.spellings import count_words, edit_pairs, group_spellings, near_words


def near(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def made_up_words(count, letters, longest, seed=3):
    rng = random.Random(seed)
    return sorted({"".join(rng.choices(letters, k=rng.randint(5, longest))) for _ in range(count)})


def test_composition_accepts_exactly_the_pairs_one_edit_apart():
    rng = random.Random(1)
    for _ in range(60):
        rows = sorted({(rng.randrange(3), bytes(rng.choices(b"ab\xe9", k=rng.randint(0, 5)))) for _ in range(rng.randint(1, 60))})
        cells, words = np.array([c for c, _ in rows]), [w for _, w in rows]
        found = [tuple(sorted(pair)) for pair in zip(*(x.tolist() for x in edit_pairs(words, cells)))]
        wanted = [(i, j) for i in range(len(rows)) for j in range(i + 1, len(rows)) if cells[i] == cells[j] and near(words[i], words[j])]
        assert sorted(found) == wanted


def test_near_words_are_whole_however_cells_are_split(spark):
    words = made_up_words(500, "abÿ", 8)
    table = spark.createDataFrame([(w, 3) for w in words], "word string, n bigint")
    wanted = sorted((a, b) for a in words for b in words if near(a, b))
    for max_cell in (20_000, 3):
        assert sorted((r.word, r.near) for r in near_words(table, max_cell).collect()) == wanted


def test_roots_follow_forms(spark):
    rng = random.Random(2)
    counts = {w: rng.choice([3, 3, 4, 6, 7, 12, 30, 100]) for w in made_up_words(300, "abc", 6)}
    form = {}
    for word, n in counts.items():
        best = min(((-counts[w], w) for w in counts if near(w, word)), default=None)
        if best and -best[0] >= 2 * n:
            form[word] = best[1]
    found = group_spellings(spark.createDataFrame(list(counts.items()), "word string, n bigint")).collect()
    assert len(found) == len(counts)
    for row in found:
        root = row.word
        while root in form:
            root = form[root]
        assert (row.form, row.root, row.n) == (form.get(row.word), root, counts[row.word])
        assert row.n_near == sum(near(w, row.word) for w in counts)
        assert row.form_n == (counts[row.form] if row.form else None)


def test_words_of_odd_texts(spark):
    texts = [None, "", "Größe GRÖßE größe, größe-größe", "naïve×x naïve÷ 日本naïve日本 naïve\0naïve", "word5word " * 400, "İstanbul " * 4]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(4, texts[4], "again")]
    for misspelt in (False, True):
        wanted = Counter()
        for doc_id, text, _ in rows:
            for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
                run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
                h = crc32(f"{doc_id}:{run}".encode())
                if misspelt and h % 97 == 0:
                    run = run[: h % len(run)] + run[h % len(run) + 1 :]
                wanted[run] += 1
        wanted = {w: n for w, n in wanted.items() if len(w) >= 5 and n >= 3}
        table = spark.createDataFrame(rows, "doc_id bigint, text string, word string")
        assert {r.word: r.n for r in count_words(table, misspelt).collect()} == wanted
    assert group_spellings(count_words(table.limit(0))).isEmpty()
