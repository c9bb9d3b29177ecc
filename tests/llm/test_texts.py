"""Operators on texts, against plain Python versions on small made-up rows."""

import collections
import math
import os
import re

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
import xxhash
from pyspark.sql import functions as F

from fleetlog.llm import language_model, licence_scan, mixing, packing, quality, simhash, toxicity, urls

SCHEMA = "doc_id bigint, text string, lang string, source string, words string, row int, kept int"
LONG = " ".join(f"word{i % 977}" for i in range(6000))
COPY = " ".join(f"copied{i}" for i in range(300))
TEXTS = [
    "The cat sat on the mat. The cat sat on the rug.", None, "", "  \n", COPY, COPY, COPY + " more",
    "a b c a b c\na b c\n\na b c", "À  la\tcarte\u00a0#1 <|endoftext|>", LONG, "one", 'say "no"',
]


def rows(texts=TEXTS):
    return [(i, t, [None, "en", "fr"][i % 3], [None, "x", "x", "y"][i % 4], "clash", i, 0) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(rows(), SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_groups_equal_a_comparison_of_all_pairs(documents, nothing):
    def fingerprint(text):
        own = words(lowered(text))
        size = min(4, len(own))
        hashes = [xxhash.xxh64_intdigest(" ".join(own[i : i + size]), 42) for i in range(len(own) - size + 1)] if own else []
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(text) for text in TEXTS]
    group = list(range(len(TEXTS)))
    for _ in group:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 4)
    found = {r.doc_id: r for r in simhash.near_duplicate_groups(documents).collect()}
    assert [found[i].fingerprint % 2**64 for i in range(len(TEXTS))] == prints
    assert [found[i].component_id for i in range(len(TEXTS))] == group
    kept = simhash.keep_one_of_each_group(documents.unionByName(documents))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))
    assert simhash.near_duplicate_groups(nothing).count() == 0


def test_links_join_long_runs_and_chains():
    rng = np.random.default_rng(1)
    chain = np.bitwise_xor.accumulate(np.uint64(1) << rng.integers(0, 64, 200).astype(np.uint64))
    values = np.unique(np.concatenate([chain, rng.integers(0, 2**63, 100).astype(np.uint64)]))
    joined = {int(v): int(v) for v in values}

    def root(v):
        while joined[v] != v:
            v = joined[v]
        return v

    a, b = simhash._link_sorted(np.zeros(len(values), np.int64), values, 4)
    for x, y in zip(a.tolist(), b.tolist()):
        assert (x ^ y).bit_count() <= 4
        joined[root(x)] = root(y)
    for x in values.tolist():
        for y in values.tolist():
            assert (x ^ y).bit_count() > 4 or root(x) == root(y)


def test_pieces_hold_every_id_once_in_full_sequences(documents, nothing):
    folder = os.environ["TOKENIZER_DIR"]
    exact = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    pieces = packing.pack_documents(documents, folder).orderBy("doc_id", "start").collect()
    for i, text in enumerate(TEXTS):
        own = [p for p in pieces if p.doc_id == i]
        ids = exact.encode(text or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == ids
        assert [p.start for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
    filled = collections.defaultdict(int)
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled[p.sequence_id]
        filled[p.sequence_id] += p.length
    sizes = {p.sequence_id: p.sequence_tokens for p in pieces}
    assert sorted(sizes) == list(range(len(sizes)))
    assert sum(filled[s] < sizes[s] for s in sizes) <= documents.rdd.getNumPartitions()
    assert packing.pack_documents(nothing, folder).count() == 0


@pytest.mark.parametrize("broadcast", [0, 1000])
def test_sequences_follow_the_stored_order_and_fill_step_groups(spark, tmp_path, monkeypatch, broadcast):
    monkeypatch.setattr(packing, "MAX_BROADCAST_RUNS", broadcast)
    # Larger files come later, and Spark reads them first.
    texts = [(n, "word " * (40 + n)) for n in range(400)]
    spark.createDataFrame(texts, "doc_id long, text string").repartitionByRange(5, "doc_id").write.parquet(str(tmp_path / "t"))
    stored = spark.read.parquet(str(tmp_path / "t"))
    pieces = packing.pack_documents(stored, os.environ["TOKENIZER_DIR"], step_tokens=4096).collect()
    file_of = {row.doc_id: row.f for row in stored.selectExpr("doc_id", "_metadata.file_name AS f").collect()}
    files = [file_of[p.doc_id] for p in sorted(pieces, key=lambda p: p.sequence_id)]
    assert len(set(files)) == 5 and files == sorted(files)
    groups = collections.defaultdict(set)
    for p in pieces:
        groups[p.sequence_tokens, p.step_id].add(p.sequence_id)
    for tier in {tier for tier, _ in groups}:
        held = [len(groups[key]) * tier for key in sorted(groups) if key[0] == tier]
        assert all(tokens == 4096 for tokens in held[:-1]) and held[-1] <= 4096


def test_pairs_weigh_what_makes_their_tokens_likeliest():
    rng = np.random.default_rng(5)
    level, step = rng.integers(1, 4, 3000), rng.integers(-20, 60, 3000)
    step[rng.random(3000) < 0.5] = language_model._UNSEEN
    weights = language_model.fit_weights(level, step, np.full(3000, 10))
    ratio = np.where(step == language_model._UNSEEN, 0, 2.0 ** (step / language_model.RATIO_STEPS))
    tried = np.linspace(0.001, 0.999, 999)
    for own in (1, 2, 3):
        best = tried[np.argmax(np.log(1 - tried[:, None] + tried[:, None] * ratio[level == own]).sum(1))]
        assert abs(weights[own] - best) < 0.01


@pytest.mark.parametrize("broadcast", [4, 1_000_000])
def test_plain_scores_equal_exact_counts(documents, monkeypatch, broadcast):
    monkeypatch.setattr(language_model, "MAX_BROADCAST_WORDS", broadcast)
    learnt = F.col("doc_id") % 5 != 0
    tokens = [[*words(lowered(text)), "\n"] for text in TEXTS]
    counts = collections.Counter(t for i, own in enumerate(tokens) if i % 5 for t in own)
    total = sum(counts.values())
    for r in language_model.score_texts(documents, learnt).collect():
        own = tokens[r.doc_id]
        score = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(t in counts for t in own), total)
        assert r.base_score == pytest.approx(score)
        assert r.score < 0


def test_nothing_learnt_gives_scores_without_words(documents, nothing):
    assert language_model.score_texts(nothing, F.lit(True)).count() == 0
    assert {r.n_known for r in language_model.score_texts(documents, F.lit(False)).collect()} == {0}


def test_measures_equal_plain_counts(documents, nothing):
    found = {r.document.doc_id: r for r in quality.measure(documents).collect()}
    for i, text in enumerate(TEXTS):
        own, places, seen, repeated = words(text), collections.defaultdict(list), set(), 0
        for at in range(len(own) - 2):
            places[tuple(own[at : at + 3])].append(at)
        covered = {at + k for where in places.values() if len(where) > 1 for at in where for k in range(3)}
        for line in (text or "").split("\n"):
            repeated += bool(words(line)) and line in seen
            seen.add(line)
        r = found[i]
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(own), sum(map(len, own)), symbols)
        assert (r.n_dup_lines, r.n_repeat_words) == (repeated, len(covered))
    assert quality.drop_poor(nothing).count() == 0
    assert quality.drop_poor(documents).columns == documents.columns


def test_toxic_texts_are_told_apart(spark, nothing):
    # Made-up insults among ordinary words.
    texts = [" ".join(f"plain{(i * 7 + j) % 40}" for j in range(60)) + (" zounds varlet" * 3 if i % 2 else "") for i in range(120)]
    documents = spark.createDataFrame(rows([*texts, None]), SCHEMA)
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)] + [(None, 1), (81, None)], "doc_id bigint, toxic int")
    kept = sorted(r.doc_id for r in toxicity.drop_toxic(documents, labels).collect())
    assert kept == [*range(0, 120, 2), 120]
    assert toxicity.drop_toxic(documents, labels.limit(0)).count() == 121
    assert toxicity.drop_toxic(nothing, labels).count() == 0


def test_a_score_depends_on_the_text_alone(spark, monkeypatch):
    # Made-up insults; every text comes once in each language.
    texts = [" ".join(f"plain{(i * 7 + j) % 40}" for j in range(60)) + " varlet" * (i % 3) for i in range(90)] + ["", None]
    documents = spark.createDataFrame([(i, texts[i // 2], "fr" if i % 2 else "en") for i in range(184)], "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([(i, int(i // 2 % 3 > 0)) for i in range(120)], "doc_id bigint, toxic int")
    model = toxicity.train_toxicity(documents, labels)
    score = toxicity.toxicity_column(spark, model)(F.col("text"))
    scores = [row.score for row in documents.select("doc_id", score.alias("score")).orderBy("doc_id").collect()]
    assert scores[::2] == scores[1::2]
    assert [x >= 0.5 for x in scores[::2]] == [i % 3 > 0 for i in range(90)] + [False, False]
    whole = toxicity.text_evidence(model, pa.array(texts))
    monkeypatch.setattr(toxicity, "SLICE_BYTES", 700)
    assert (toxicity.text_evidence(model, pa.array(texts)) == whole).all()


def test_no_source_is_a_block_off_its_share(documents, nothing):
    weights = mixing.whole_parts({"a": 5, "b": 3, None: 1.5, "d": 0.01})
    steps, period = mixing.schedule(weights), sum(weights.values())
    assert sorted(step for own in steps.values() for step in own) == list(range(period))
    for name, own in steps.items():
        assert all(abs(sum(s < t for s in own) - weights[name] * t / period) < 1 for t in range(period + 1))
    assert sorted(r.doc_id for r in mixing.in_mixed_order(documents).collect()) == list(range(len(TEXTS)))
    assert mixing.mixed_order(nothing).count() == 0


def test_a_licence_is_found_however_it_is_set(spark):
    known = licence_scan.known_licences(spark)
    mit = {r.licence: r.text for r in known.collect()}["MIT"]
    other = mit.upper().replace("\n", "\r\n ").replace("<YEAR> <COPYRIGHT HOLDERS>", "2020 Made Up").replace("LICENSE", "Licence")
    documents = spark.createDataFrame(rows([mit, other, mit + " But not on Mondays.", "", None]), SCHEMA)
    found = {r.doc_id: r.licence for r in licence_scan.find_licences(documents, known).collect()}
    assert found == {0: "MIT", 1: "MIT", 2: None, 3: None, 4: None}


def test_headings_and_list_marks_do_not_matter(spark):
    known = licence_scan.known_licences(spark)
    texts = {r.licence: r.text for r in known.collect()}
    mit = texts["MIT"][texts["MIT"].index("Permission is") :]
    bsd = texts["BSD-3-Clause"][texts["BSD-3-Clause"].index("Redistribution and") :]
    starred = re.sub(r"(?m)^(\s*)\d\.", r"\1*", bsd)
    asked = [mit, "The MIT License (MIT)\n\n" + mit, "BSD 3-Clause License\n\n" + bsd, starred, *texts.values()]
    found = licence_scan.find_licences(spark.createDataFrame(rows(asked), SCHEMA), known).collect()
    found = {r.doc_id: r.licence for r in found}
    assert [found[i] for i in range(len(asked))] == ["MIT", "MIT", "BSD-3-Clause", "BSD-3-Clause", *texts]
    assert {"Apache-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0", "CC0-1.0"} <= set(texts)


def test_the_longest_rule_decides(spark):
    # Made-up addresses.
    pages = ["https://A.Example.ORG/es/1?x", "http://b.org/z", "http://example.org/en/12", "x://y.com/de/", "http://c.net/q", "no", None]
    found = urls.judge_urls(spark.createDataFrame(list(enumerate(pages)), "page_id int, url string"))
    found = {r.page_id: r for r in found.collect()}
    assert [found[i].rule for i in range(7)] == ["example.org/es/", "org/", "example.org/en/1", "com/de/", None, None, None]
    assert [found[i].verdict for i in range(4)] == ["block", "allow", "block", "block"]
    assert (found[0].host, found[0].path, found[5].host, found[6].path) == ("a.example.org", "/es/1", "", "")
    assert {r.verdict for r in found.values()} <= {"allow", "block"}
