"""Token ids against the library that the model belongs to (all texts are made up)."""

import os
import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from fleetlog.llm.pieces import PIECE_FILE, PieceCoder, document_pieces, encode_documents

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def odd_texts(count):
    rng = random.Random(1)
    bits = [" ", "  ", "▁", "▁▁", "e", "t", "th", "in", "er", "\n\n", "\t", "ß", "é", "日", "本", "😀", "\0", "10", "--", "==", "<s>", "</s>", "<0x41>", "<unk>", "ﬁ", "﻿"]
    texts = ["".join(rng.choices(bits, k=rng.randint(0, 40))) for _ in range(count)]
    return [*texts, None, "", " " * 9, " " * 17 + "a" + " " * 6, "a" * 3000, "word " * 20000, "x日" * 5000]


def test_ids_and_texts_equal_the_library(library):
    texts, coder = odd_texts(5000), PieceCoder(MODEL)
    ids, bounds = coder.encode(pa.array(texts, pa.string()))
    decoded = list(coder.decode(ids, bounds))
    for i, text in enumerate(texts):
        wanted = library.encode(text or "", add_eos=True)
        assert ids[bounds[i] : bounds[i + 1]].tolist() == wanted
        assert decoded[i] == library.decode(wanted)


def test_any_ids_decode_as_in_the_library(library):
    rng, coder = random.Random(2), PieceCoder(MODEL)
    for _ in range(2000):
        ids = [rng.choice([rng.randrange(3, 259), rng.randrange(3, 32000)]) for _ in range(rng.randint(0, 8))] + [2]
        assert list(coder.decode(np.array(ids, np.int32), np.array([0, len(ids)]))) == [library.decode(ids)]


def test_every_row_gets_its_ids(spark, library, tmp_path):
    rows = [(i % 5, text, i) for i, text in enumerate(odd_texts(50))] + [(None, "no id", 0)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, ids int")
    found = sorted(((r.doc_id or -1), r.ids) for r in encode_documents(table, MODEL).collect())
    assert found == sorted(((i or -1), library.encode(text or "", add_eos=True)) for i, text, _ in rows)
    table.write.parquet(str(tmp_path / "documents.parquet"))
    wanted = [library.encode(text or "", add_eos=True) for _, text, _ in rows]
    digests = sorted((len(ids), sha256(" ".join(map(str, ids)).encode()).hexdigest(), sha256(library.decode(ids).encode()).hexdigest()) for ids in wanted)
    assert sorted(tuple(r)[1:] for r in document_pieces(spark, str(tmp_path)).collect()) == digests
    assert encode_documents(table.limit(0), MODEL).isEmpty()
