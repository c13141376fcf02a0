"""BPE encoding, token files and their compression, against the tokenizer libraries."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tidewater.llm import bpe, columnar, token_files

# Texts made up for the test: white space of all kinds, several scripts, repeated and null ids.
ODD = [(1, "a  b   c \n d\t e"), (2, None), (3, ""), (4, " lead trail "), (5, "x  y 　 z 日本 “q”   k"),
       (6, "it's I'll\n\n  go  "), (6, "it's"), (None, "né 12 3"), (7, " "), (8, "a "), (9, "b"),
       (10, "one <|endoftext|> the#" * 400)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame([(*row, 0, "x") for row in ODD], "doc_id long, text string, block int, ids string")


def tokenizer(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def test_encoding_equals_the_library_and_decodes_back(odd_docs):
    import tiktoken
    ranks = bpe.read_ranks(tokenizer("byte_bpe_multi_50k.tiktoken"))
    whole = tiktoken.Encoding("whole", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = bpe.decode(bpe.encode(odd_docs, ranks), ranks).collect()
    assert (sorted((str(r.doc_id), r.ids, bytes(r.decoded)) for r in got)
            == sorted((str(i), whole.encode_ordinary(t or ""), (t or "").encode()) for i, t in ODD))
    assert bpe.encode(odd_docs.limit(0), ranks).count() == 0


def test_ids_outside_the_vocabulary_fail(spark):
    ids = spark.createDataFrame([(1, [0, 5])], "doc_id long, ids array<int>")
    with pytest.raises(Exception, match="outside the vocabulary"):
        bpe.decode(ids, {b"a": 0}).collect()


def test_token_files_hold_every_document_in_order(spark, odd_docs, tmp_path):
    from tokenizers import Tokenizer
    path = tokenizer("byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    token_files.write_token_files(odd_docs, token_files.tokenizer_json(path), f"{tmp_path}/files", end_id=2)
    got = sorted(token_files.read_token_files(spark, f"{tmp_path}/files").collect(), key=lambda r: r.start)
    assert [str(r.id) for r in got] == ["None", *map(str, (1, 2, 3, 4, 5, 6, 6, 7, 8, 9, 10))]
    assert (sorted((str(r.id), r.ids) for r in got)
            == sorted((str(i), whole.encode(t or "", add_special_tokens=False).ids + [2]) for i, t in ODD))
    assert [r.start for r in got] == [0, *np.cumsum([r.n_ids for r in got])[:-1]]
    assert all(r.crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in got)
    token_files.write_token_files(odd_docs.limit(0), token_files.tokenizer_json(path), f"{tmp_path}/none")
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_grammar_round_trip_and_random_access():
    draw = random.Random(5)
    docs = [[draw.choice([1, 1, 2, 3]) for _ in range(draw.choice([0, 1, 500, 4000]))] for _ in range(40)]
    docs += [[7] * 5000, [], [1, 2] * 3000]
    starts = np.cumsum([0, *map(len, docs)])
    made = token_files.compress(np.array(sum(docs, [])), starts)
    assert len(made.symbols) < starts[-1] / 4
    assert token_files.expand(made).tolist() == sum(docs, [])
    left = Counter(pair for a, b in pairwise(made.starts) for pair in pairwise(made.symbols[a:b].tolist()))
    assert max(left.values()) < token_files.LEAST_USES
    for i, doc in enumerate(docs):
        assert token_files.expand(made, i, i + 1).tolist() == doc


@pytest.mark.parametrize("kept", [0, 3, 1000])
def test_words_of_earlier_shards_are_not_encoded_again(monkeypatch, kept):
    monkeypatch.setattr(token_files, "_KEPT_WORDS", kept)
    with open(tokenizer("byte_bpe_50k.json"), encoding="utf-8") as file:
        coder = token_files._Tokenizer(file.read())
    encode_new, asked = coder.encode_new, []
    monkeypatch.setattr(coder, "encode_new", lambda words: asked.append(words.to_pylist()) or encode_new(words))
    # Texts made up for the test: stops after words and digits, and words that come back.
    for text in ["One word, one word. At 3.14, it's U.S.A.!?", "one word; it's né, x.y...", "", "one word, at 3,000. 日本."]:
        _, codes, distinct, _ = columnar.pieces(pa.array([text.encode()], pa.large_binary()), at_stops=True)
        ids, begins = coder.encode_all(distinct)
        got = [i for code in codes for i in ids[begins[code]:begins[code + 1]].tolist()]
        assert got == coder.made.encode(text, add_special_tokens=False).ids
    words = [word for call in asked for word in call]
    assert b" word," not in words and words.count(b" word") == (1 if kept else 3)
    assert kept < 1000 or len(words) == len(set(words))
    coder.encode_all(pa.array([b"x" * 1000], pa.large_binary()))
    assert len(coder.words) <= kept and b"x" * 1000 not in coder.words.to_pylist()
