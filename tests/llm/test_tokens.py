"""Encoding, counting and token files against the libraries, brute force and round trips."""

from __future__ import annotations

import itertools
import os
import random
import struct
import zlib

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from millrace.llm import sentencepiece_codec as codec
from millrace.llm.lexicon import Lexicon
from millrace.llm.token_counts import Counter, token_counts
from millrace.llm.token_files import read_sequence, token_files, write_token_files
from tests.llm.conftest import ODD

@pytest.fixture(scope="module")
def model(tokenizers) -> str:
    return os.path.join(tokenizers, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def lexicon(model) -> Lexicon:
    with open(model, "rb") as file:
        return Lexicon(file.read())


def test_words_get_the_ids_of_the_library(lexicon):
    rng = random.Random(1)
    for _ in range(5000):
        text = "".join(rng.choice("abcdeinorstTHé .,ü門\n🎉") for _ in range(rng.randint(1, 14)))
        words = lexicon.words(lexicon.written(text))
        assert list(map(lexicon.encode, words)) == lexicon.library.encode(words), text


def test_common_words_are_single_pieces(model, lexicon):
    own = SentencePieceProcessor(model_file=model)
    texts = ["The government announced another international agreement",
             "When the train arrived at the station, nobody was waiting for the passengers who had travelled all night.",
             "In diesem Jahr wurden mehr als zwanzig neue Schulen gebaut", "def add(a, b):\n    return a + b"]
    ids = [lexicon.encode(lexicon.written(t)) for t in texts]
    assert len(ids[0]) == 6
    assert sum(map(len, ids)) <= 1.05 * sum(map(len, own.encode(texts)))


def test_best_path_beats_all_others(lexicon):
    def cuts(text):
        if not text:
            yield 0
        for end in range(1, len(text) + 1):
            if text[:end] in lexicon.scores:
                yield from (lexicon.scores[text[:end]] + rest for rest in cuts(text[end:]))

    for text in ("▁thening", "▁internation", "strasse"):
        assert lexicon.search(text, [0], len(text))[0][-1] == max(cuts(text))


def test_counts_are_those_of_the_encoder(lexicon):
    rng, counter = random.Random(2), Counter(lexicon)
    for _ in range(3000):
        word = "".join(rng.choice("▁aehinorst門🎉é\n") for _ in range(rng.randint(0, 14)))
        assert counter.count(word) == len(lexicon.encode(word)), word


def test_chunks_give_the_same_ids_as_whole_texts(spark, lexicon, model):
    rng = random.Random(3)
    made = ["".join(rng.choice(alphabet) for _ in range(900)) for alphabet in ("aeinorst", "aeinorst  ", "門a🎉 ▁\n")]
    docs = spark.createDataFrame([*enumerate(made), (3, "")], "doc_id long, text string")
    whole, cut = ({r.doc_id: r.ids for r in codec.encode(docs, model, chunk).collect()} for chunk in (1000, 50))
    assert cut == whole
    assert whole[0] == lexicon.encode(lexicon.written(made[0]))


def test_matrix_products_are_associative():
    rng = np.random.default_rng(4)
    a, b, c = rng.integers(-99, 0, (3, 5, 5))
    assert (codec.product(codec.product(a, b), c) == codec.product(a, codec.product(b, c))).all()


def test_matrices_combine_as_a_tree():
    rng = np.random.default_rng(5)
    for n in (1, 2, 3, 7, 200):
        matrices = np.where(rng.random((n, 4, 4)) < 0.2, codec.NONE, rng.integers(-99, 0, (n, 4, 4)))
        for k, found in enumerate(codec.before_each(matrices)[1:], 1):
            expected = matrices[0] if k == 1 else codec.product(expected, matrices[k - 1])
            assert (found == expected).all()


def test_decoding_returns_the_text(odd, model):
    encoded = codec.encode(odd, model, chunk=2000)
    rows = codec.decode(encoded, model).collect()
    one_pass = codec.encode(odd, model, chunk=2000, decoded=True).collect()
    assert sorted(map(str, rows)) == sorted(map(str, one_pass))
    texts = sorted((r.doc_id or -1, r.text) for r in rows)
    assert texts == sorted((i or -1, (t or "").replace("▁", " ")) for i, t in ODD)
    assert all(r.n_tokens == len(r.ids) for r in rows)
    counts = sorted((r.doc_id or -1, r.n_tokens) for r in token_counts(odd, model).collect())
    assert counts == sorted((r.doc_id or -1, r.n_tokens) for r in rows)


def test_token_files_hold_the_ids_of_whole_texts(odd, tokenizers):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    start, expected = 0, []
    for doc_id, text in sorted(ODD, key=lambda r: r[0] or -1):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append((doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))))
        start += len(ids)
    rows = token_files(odd, path, length=16).collect()
    assert sorted(map(tuple, rows), key=lambda r: r[1]) == expected


def test_sequences_are_read_in_place(spark, tokenizers, scratch):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    docs = spark.createDataFrame([(1, "a b c d e"), (2, "f g")], "doc_id long, text string").coalesce(1)
    (file,) = [r.file for r in write_token_files(docs.repartition(1), path, scratch, length=6).collect()][:1]
    ids, mask = read_sequence(file, 0)
    assert len(ids) == len(mask) == 6 and not ids.flags.owndata


def test_empty_tables(spark, model, tokenizers):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert codec.decode(codec.encode(docs, model), model).count() == 0
    assert token_counts(docs, model).count() == 0
    assert token_files(docs, os.path.join(tokenizers, "word_bpe_49k.json")).count() == 0
