"""Token operators agree with the public libraries they stand in for."""

import os
import random
import zlib
from collections import Counter
from itertools import product
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
import tiktoken
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from tablewash.llm import byte_bpe, token_counts, token_files
from tablewash.llm.jobs import vocabulary
from tests.llm.data import DOCUMENTS, documents

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = vocabulary("byte_bpe_multi_50k.tiktoken")
PIECES = vocabulary("piece_bpe_32k.model")
TRICKY = st.text(st.sampled_from(list("  \n\t'''srevlmdtabé1²٣.,!▁ 漢😀\r_\x00")), max_size=60)


@pytest.fixture(scope="module")
def public_encoder():
    return tiktoken.Encoding("public", pat_str=PATTERN, mergeable_ranks=byte_bpe.load_bpe(RANKS).ranks,
                             special_tokens={})


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(TRICKY, max_size=5))
def test_byte_encoder_equals_public_library_and_decodes(public_encoder, texts):
    bpe = byte_bpe.load_bpe(RANKS)
    for text, ids in zip(texts, bpe.encode(texts) if texts else []):
        assert np.frombuffer(ids, "<u4").tolist() == public_encoder.encode_ordinary(text)
        assert bpe.decode(ids, bpe.offsets(ids)) == text.encode()


@settings(max_examples=300, deadline=None)
@given(text=TRICKY)
def test_piece_counts_equal_public_library(text):
    public = sentencepiece.SentencePieceProcessor(model_proto=PIECES)
    assert token_counts.load_counter(PIECES).count(text) == len(public.encode(text))


def test_operators_take_odd_rows(spark, public_encoder):
    docs = documents(spark)
    encoded = byte_bpe.encode_texts(docs, RANKS)
    want = Counter((i, tuple(public_encoder.encode_ordinary(t or "")), (t or "").encode()) for i, t in DOCUMENTS)
    got = byte_bpe.decode_tokens(encoded, RANKS).collect()
    assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist()), bytes(r.decoded)) for r in got) == want

    public = sentencepiece.SentencePieceProcessor(model_proto=PIECES)
    counts = token_counts.count_tokens(docs, PIECES).collect()
    assert Counter(map(tuple, counts)) == Counter(
        (i, len((t or "").encode()), len(public.encode(t or ""))) for i, t in DOCUMENTS)


def test_operators_take_empty_tables(spark, scratch_dir):
    docs = documents(spark, [])
    assert byte_bpe.decode_tokens(byte_bpe.encode_texts(docs, RANKS), RANKS).count() == 0
    assert token_counts.count_tokens(docs, PIECES).count() == 0
    token_files.write_token_files(docs, scratch_dir + "/t", lambda: str.encode, 1)
    assert token_files.read_token_files(spark, scratch_dir + "/t").count() == 0


def test_token_files_hold_the_public_ids_in_order(spark, scratch_dir, monkeypatch):
    definition = vocabulary("word_bpe_49k.json").decode()
    public = Tokenizer.from_str(definition)
    rows = [r for r in DOCUMENTS if r[0] is not None] + [(i, f"Document {i}, ISN'T it? Été") for i in range(20, 60)]
    rows = [(i, t) for n, (i, t) in enumerate(rows) if i != 7 or n < 7]
    docs = documents(spark, rows).repartition(5)
    token_files.write_token_files(docs, scratch_dir + "/t",
                                  lambda: token_files.word_tokenizer(definition).encode, end_id=1)
    start, want = 0, []
    for i, text in sorted(rows, key=lambda r: r[0]):
        ids = public.encode(text or "", add_special_tokens=False).ids + [1]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    got = token_files.read_token_files(spark, scratch_dir + "/t").orderBy("id")
    assert [tuple(r) for r in got.collect()] == want


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.sampled_from(list("abÉéßñΣςİı'’.,1²\n \u0301漢한\u1100\u1161<|>AZ")), max_size=30)
       | st.text(max_size=20))
def test_word_cache_equals_public_tokenizer(text):
    definition = vocabulary("word_bpe_49k.json").decode()
    tokenizer = token_files.word_tokenizer(definition)
    public = tokenizer.tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(tokenizer.encode(text), "<u4").tolist() == public


@pytest.mark.parametrize("n,top", [(0, 1), (1, 1), (512, 2), (3000, 700), (5000, 50000)])
def test_wavelet_matrix_finds_and_counts(n, top):
    values = np.random.default_rng(n).integers(0, top, n).astype(np.uint32)
    matrix = token_files.WaveletMatrix.of(values)
    assert matrix.tokens().tolist() == values.tolist()
    rnd = random.Random(n)
    for i in rnd.sample(range(n), min(n, 40)):
        value = int(values[i])
        places = np.flatnonzero(values == value)
        assert matrix.token(i) == value
        assert matrix.count(value) == len(places)
        assert matrix.count(value, i) == int((places < i).sum())
        assert matrix.locate(value, int((places < i).sum())) == i
    assert matrix.count(top + 70000) == 0


def test_vocabulary_folder_is_a_parameter(tmp_path):
    (tmp_path / "v").write_bytes(b"abc")
    assert vocabulary("v", str(tmp_path)) == b"abc"
    assert Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").exists()


def test_known_words_with_other_case_or_marks_skip_the_library():
    encoder = token_files.WordTokenizer(vocabulary("word_bpe_49k.json").decode())
    text = "Élan!! river$$$ Über, don't."
    want, = encoder.tokenizer.encode_batch_fast([text], add_special_tokens=False)
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == want.ids
    encoder.encode("élan !! river $$$ $ über")
    encoder.tokenizer = None
    parts = [encoder.encode(w) for w in ("river", "!!", "élan", "$$$", "über", "$$$")]
    assert encoder.encode("River!! ÉLAN$$$ Über$$$") == b"".join(parts)


def test_rare_words_are_remembered():
    encoder = token_files.WordTokenizer(vocabulary("word_bpe_49k.json").decode())
    letters = "bcdfghjklmnpqrstvwxyz"
    text = " ".join(map("".join, product(letters, letters, letters, letters, "ae")))
    want = encoder.encode(text)
    encoder.tokenizer = encoder.tokenize = None
    assert encoder.encode(text) == encoder.encode(text.title()) == want
