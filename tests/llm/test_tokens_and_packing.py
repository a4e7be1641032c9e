"""Token ids, token counts and packed sequences against the tokenizer libraries."""

from __future__ import annotations

import os
import random
import zlib
from sys import getsizeof

import numpy as np
from tokenizers import Tokenizer, models, normalizers

from tests.llm.documents import documents, texts
from uapace.llm import tokens
from uapace.llm.packing import pack_documents
from uapace.llm.pattern_plan import nonnegative_least_squares, pack_lengths
from uapace.llm.queries import word_tokenizer
from uapace.llm.token_count import BLANK, PieceCounter, count_tokens, load_pieces
from uapace.llm.tokens import Memo, TextEncoder


def test_packing_keeps_every_token_in_its_place(spark):
    source = word_tokenizer()
    tokenizer = Tokenizer.from_str(source)
    rows = pack_documents(documents(spark), source, end_id=1, capacity=256).toPandas()
    assert set(rows.doc_id) == set(texts())
    for k, own in rows.sort_values("start").groupby("doc_id"):
        ids = np.array(tokenizer.encode(texts()[k] or "", add_special_tokens=False).ids + [1], "<u4")
        cut = range(0, len(ids), 256)
        assert own.start.tolist() == list(cut) and own.piece.tolist() == list(range(len(own)))
        assert own.ids_crc32.tolist() == [zlib.crc32(ids[i : i + 256].tobytes()) for i in cut]
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *np.cumsum(own.length)[:-1]] and own.length.sum() <= 256
    assert pack_documents(documents(spark, {}), source, end_id=1).count() == 0


def test_plan_places_every_length_near_the_least_number_of_sequences():
    lengths = np.minimum(np.exp(np.random.default_rng(0).normal(6, 1, 20_000)).astype(int) + 1, 4096)
    counts = np.bincount(lengths, minlength=4097)
    placed, sequences = np.zeros_like(counts), 0
    for many, inside in pack_lengths(counts, 4096):
        assert sum(n * each for n, each in inside) <= 4096
        sequences += many
        for n, each in inside:
            placed[n] += many * each
    assert (placed == counts).all() and sequences <= 1.01 * lengths.sum() / 4096 + 1


def test_one_very_frequent_short_length_fills_sequences_up():
    def sequences(counts):
        plan = pack_lengths(counts, 4096)
        placed = np.zeros_like(counts)
        for many, inside in plan:
            assert sum(n * each for n, each in inside) <= 4096
            for n, each in inside:
                placed[n] += many * each
        assert (placed == counts).all()
        return sum(many for many, _ in plan)

    alone = np.zeros(4097, np.int64)
    alone[100] = 1000
    assert sequences(alone) == 25  # 40 of them fit into one
    lengths = np.minimum(np.exp(np.random.default_rng(0).normal(6, 1, 20_000)).astype(int) + 1, 4096)
    for short in (7, 100, 700):
        counts = np.bincount(lengths, minlength=4097)
        counts[short] += 10_000
        least = -(-int(counts @ np.arange(4097)) // 4096)
        assert sequences(counts) <= 1.01 * least + 1


def test_lengths_that_fill_a_sequence_together_share_one():
    for lengths in ((1500, 1300, 1296), (1500, 1300, 1290), (4000, 96), (2048,)):
        counts = np.zeros(4097, np.int64)
        counts[list(lengths)] = 1000
        plan = pack_lengths(counts, 4096)
        assert sum(many for many, _ in plan) == (500 if len(lengths) == 1 else 1000)


def test_ids_equal_the_tokenizer_for_any_mix_of_letters_marks_and_blanks():
    source, rng = word_tokenizer(), random.Random(3)
    tokenizer, encoder = Tokenizer.from_str(source), TextEncoder(source)
    letters = ["İ", "Ş", "T", "i", "e\u0301", "\u0307", "Σ", "ß", "²", "5", "'", "'s", ".", "!?", "-", " ", " ", "\n", "\t", "\u00a0", "語", "<|endoftext|>"]
    texts = ["ŞTİ.", "İ.İ!", *("".join(rng.choices(letters, k=rng.randint(1, 30))) for _ in range(3000))]
    for text in texts:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_remembered_stretches_take_a_bounded_number_of_bytes(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 100_000)
    memo = Memo(lambda key: key.encode())
    for k in range(5000):
        assert memo[f"{k}語"] == f"{k}語".encode()
        assert memo[f"{k}" * 1000] == b"%d" % k * 1000
        assert sum(getsizeof(a) + getsizeof(b) for a, b in memo.items()) <= 100_000
    assert all(len(x) < tokens.LONG for x in memo)


def test_nonnegative_least_squares():
    a = np.array([[1.0, 0, 1], [0, 1, 1]])
    assert np.allclose(a @ nonnegative_least_squares(a, np.array([3.0, 1])), [3, 1])
    assert np.allclose(nonnegative_least_squares(np.eye(2), np.array([2.0, -1])), [2, 0])


def test_token_counts_equal_the_library_tokenizer(spark):
    pieces = load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    least = min(pieces.values())
    vocabulary = [("<unk>", 0.0), *pieces.items(), *((f"<0x{i:02X}>", least) for i in range(256))]
    library = Tokenizer(models.Unigram(vocabulary, 0, byte_fallback=True))
    library.normalizer = normalizers.Sequence([normalizers.Prepend(BLANK), normalizers.Replace(" ", BLANK)])
    for r in count_tokens(documents(spark), pieces).collect():
        text = texts()[r.doc_id]
        assert r.n_tokens == (len(library.encode(text, add_special_tokens=False).ids) if text else 0)
    assert count_tokens(documents(spark, {}), pieces).count() == 0


def test_equal_scores_go_to_the_piece_that_begins_first():
    assert PieceCounter({BLANK: -1.0, "a": -1.0, "b": -1.0, "c": -1.0, "ab": -1.0, "bc": -1.0, "abc": -2.0}).count("abc") == 2
