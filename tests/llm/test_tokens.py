"""Packing and token shards give back every id, on rows made up for the tests."""

import struct
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tablekit.llm import packing, token_shards
from tablekit.llm.tokens import WordEncoder, vocabulary_path
from tablekit.session import fresh_dir

TEXTS = [
    "A plain text, with words. And more!", None, "", " \n\t ", "don't 's,'t it's", "H̱ É combining",
    "<|endoftext|> and <|EndOfText|>", "x" * 5000, "many words " * 9000, "Ünïcode Straße İstanbul ΣΑΣ.", "same", "same",
]


def ids_of(text, end):
    return Tokenizer.from_file(vocabulary_path()).encode(text or "", add_special_tokens=False).ids + [end]


def unpack(data):
    return list(struct.unpack(f"<{len(data) // 4}I", data))


def test_words_give_the_ids_of_whole_texts():
    words = WordEncoder(vocabulary_path(), max_words=5)
    for texts in ([t or "" for t in TEXTS], ["same words", "again, and again."], ["same words. Here"]):
        ids, lengths = words.encode(pa.array(texts), 9)
        assert ids.tolist() == [i for text in texts for i in ids_of(text, 9)]
        assert lengths.tolist() == [len(ids_of(text, 9)) for text in texts]


def test_punctuation_is_apart_from_words():
    words = WordEncoder(vocabulary_path())
    for text in ("word (word) \"word\"; word! [word], élan: (élan)", "İ. (İ) \u0958. 'tis ('tis) dogs' _it's_ a-b. (ß)"):
        assert words.encode(pa.array([text]), 9)[0].tolist() == ids_of(text, 9)
        assert "word" in words.known and not {"(word)", "word!", "(élan)"} & words.known.keys()


def test_new_words_of_letters_are_encoded_together():
    # Made-up words, and some that are not letters alone.
    text = " ".join([f"{a}{b}él{c}" for a in "abcdefgh" for b in ("Æ", "on", "ß") for c in "xyzÉ"] + ["it's", "a1b2", "ǅ", "\u0958x", "...", "日本"])
    words = WordEncoder(vocabulary_path())
    tokenizer, seen = words.tokenizer, []

    def encode(texts, **options):
        seen.extend(texts)
        return tokenizer.encode_batch_fast(texts, **options)

    words.tokenizer = SimpleNamespace(encode_batch_fast=encode)
    assert words.encode(pa.array([text]), 9)[0].tolist() == ids_of(text, 9)
    assert len(seen) < 20 < len(words.known)
    # A vocabulary may not tell where words end, or may split them further.
    for ends in (False, True):
        words = WordEncoder(vocabulary_path())
        words.ends[:] = ends
        assert words.encode(pa.array([text]), 9)[0].tolist() == ids_of(text, 9)


def test_packing_holds_every_id_once(spark):
    table = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(2)
    rows = packing.pack_documents(table, vocabulary_path()).collect()
    for doc_id, text in enumerate(TEXTS):
        pieces = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)
        assert [i for r in pieces for i in unpack(r.ids)] == ids_of(text, 2)
        assert {r.doc_tokens for r in pieces} == {len(ids_of(text, 2))}
    sequences = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert sequences.get(row.sequence_id, 0) == row.offset
        sequences[row.sequence_id] = row.offset + row.length
    assert max(sequences.values()) <= packing.CAPACITY
    assert packing.pack_documents(table.limit(0), vocabulary_path()).count() == 0


def test_windows_come_out_nearly_equal():
    lengths = np.random.default_rng(1).integers(1, 400, 500)
    chosen = packing.fitting_windows(lengths, 4096)
    sums = np.bincount(chosen, weights=lengths)
    assert sums.max() <= 4096 and sums.max() - sums.min() <= 8


def test_shards_give_back_every_document(spark, monkeypatch):
    monkeypatch.setattr(token_shards, "SHARD_IDS", 8000)
    table = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)
    path = fresh_dir(spark, "shards")
    token_shards.write_token_shards(table, path, vocabulary_path())
    start = 0
    for row in sorted(token_shards.read_token_shards(spark, path).collect()):
        expected = ids_of(TEXTS[row.doc_id], 1)
        assert (row.start, row.n_tokens, unpack(row.ids)) == (start, len(expected), expected)
        start += row.n_tokens
    assert start == sum(len(ids_of(text, 1)) for text in TEXTS)
    stored = spark.read.parquet(path).selectExpr("sum(length(symbols)) AS n").first().n
    assert stored < start  # half of two bytes for each id


def test_no_frequent_pair_is_left_in_a_shard():
    text = np.append(np.random.default_rng(2).integers(5, 40_000, 1000), 1)
    ids, lengths = np.tile(text, 500), np.full(500, len(text))
    stored = token_shards.compress(ids, lengths)
    symbols = np.frombuffer(stored["symbols"], f"<u{stored['width']}")
    assert max(stored["doc_symbols"]) <= 2  # a copy is a symbol or two, however long the text is
    assert (token_shards.Grammar(stored["base"], stored["rules"], stored["rule_lengths"]).expand(symbols) == ids).all()

    ids = np.random.default_rng(3).zipf(1.3, 50_000) % 3000
    stored = token_shards.compress(ids, np.array([len(ids)]))
    symbols = np.frombuffer(stored["symbols"], f"<u{stored['width']}").astype(np.int64)
    assert np.unique(symbols[:-1] << 32 | symbols[1:], return_counts=True)[1].max() < token_shards.FREQUENT
    assert (token_shards.Grammar(stored["base"], stored["rules"], stored["rule_lengths"]).expand(symbols) == ids).all()


def test_compression_needs_little_memory_beside_the_ids():
    # Made-up ids, some far more frequent than others.
    ids = (np.random.default_rng(2).pareto(1.0, 1_000_000) * 50).clip(max=49_000).astype(np.uint32)
    tracemalloc.start()
    grammar = token_shards.compress(ids, np.full(1000, 1000))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 34 * len(ids)
    symbols = np.frombuffer(grammar["symbols"], f"<u{grammar['width']}")
    expanded = token_shards.Grammar(grammar["base"], grammar["rules"], grammar["rule_lengths"]).expand(symbols)
    assert (expanded == ids).all()
