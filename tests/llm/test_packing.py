"""Packing keeps every token, in order and without gaps."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pandas as pd
from tokenizers import Tokenizer

from lockdesk.llm import packing
from lockdesk.llm.words import WordMemo

ROWS = [None, "", "A word, then <|endoftext|> and más ÉCLAIR 12 日本語 x́ ΣΑΣ İ", "tie " * 50, "tie " * 50, "long text " * 900, "x" * 3000]


def test_pieces_are_the_tokenizers_ids(spark, texts, vocabularies):
    file = os.path.join(vocabularies, "word_bpe_49k.json")
    own = Tokenizer.from_file(file)
    rows = packing.pack(texts(*ROWS), file, capacity=64, keep_ids=True).collect()
    pieces = {(r.doc_id, r.piece): r for r in rows}
    sequences = defaultdict(list)
    for doc, text in enumerate(ROWS):
        ids = own.encode(text or "", add_special_tokens=False).ids + [1]
        for piece, at in enumerate(range(0, len(ids), 64)):
            r, cut = pieces.pop((doc, piece)), ids[at:at + 64]
            assert (r.start, r.length, list(r.ids)) == (at, len(cut), cut)
            assert r.ids_crc32 == zlib.crc32(np.array(cut, "<u4").tobytes())
            sequences[r.sequence_id].append((r.offset, r.length))
    assert not pieces
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [at for at, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 64


def test_few_sequences_are_opened():
    sizes = np.sort(np.random.default_rng(1).lognormal(6, 1.2, 20_000).astype(int).clip(1, 4096))[::-1]
    sequence, offset = packing.place(sizes, 4096)
    assert len(set(sequence)) <= 1.002 * sizes.sum() / 4096 + 1
    assert (offset + sizes).max() <= 4096


def test_no_rows(texts, vocabularies):
    assert packing.pack(texts("a").limit(0), os.path.join(vocabularies, "word_bpe_49k.json")).count() == 0


def test_plain_words_merge_as_in_the_library(vocabularies):
    rng, file = np.random.default_rng(3), os.path.join(vocabularies, "word_bpe_49k.json")
    words = ["".join(rng.choice(list("theandTIONéßŁ.,!'s1"), rng.integers(1, 14))) for _ in range(3000)] + ["a" * 77, "é" * 40 + "..."]
    own, tokens = Tokenizer.from_file(file), packing.WordTokens(file)
    for word, ids in zip(words, tokens([w.encode() for w in words])):
        assert np.frombuffer(ids, "<u4").tolist() == own.encode(word, add_special_tokens=False).ids, word


def test_letters_are_looked_up_once_in_any_case_and_punctuation(vocabularies):
    file, asked = os.path.join(vocabularies, "word_bpe_49k.json"), []
    own, tokens = Tokenizer.from_file(file), packing.WordTokens(file)
    known = WordMemo(lambda words: asked.extend(words) or tokens(words))
    texts = ["The cat, THE Cat!", "", " the\n\tcat***  don't İ Ǆ É. ", "a\x1cb\u00a0c <|endoftext|> <|ENDOFTEXT|>", "J\u030c K\u212a"]
    for _ in range(2):
        found = packing.text_ids(pd.Series(texts), known, 7)
        assert [x.tolist() for x in found] == [own.encode(t, add_special_tokens=False).ids + [7] for t in texts]
    assert len(asked) == len(set(asked)) and {b"the", b"cat"} < set(asked) and not {b"The", b"cat,"} & set(asked)
