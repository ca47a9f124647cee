"""Encoding equals the tokenizers library's, and decoding is the exact way back."""

import os
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lockdesk.llm import lexicon

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PAIRS, OWN = lexicon.BytePairs(FILE), Tokenizer.from_file(FILE)
ROWS = [None, "", " ", "the the the", "  two  spaces \n\n and\ttabs \r\n end ", "don't <|endoftext|> stop<|endoftext|>", "aaaaaaaaaaaaaaa",
        "日本語 naïve é 😀 \xa0 x", "long " * 3000 + "tail", "x" * 2000, "\n a", "a \n \n b", "1 2  3   4"]


def test_texts_encode_as_the_library_does(spark, texts):
    docs = texts(*ROWS)
    encoded = lexicon.encode(docs, FILE, lexicon.build_lexicon(docs, FILE, most=4))
    got = {r.doc_id: r for r in lexicon.decode(encoded, FILE).collect()}
    for i, text in enumerate(ROWS):
        ids = OWN.encode(text or "", add_special_tokens=False).ids
        assert list(got[i].ids) == ids
        assert got[i].text == OWN.decode(ids, skip_special_tokens=False) == (text or "")


@settings(max_examples=400, deadline=None)
@given(st.text(st.sampled_from(" \n\tabT's1é.日")) | st.text(st.characters(max_codepoint=0x2FFF, exclude_categories=["Cs", "Cn", "Cc"])))
def test_split_words_encode_by_themselves(text):
    first, *rest = lexicon.split_words(text)
    assert np.frombuffer(b"".join(PAIRS([first, *(" " + w for w in rest)])), "<u4").tolist() == OWN.encode(text).ids


def test_transducer_holds_exactly_its_entries():
    rng = random.Random(2)
    words = {bytes(rng.choices(b"abc", k=rng.randint(1, 7))) for _ in range(400)}
    entries = {w: np.array([len(w), *w], "<u4") for w in words}
    table = lexicon.Lexicon(lexicon.compile_lexicon(entries))
    asked = sorted(words) + [bytes(rng.choices(b"abcd", k=rng.randint(0, 8))) for _ in range(400)]
    for word, ids in zip(asked, table.find(asked)):
        assert (ids is None) == (word not in words)
        assert ids is None or ids.tolist() == [len(word), *word]
    assert len(table.final) < len({w[:i] for w in words for i in range(8)})  # suffixes are shared


def test_lookups_in_a_mapped_file_give_plain_arrays(tmp_path):
    # Cutting a file's map into pieces takes far longer than cutting an array.
    np.save(tmp_path / "words.npy", lexicon.compile_lexicon({b"the": np.array([5, 6], "<u4"), b"a": np.array([7], "<u4")}))
    found = lexicon.Lexicon(np.load(tmp_path / "words.npy", mmap_mode="r")).find([b"the", b"an", b"a"])
    assert [None if x is None else x.tolist() for x in found] == [[5, 6], None, [7]]
    assert {type(x) for x in found} == {np.ndarray, type(None)}


def test_words_after_a_space_encode_as_in_the_library():
    words = ["the", "", "cat...", "...", "don't", "a<|endoftext|>", "<|endoftext|>", "naïve,", "日本", "1a", "a\n \nb"]
    for word, ids in zip(words, PAIRS.after_space(words)):
        assert np.frombuffer(ids, "<u4").tolist() == OWN.encode(" " + word, add_special_tokens=False).ids, word


def test_frequent_words_are_counted_in_all_documents(texts):
    # One word in every tenth document, another in each of the last few, and words that stand once.
    docs = texts(*[f"once{i}" + " tenth" * (i % 10 == 0) + " late late" * (i >= 29_990) for i in range(30_000)])
    assert set(lexicon.frequent_words(docs, 2)) == {"tenth", "late"}
    assert lexicon.frequent_words(docs, 1) == ["tenth"]


def test_no_rows(texts):
    docs = texts("a").limit(0)
    assert lexicon.encode(docs, FILE, lexicon.build_lexicon(docs, FILE)).count() == 0
