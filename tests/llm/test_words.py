"""What is kept between blocks of words, and merging of many words at once."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from lockdesk.llm import lexicon
from lockdesk.llm.merging import cut_ids
from lockdesk.llm.words import WordMemo


def test_frequent_words_are_computed_once_however_many_follow():
    asked = []
    known = WordMemo(lambda words: asked.extend(words) or map(len, words), limit=20)
    for i in range(50):
        words = {"the", "and", *(f"rare{i}-{j}" for j in range(5))}
        known.learn(words)
        assert {w: known[w] for w in words} == {w: len(w) for w in words}
        assert len(known) + len(known.earlier) <= 20
    assert len(asked) == len(set(asked)) == 252


def test_letters_and_punctuation_merge_as_in_the_library(vocabularies):
    file, rng = os.path.join(vocabularies, "byte_bpe_50k.json"), random.Random(2)
    own, merger = Tokenizer.from_file(file), lexicon.BytePairs(file).merger
    words = ["".join(rng.choices("abTé×÷ɏɐİ.,'s1日 \n<|", k=rng.randint(0, 6))) for _ in range(9000)] + ["the", "cat...", "naïve,"]
    plain, ids, count = merger.merge_spaced(words)
    assert plain[-3:].all() and not plain.all()
    for word, found in zip([w for w, p in zip(words, plain) if p], cut_ids(ids, count)):
        assert np.frombuffer(found, "<u4").tolist() == own.encode(" " + word, add_special_tokens=False).ids, word
    assert [len(x) for x in merger.merge_spaced([])] == [0, 0, 0]
