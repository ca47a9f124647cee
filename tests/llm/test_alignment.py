"""Alignment of two tokenizers against whole texts given to the libraries themselves."""

import hashlib
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lockdesk.llm import alignment
from lockdesk.llm.merging import byte_letters


@pytest.fixture(scope="module")
def files(vocabularies):
    return os.path.join(vocabularies, "byte_bpe_50k.json"), os.path.join(vocabularies, "piece_bpe_32k.model")


def whole_text(text, first, second):
    """Token ids and the byte at which each ends, from the whole text; None where bytes differ."""
    byte = {c: b for b, c in enumerate(byte_letters())}
    a = first.encode(" " + text, add_special_tokens=False).ids
    b = second.encode(text)
    left = [bytes(byte[c] for c in first.id_to_token(i)) for i in a]
    right = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if b"".join(left) != (" " + text).encode() or b"".join(right) != (" " + text).encode():
        return None
    ends = lambda parts: [sum(map(len, parts[:i + 1])) for i in range(len(parts))]
    return list(zip(a, ends(left))), list(zip(b, ends(right)))


def expected(rows, files):
    first, second = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    found = {t: whole_text(t, first, second) if t else None for _, t in rows}
    linked = lambda t: [(i, j) for i, at in found[t][0] for j, to in found[t][1] if at == to]
    count = Counter(pair for _, t in rows if found[t] for pair in linked(t))
    most = Counter()
    for (_, j), n in count.items():
        most[j] = max(most[j], n)
    for doc, t in rows:
        if not found[t]:
            yield doc, 0, 0, 0, 0, 0, 0, ""
            continue
        (a, b), links = found[t], linked(t)
        cuts = sorted({e for _, e in a} & {e for _, e in b})
        inside = lambda tokens, lo, hi: ",".join(str(i) for i, e in tokens if lo < e <= hi)
        groups = ";".join(f"{inside(a, lo, hi)}|{inside(b, lo, hi)}" for lo, hi in zip([0, *cuts], cuts))
        yield (doc, len(a), len(b), len(cuts), len(links), sum(count[p] == most[p[1]] for p in links),
               sum(count[p] for p in links), hashlib.sha256(groups.encode()).hexdigest())


def test_equals_whole_texts(spark, files):
    draw = random.Random(4)
    parts = ["the", "quick", "Don't", "naïve", "東京", "😀", "x" * 70, "<|endoftext|>", "<s>", "</s>", "<0x41>", "▁", "́", "1234", "--", "a.b"]
    gaps = [" "] * 12 + ["  ", "\n", "\t ", " \n", " ", "   ", "", "　", "\x1f", "\r\n"]
    texts = ["".join(draw.choice(parts) + draw.choice(gaps) for _ in range(draw.randint(1, 12))) for _ in range(400)]
    texts += [" the", "the ", " ", "  ", "\n", "the  cat", "", None, "the cat", *["the cat sat"] * 30]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, copies int").repartition(3)
    assert sorted(map(tuple, alignment.align_tokenizers(docs, *files).collect())) == list(expected(rows, files))


def test_no_documents(spark, files):
    assert alignment.align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), *files).count() == 0


def test_frequent_keys_are_joined_like_others(spark):
    rows = spark.createDataFrame([(i, "a" if i % 2 else "b" if i % 5 else None) for i in range(50)], "id long, k string")
    texts = spark.createDataFrame([("a", 25, "x"), ("b", 20, "y")], "k string, copies long, v string")
    for often in (1, 22, 100):
        found = alignment.join_copies(rows, texts, "k", often)
        assert sorted((r.id, r.v) for r in found.collect()) == [(i, "x" if i % 2 else "y" if i % 5 else None) for i in range(50)]


def test_words_are_aligned_together_as_each_alone(files):
    pairs = alignment.TokenPairs(*files)
    words = ["plain", "naïve", "▁", "x" * 70, "日本語", "a1b2", "plain"]
    assert [k for k, found in enumerate(pairs(words)) if found is None] == [2]  # the sign for a space isn't kept
    assert pairs(words) == [pairs([w])[0] for w in words]
    words.remove("▁")
    first = [pairs.byte_level.encode(" " + w, add_special_tokens=False).ids for w in words]
    assert pairs.align(first, pairs.pieces.encode(words)) == pairs(words)
