"""Byte-pair merging of many words at once."""

from __future__ import annotations

import re

import numpy as np

NONE = 2 ** 31
EMPTY = -1
SLOT_BITS = 18  # some five slots for each merge of a usual vocabulary
BLOCK = 8_000  # words merged together, so that their arrays stay in the processor's cache
# Latin letters, then ASCII punctuation: splits into these two tokens under the usual patterns.  The dotted
# capital I is left out, as its lower case is two characters.
PLAIN = re.compile(r"(?P<letters>[A-Za-zÀ-ÖØ-öø-įı-ɏ]+)(?P<marks>[!-/:-@\[-`{-~]*)")


# The same by bytes: letters are 0 and punctuation is 1.  ASCII letters and the two bytes of the Latin ones.
KIND = np.full(256, 2, np.uint8)
KIND[[*range(65, 91), *range(97, 123), *range(0x80, 0xC0), *range(0xC3, 0xCA)]] = 0
KIND[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 1


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


def byte_lengths(words: list[str]) -> np.ndarray:
    return np.fromiter((len(w) if w.isascii() else len(w.encode()) for w in words), np.int64, len(words))


class Merger:
    """Merges by rank, for the ``model`` part of a tokenizer file; ``end`` marks a word's last byte in the vocabulary."""

    def __init__(self, model: dict):
        vocab, end = model["vocab"], model.get("end_of_word_suffix") or ""
        self.first = np.array([vocab[c] for c in byte_letters()])
        self.last = np.array([vocab[c + end] for c in byte_letters()])
        self.into = np.array([vocab[a + b] for a, b in model["merges"]])
        # Pairs lie in a hash table at their slot, or at the next free ones.
        pairs = [vocab[a] << 32 | vocab[b] for a, b in model["merges"]]
        self.pairs = np.full(2 ** SLOT_BITS, EMPTY)
        self.rank = np.full(2 ** SLOT_BITS, NONE)
        for rank, (pair, slot) in enumerate(zip(pairs, self._slots(np.array(pairs)).tolist())):
            while self.pairs[slot] != EMPTY:
                slot = (slot + 1) % 2 ** SLOT_BITS
            self.pairs[slot], self.rank[slot] = pair, rank

    @staticmethod
    def _slots(pairs: np.ndarray) -> np.ndarray:
        return (pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left << 32 | right
        slot = self._slots(pair)
        there = self.pairs[slot]
        rank = np.where(there == pair, self.rank[slot], NONE)
        on = np.flatnonzero((there != pair) & (there != EMPTY))
        while len(on):
            slot[on] = (slot[on] + 1) % 2 ** SLOT_BITS
            there = self.pairs[slot[on]]
            hit = there == pair[on]
            rank[on[hit]] = self.rank[slot[on[hit]]]
            on = on[~hit & (there != EMPTY)]
        return rank

    def merge(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, which isn't empty, as little-endian 32-bit numbers."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        return cut_ids(*self.merge_bytes(np.frombuffer(b"".join(words), np.uint8), lengths))

    def merge_spaced(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which words are letters and then perhaps punctuation; the ids of these, each after a space, how many each has."""
        if not words:
            return np.zeros(0, bool), np.zeros(0, np.int64), np.zeros(0, np.int64)
        text = np.frombuffer((" " + " ".join(words) + " ").encode(), np.uint8)
        lengths = byte_lengths(words) + 1
        begin = np.cumsum(lengths) - lengths
        kind = KIND[text]
        plain = kind[begin + 1] == 0
        kind[begin] = 0
        text, kind = text[:-1], kind[:-1]
        turn = np.flatnonzero(kind[1:] != kind[:-1]) + 1
        odd = kind == 2
        back = turn[kind[turn] == 0]
        odd[back] = True
        odd[begin] = False
        wide = np.flatnonzero(text >= 0xC3)  # signs for times and division, and letters after the Latin ones
        after = text[np.minimum(wide + 1, len(text) - 1)]
        odd[wide] |= (text[wide] == 0xC3) & ((after == 0x97) | (after == 0xB7)) | (text[wide] == 0xC9) & (after >= 0x90)
        plain[np.searchsorted(begin, np.flatnonzero(odd), "right") - 1] = False

        starts = np.zeros(len(text), bool)
        starts[turn] = kind[turn] == 1
        starts[begin] = True
        kept = np.repeat(plain, lengths)
        at = np.append(np.flatnonzero(starts[kept]), kept.sum())
        ids, count = self.merge_bytes(text[kept], np.diff(at))
        first = np.searchsorted(at, np.cumsum(lengths[plain]) - lengths[plain])  # each word's first token
        return plain, ids, np.add.reduceat(count, first) if len(first) else count

    def merge_bytes(self, text: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words that lie in a row in ``text``, and how many each word has."""
        ends = np.append(0, np.cumsum(lengths))
        found = [self._merge_block(text[ends[i]:ends[min(i + BLOCK, len(lengths))]], lengths[i:i + BLOCK])
                 for i in range(0, len(lengths), BLOCK)]
        ids, count = zip(*found) if found else ([np.zeros(0, np.int64)],) * 2
        return np.concatenate(ids), np.concatenate(count)

    def _merge_block(self, text: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each round merges every word's pair of lowest rank, wherever it stands in the word."""
        ends = np.cumsum(lengths) - 1
        ids = self.first[text]
        ids[ends] = self.last[text[ends]]
        word = np.repeat(np.arange(len(lengths)), lengths)
        rank = np.append(self._ranks(ids[:-1], ids[1:]), NONE)
        rank[ends] = NONE
        done = []
        while len(ids):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            least = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(word))))
            open_ = least < NONE
            if not open_.all():
                done.append((word[~open_], ids[~open_]))
                word, ids, rank, least = word[open_], ids[open_], rank[open_], least[open_]
            at = np.flatnonzero(rank == least)
            if not len(at):
                break
            fresh = np.append(True, np.diff(at) > 1)
            if not fresh.all():  # in a run of one id, every other pair merges
                count = np.arange(len(at))
                at = at[(count - np.maximum.accumulate(np.where(fresh, count, 0))) % 2 == 0]
            ids[at] = self.into[rank[at]]
            keep = np.ones(len(ids), dtype=bool)
            keep[at + 1] = False
            word, ids, rank = word[keep], ids[keep], rank[keep]
            at = at - np.arange(len(at))  # where the merged ids stand now
            touched = np.concatenate([at, at[at > 0] - 1])
            after = np.minimum(touched + 1, len(ids) - 1)
            inside = (after > touched) & (word[after] == word[touched])
            rank[touched] = np.where(inside, self._ranks(ids[touched], ids[after]), NONE)
        word, ids = (np.concatenate(x) for x in zip(*done))
        return ids[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(lengths))


def cut_ids(ids: np.ndarray, count: np.ndarray) -> list[bytes]:
    """Each word's ids as little-endian 32-bit numbers."""
    data, ends = ids.astype("<u4").tobytes(), (4 * np.cumsum(count)).tolist()
    return [data[a:b] for a, b in zip([0, *ends], ends)]
