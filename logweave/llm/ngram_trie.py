"""A compact n-gram trie in memory-mapped files.

Each level lists its n-grams in order as numbers: the place of the n-gram's
first words in the level above, times the vocabulary size, plus the last
word.  These numbers only rise, so they are kept in Elias-Fano form: as many low
bits as numbers lie apart on average, and the rest as steps in a bit vector.  An n-gram is found by
searching, among the successors of its context, for the first number that is
not smaller.  Log probabilities and back-off weights are quantised to one byte.
"""

from __future__ import annotations

import os

import numpy as np


def write_numbers(path: str, values: np.ndarray) -> None:
    """Store rising numbers: their low bits, and a bit vector of their steps.

    The sparser the numbers, the more low bits, so that steps stay few.
    """
    most = int(values[-1]) if len(values) else 0
    width = max(0, (most // max(1, len(values))).bit_length() - 1)
    high = values >> width
    bits = np.zeros(int(high[-1] if len(high) else 0) + len(high) + 2, bool)
    high += np.arange(len(high))
    bits[high] = True
    del high
    kind = next(k for k in (1, 2, 4, 8) if 8 * k >= width)
    (values & ((1 << width) - 1)).astype(f"u{kind}").tofile(path + ".low")
    np.array([width, kind], np.uint8).tofile(path + ".width")
    np.packbits(bits).tofile(path + ".high")


def _mapped(path: str, kind: type) -> np.ndarray:
    return np.memmap(path, kind, "r") if os.path.getsize(path) else np.zeros(0, kind)


class RisingNumbers:
    """Search in numbers stored by ``write_numbers``."""

    def __init__(self, path: str):
        self.width, kind = np.fromfile(path + ".width", np.uint8).tolist()
        self.low = _mapped(path + ".low", np.dtype(f"u{kind}"))
        steps = np.flatnonzero(np.unpackbits(_mapped(path + ".high", np.uint8)) == 0)
        self.first = np.minimum(np.concatenate(([0], steps - np.arange(len(steps)))), len(self.low))

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The place of each wanted number, or -1."""
        high = wanted >> self.width
        found = np.full(len(wanted), -1)
        asked = np.flatnonzero(high < len(self.first) - 1)
        low = (wanted[asked] & ((1 << self.width) - 1)).astype(self.low.dtype)
        start, end = self.first[high[asked]], self.first[high[asked] + 1]
        while len(asked):
            going_on = start < end
            asked, low, start, end = (x[going_on] for x in (asked, low, start, end))
            middle = (start + end) >> 1
            met = self.low[middle]
            same = met == low
            found[asked[same]] = middle[same]
            below = met < low
            start = np.where(below, middle + 1, start)
            end = np.where(below, end, np.where(same, start, middle))
        return found


def quantised(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A code of one byte for every value, and what the 256 codes stand for."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(256)
    edges = np.unique(np.quantile(values, np.linspace(0, 1, 257)[1:-1]))
    codes = np.searchsorted(edges, values, "right")
    sums, counts = np.bincount(codes, values, 256), np.bincount(codes, minlength=256)
    return codes.astype(np.uint8), sums / np.maximum(counts, 1)


def places_of(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct value first stands in sorted order, and the number of every value among them.

    This is ``numpy.unique`` with far less memory, for up to 2^31 values.
    """
    order = np.argsort(values)
    new = np.ones(len(values), bool)
    in_order = values[order]
    del values
    np.not_equal(in_order[1:], in_order[:-1], out=new[1:])
    del in_order
    place = np.cumsum(new, dtype=np.int32)
    place -= 1
    which = np.empty(len(order), np.int32)
    which[order] = place
    return order[new], which


def _merged(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """The distinct numbers of two sorted arrays."""
    both = np.concatenate((one, two))
    both.sort(kind="stable")
    return both[np.append(True, both[1:] != both[:-1])[:len(both)]]


def write_trie(folder: str, trigrams: np.ndarray, counts: np.ndarray, size: int, discount: float,
               lower: np.ndarray | None = None) -> None:
    """Build the trie of orders one to three from counted trigrams.

    ``trigrams`` holds three rows of words below ``size``, whose columns are
    distinct and sorted.  ``lower`` has the probabilities of single words, by
    default from the trigrams.  A seen n-gram's probability is its discounted
    share within its context plus the rest of the context's mass times the
    probability at the order below.
    """
    earlier, before, word = trigrams
    width = np.int64(size)
    if lower is None:
        lower = (np.bincount(word, counts, size) + 1) / (counts.sum() + size)
    np.log10(lower).tofile(os.path.join(folder, "words"))
    endings = before * width + word
    first, ending = places_of(endings)
    endings = endings[first]
    del first
    opening = earlier * width + before
    # A pair may only open trigrams, as at the start of a text; it is then listed without a count.
    pairs = _merged(endings, opening[np.append(True, opening[1:] != opening[:-1])[:len(opening)]])
    context = np.searchsorted(pairs, opening).astype(np.int32)
    del opening
    place = np.searchsorted(pairs, endings).astype(np.int32)[ending]
    del endings, ending
    pair_counts = np.bincount(place, counts, len(pairs))
    first, last = (pairs // size).astype(np.int32), (pairs % size).astype(np.int32)
    chance, rest = _chances(first, pair_counts, lower[last], size, discount)
    write_numbers(os.path.join(folder, "level2"), pairs)
    _write_codes(os.path.join(folder, "level2"), chance, rest)
    contexts = len(pairs)
    del pairs, pair_counts, first, last
    below = chance[place]
    del place, chance
    chance, rest = _chances(context, counts, below, contexts, discount)
    del counts, below
    write_numbers(os.path.join(folder, "level3"), context * width + word)
    del context, trigrams, earlier, before, word
    _write_codes(os.path.join(folder, "level3"), chance, rest)


def _chances(context: np.ndarray, counts: np.ndarray, below: np.ndarray, contexts: int,
             discount: float) -> tuple[np.ndarray, np.ndarray]:
    """The probabilities of a level's n-grams, and the mass that each context leaves to the level below."""
    taken = np.minimum(counts, discount)
    mass = np.bincount(context, counts, contexts)
    rest = np.where(mass > 0, np.bincount(context, taken, contexts) / np.maximum(mass, 1), 1.0)
    # Step by step in place, as these arrays are the largest.
    chance = np.subtract(counts, taken, out=taken)
    chance /= np.maximum(mass, 1)[context]
    lent = rest[context]
    lent *= below
    chance += lent
    return chance, rest


def _write_codes(path: str, chance: np.ndarray, rest: np.ndarray) -> None:
    for name, values in (("chance", chance), ("rest", rest)):
        codes, meanings = quantised(np.log10(values))
        codes.tofile(f"{path}.{name}")
        meanings.tofile(f"{path}.{name}.meanings")


class NgramTrie:
    """Log probabilities of words after two others, from the files of ``write_trie``."""

    def __init__(self, folder: str):
        self.words = np.fromfile(os.path.join(folder, "words"))
        self.size = len(self.words)
        self.levels = []
        for order in (2, 3):
            path = os.path.join(folder, f"level{order}")
            self.levels.append((RisingNumbers(path), *(
                (_mapped(f"{path}.{n}", np.uint8), np.fromfile(f"{path}.{n}.meanings")) for n in ("chance", "rest"))))

    def log10(self, trigrams: np.ndarray) -> np.ndarray:
        """The log probability of the last word of each trigram, the columns of three rows."""
        earlier, middle, word = trigrams.astype(np.int64)
        (pairs, chance2, rest2), (triples, chance3, rest3) = self.levels
        at = pairs.find(middle * self.size + word)
        score = rest2[1][rest2[0][middle]] + self.words[word]
        score[at >= 0] = chance2[1][chance2[0][at[at >= 0]]]
        context = pairs.find(earlier * self.size + middle)
        known = np.flatnonzero(context >= 0)
        at = triples.find(context[known] * self.size + word[known])
        values = rest3[1][rest3[0][context[known]]] + score[known]
        values[at >= 0] = chance3[1][chance3[0][at[at >= 0]]]
        score[known] = values
        return score
