"""Document fingerprints by consistent weighted sampling.

A text is a bag of word shingles, each weighted by how often it occurs.  For
a shingle with weight w, gamma and uniform variates drawn from its hash give
a level of the weight and a rank; of all shingles in a slot, the one with
the least rank is the slot's sample.  Two texts have the same sample in a
slot about as often as their bags overlap (generalised Jaccard similarity:
the sum of smaller weights over the sum of larger ones).  A shingle's
occurrences are dealt to slots in turn, from one picked by its hash, and weigh
there as many as the slot got: a shingle counts in as many slots as it has
occurrences, and most are sampled once and not once for every slot.  All of
it is column expressions inside the row: nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
SLOTS = 64

#: A sample is its slot, then so many bits of a hash of its shingle and level.
SAMPLE_BITS = 16

#: Logarithms of ranks lie within this distance of zero; they are kept to 2^-30.
RANK_RANGE = 200.0


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of a value that is computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), then), 1)


def _uniform(drawn: Column, shift: int) -> Column:
    """A number between 0 and 1 from 31 bits of a random number."""
    return (F.shiftrightunsigned(drawn, shift).bitwiseAND(F.lit((1 << 31) - 1)) + F.lit(0.5)) / F.lit(float(1 << 31))


def _gamma(hashed: Column, seed: int) -> Column:
    """A variate of the gamma distribution with shape 2 and scale 1 that depends on the hash and the seed only."""
    return _let(F.xxhash64(hashed, F.lit(seed)), lambda drawn: -F.ln(_uniform(drawn, 0) * _uniform(drawn, 32)))


def shingle_hashes(text: Column) -> Column:
    """Hashes of all word shingles, repeats included; a text of fewer words, or none, is one shingle."""
    words = F.transform(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), ""), lambda w: F.xxhash64(w))

    def shingles(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(w) - SHINGLE_WORDS, F.lit(0)))
        return F.transform(starts, lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(SHINGLE_WORDS))))

    return _let(words, shingles)


def _candidate(shingle: Column, slot: Column, weight: Column) -> Column:
    """Slot, rank and sample of a shingle weighted for a slot in one number that sorts by slot, then rank."""
    # Each slot has draws of its own.
    drawn_from = shingle.bitwiseXOR(F.shiftleft(slot, 57))

    def place(r: Column) -> Column:
        beta = _uniform(F.xxhash64(drawn_from, F.lit(3)), 0)

        def at(level: Column) -> Column:
            rank = F.ln(_gamma(drawn_from, 2)) - r * (level - beta + 1)
            kept = ((F.greatest(F.least(rank, F.lit(RANK_RANGE)), F.lit(-RANK_RANGE)) + RANK_RANGE) * float(1 << 30))
            sample = F.xxhash64(shingle, level.cast("bigint")).bitwiseAND(F.lit((1 << SAMPLE_BITS) - 1))
            return F.shiftleft(slot, 40 + SAMPLE_BITS) + F.shiftleft(kept.cast("bigint"), SAMPLE_BITS) + sample

        return _let(F.floor(F.ln(weight) / r + beta).cast("double"), at)

    return _let(_gamma(drawn_from, 1), place)


def _candidates(shingle: Column, count: Column) -> Column:
    """The candidates of a shingle that occurs ``count`` times, one for each slot that its occurrences are dealt to."""
    first = shingle.bitwiseAND(F.lit(SLOTS - 1))

    def dealt(turn: Column) -> Column:
        weight = F.ceil((count - turn) / SLOTS).cast("double")
        return _let((first + turn).bitwiseAND(F.lit(SLOTS - 1)), lambda slot: _candidate(shingle, slot, weight))

    return F.transform(F.sequence(F.lit(0), F.least(count, F.lit(SLOTS)) - 1), dealt)


def samples(text: Column) -> Column:
    """The samples of a text, one for each slot that any of its shingles is in, as an array of integers.

    A null text counts as empty.
    """
    def weighted(h: Column) -> Column:
        indices = F.sequence(F.lit(0), F.size(h) - 1)
        starts = F.filter(indices, lambda i: (i == 0) | (F.get(h, i) != F.get(h, i - 1)))
        return _let(starts, lambda s: F.flatten(F.transform(
            s, lambda i, k: _candidates(F.get(h, i), F.coalesce(F.get(s, k + 1), F.size(h)) - i)
        )))

    def slot(candidate: Column) -> Column:
        return F.shiftright(candidate, 40 + SAMPLE_BITS)

    def least(c: Column) -> Column:
        firsts = F.filter(c, lambda x, i: (i == 0) | (slot(x) != slot(F.get(c, i - 1))))
        kept = F.lit((1 << SAMPLE_BITS) - 1)
        return F.transform(firsts, lambda x: (F.shiftleft(slot(x), SAMPLE_BITS) + x.bitwiseAND(kept)).cast("int"))

    hashes = F.sort_array(shingle_hashes(F.coalesce(text, F.lit(""))))
    return _let(F.sort_array(_let(hashes, weighted)), least)


def as_text(found: Column) -> Column:
    """Samples as one string, six hexadecimal digits each."""
    return F.array_join(F.transform(found, lambda x: F.lower(F.lpad(F.hex(x), 6, "0"))), "")


def likeness(one: Column, other: Column) -> Column:
    """How alike two texts are by their samples, from 0 to 1: equal samples among the slots that either fills."""
    def slots(found: Column) -> Column:
        return F.transform(found, lambda x: F.shiftright(x, SAMPLE_BITS))

    return F.size(F.array_intersect(one, other)) / F.size(F.array_union(slots(one), slots(other)))
