"""Fingerprints of documents: the smallest hashes of their word shingles.

A sketch is a sorted array of the ``SIZE`` smallest distinct shingle hashes.  Sketches of parts merge into the
sketch of the whole, and from sketches follow the number of distinct shingles, how much two documents have in
common (resemblance), and how much of one is in the other (containment).  Up to ``SIZE`` shingles all of these
are exact.

Words are set apart by white space and compared in lower case.  A text of fewer words than a shingle is one
shingle; a null text or one without words has an empty sketch.  Two empty sketches are alike, an empty one and
any other are not.  All functions take and give columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SIZE = 128


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def sketch(text: Column, words: int = 5, size: int = SIZE) -> Column:
    """The sketch of a text."""
    spaced = F.translate(F.lower(F.coalesce(text, F.lit(""))), "\t\n\x0b\x0c\r", " " * 5)
    found = F.array_remove(F.split(spaced, " "), "")

    def shingles(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - words)
        return F.transform(starts, lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(words))))

    def hashed(w: Column) -> Column:
        return (
            F.when(F.size(w) == 0, F.array().cast("array<bigint>"))
            .when(F.size(w) < words, F.array(F.xxhash64(F.array_join(w, " "))))
            .otherwise(_let(F.transform(w, lambda x: F.xxhash64(x)), shingles))
        )

    return smallest(_let(found, hashed), size)


def smallest(hashes: Column, size: int = SIZE) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def merge(sketches: Column, size: int = SIZE) -> Column:
    """The sketch of a whole from an array of its parts' sketches."""
    return smallest(F.flatten(sketches), size)


def distinct_shingles(s: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles: exact below ``size``, else from how densely the hashes lie."""
    share = (F.element_at(s, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(s) < size, F.size(s).cast("double")).otherwise((size - 1) / share)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of two documents' shingles that both have."""
    both = smallest(F.concat(a, b), size)
    shared = F.size(F.array_intersect(F.array_intersect(both, a), b))
    return F.when(F.size(both) == 0, 1.0).otherwise(shared / F.size(both))


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the first document's shingles that the second has too."""
    both = distinct_shingles(smallest(F.concat(a, b), size), size)
    return F.when(F.size(a) == 0, 1.0).otherwise(
        F.least(F.lit(1.0), resemblance(a, b, size) * both / distinct_shingles(a, size))
    )


def as_text(s: Column) -> Column:
    """A sketch as a string: 16 hex digits for each hash."""
    return F.array_join(F.transform(s, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")
