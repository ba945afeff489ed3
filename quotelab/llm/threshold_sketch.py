"""Document fingerprints as threshold-scaled sketches of word shingles.

A sketch keeps every shingle hash below a fixed fraction of the hash range, so its
size follows the document's, sketches of parts merge by union, and the share of one
document found in another can be estimated even if their lengths differ greatly.
Only built-in column expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 5
#: One in this many hashes is kept.
SCALE = 16
#: ASCII white space; other characters belong to words.
SPACES = r"[\x20\x09-\x0D]+"


def sketch(text: Column, words: int = WORDS, scale: int = SCALE) -> Column:
    """The sorted distinct hashes kept of a text, an array of 8-digit hex strings.

    A shingle's whole 64-bit hash decides whether it is kept and its lower half stands
    for it. The smallest hash is always kept, so that short texts have a
    sketch too; a merged sketch then holds a few hashes above the threshold. A text
    of fewer words has one shingle, all of them; one without words (null, empty) has
    an empty sketch.
    """

    def of_words(w: Column) -> Column:
        shingles = F.transform(
            F.sequence(F.lit(1), F.greatest(F.size(w) - (words - 1), F.lit(1))),
            lambda i: F.xxhash64(F.slice(w, i, words)),
        )
        # in signed order, the lowest hashes are those below this bound
        bound = -(1 << 63) + (1 << 64) // scale
        return _let(
            shingles,
            lambda all_hashes: _let(
                F.array_min(all_hashes),
                lambda least: F.filter(
                    all_hashes, lambda h: (h < F.lit(bound)) | (h == least)
                ),
            ),
        )

    split = F.filter(F.split(F.coalesce(text, F.lit("")), SPACES), lambda w: w != "")
    kept = _let(split, lambda w: F.when(F.size(w) > 0, of_words(w)))
    digits = F.transform(
        F.coalesce(kept, F.array().cast("array<bigint>")),
        lambda h: F.lower(F.lpad(F.hex(h.bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")),
    )
    return F.array_sort(F.array_distinct(digits))


def containment(a: Column, b: Column) -> Column:
    """The estimated share of a's shingles that b has too (0 to 1).

    Two empty sketches are alike (1); an empty and a filled one are not (0).
    """
    return (
        F.when((F.size(a) == 0) & (F.size(b) == 0), F.lit(1.0))
        .when((F.size(a) == 0) | (F.size(b) == 0), F.lit(0.0))
        .otherwise(F.size(F.array_intersect(a, b)) / F.size(a))
    )


def merge(a: Column, b: Column) -> Column:
    """The sketch of two documents taken together."""
    return F.array_sort(F.array_union(a, b))


def as_text(hashes: Column) -> Column:
    """A sketch as one string."""
    return F.array_join(hashes, "")


def compare_texts(rows: DataFrame, text: str, *others: str) -> DataFrame:
    """``rows`` with ``X_sketch`` for each of the columns of texts, and ``near_X`` for the
    others: the estimated share of the first text's shingles that X has too.

    The names of the new columns follow from those of the texts, so choose names that leave
    them free. Null and empty texts have an empty sketch."""
    sketched = rows.withColumns({f"{c}_sketch": sketch(F.col(c)) for c in (text, *others)})
    near = {f"near_{c}": containment(F.col(f"{text}_sketch"), F.col(f"{c}_sketch")) for c in others}
    return sketched.withColumns(near)


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)
