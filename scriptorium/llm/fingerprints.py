"""Order-aware MinHash fingerprints of texts, as column expressions.

A text is cut into pieces (words, long ones in parts of at most 12
characters) and each run of three pieces is numbered by its occurrence, so
repeats stay distinct.  The numbered runs fall into 64 bins by hash.  Each
bin keeps its two smallest, in the order they have in the text, and hashes
that pair.  Moving, inserting or deleting text changes runs or their order,
so the share of equal bins falls with the edit distance of two texts.

Null and empty texts have no bins: their fingerprint is '', which is like
itself (1.0) and unlike any other (0.0).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scriptorium.llm.columns import let

RUN, PICKS, BIN_BITS = 3, 2, 6
_PLACE_BITS = 30  # a run's place in the text; the bits above hold its hash
_PLACE = (1 << _PLACE_BITS) - 1


def _placed(value: Column, place: Column) -> Column:
    return value.bitwiseAND(F.lit(~_PLACE)).bitwiseOR(place)


def _run_hashes(pieces: Column) -> Column:
    """Hash and place of every run, sorted, so equal runs are neighbours in text order."""
    last = F.greatest(F.size(pieces) - RUN, F.lit(0))
    return F.when(F.size(pieces) == 0, F.array().cast("array<bigint>")).otherwise(F.sort_array(F.transform(
        F.sequence(F.lit(0), last), lambda i: _placed(F.xxhash64(F.slice(pieces, i + 1, RUN)), i.cast("long")))))


def _numbered(runs: Column) -> Column:
    """Hashes of (run, occurrence number) with the run's place, sorted."""
    def same(a: Column, b: Column) -> Column:
        return F.shiftright(a, _PLACE_BITS) == F.shiftright(b, _PLACE_BITS)

    def number(x: Column, occurrence: Column) -> Column:
        return _placed(F.xxhash64(F.shiftright(x, _PLACE_BITS), occurrence), x.bitwiseAND(F.lit(_PLACE)))

    def by_group(firsts: Column) -> Column:
        return F.flatten(F.transform(firsts, lambda f, g: F.transform(
            F.slice(runs, f + 1, F.coalesce(F.get(firsts, g + 1), F.size(runs)) - f), number)))

    firsts = F.filter(F.transform(runs, lambda x, i: F.when(
        F.coalesce(same(x, F.get(runs, i - 1)), F.lit(False)), F.lit(-1)).otherwise(i)), lambda i: i >= 0)
    return F.sort_array(let(firsts, by_group))


def _bins(numbered: Column) -> Column:
    """'bin hash' of the ordered picks of every bin that has any."""
    def bin_of(x: Column) -> Column:
        return F.shiftright(x, 64 - BIN_BITS)

    def describe(x: Column, i: Column) -> Column:
        after = F.get(numbered, i + 1)
        first = F.shiftright(x, _PLACE_BITS)
        second = F.shiftright(after, _PLACE_BITS)
        in_order = x.bitwiseAND(F.lit(_PLACE)) < after.bitwiseAND(F.lit(_PLACE))
        paired = F.coalesce(bin_of(after) == bin_of(x), F.lit(False))
        tuple_hash = (F.when(~paired, F.xxhash64(first))
                      .when(in_order, F.xxhash64(first, second)).otherwise(F.xxhash64(second, first)))
        starts = ~F.coalesce(bin_of(F.get(numbered, i - 1)) == bin_of(x), F.lit(False))
        return F.when(starts, F.concat((bin_of(x) + (1 << BIN_BITS - 1)).cast("string"), F.lit(":"),
                                       F.substring(F.lpad(F.hex(tuple_hash), 16, "0"), 1, 10)))
    return F.filter(F.transform(numbered, describe), lambda b: b.isNotNull())


def fingerprint(text: Column) -> Column:
    """The text's fingerprint, a string."""
    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]{1,12}"), F.lit(0))
    return F.array_join(let(let(let(pieces, _run_hashes), _numbered), _bins), " ")


def likeness(a: Column, b: Column) -> Column:
    """Share of bins on which two fingerprints agree, from 0 to 1."""
    x, y = F.split(a, " "), F.split(b, " ")
    return F.size(F.array_intersect(x, y)) / F.greatest(F.size(x), F.size(y)).cast("double")
