"""Fingerprints that identify which paragraphs differ between two versions of a document.

A fingerprint is an invertible Bloom lookup table (Goodrich and Mitzenmacher, 2011) of the
digests of a text's distinct paragraphs, i.e. its non-blank lines. Each digest is inserted into
one cell in each of three rows. Subtracting one table from another cancels the shared paragraphs.
The difference is decoded by peeling: a pure cell (one with a single digest) yields that digest,
and removing it from its other cells exposes more pure cells. The required table size therefore
depends only on the size of the difference, not on the length of the texts.

All functions build column expressions from built-ins, so they need no shuffle and are unaffected
by other columns, duplicate rows and ids. A null text is treated as empty, with no paragraphs.
Only non-empty cells are stored and aggregation is sort-based, so each pass costs O(n log n).
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    conv,
    flatten,
    get,
    least,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
    xxhash64,
)

from podiumflow.llm.arrays import indices, let
from podiumflow.llm.lines import hash_lines

# Three rows of this many cells can almost always decode a difference of about 40 paragraphs.
DEFAULT_WIDTH = 32
_NUM_HASHES = 3
# Each retry quadruples the width; by the last, no two digests of any text collide in all rows.
_GROWTH_FACTOR = 4
_MAX_RETRIES = 20
# A table that is not decoded after this many passes is nearly full and is treated as too narrow.
_MAX_PEEL_PASSES = _NUM_HASHES * DEFAULT_WIDTH
_CELL_FIELDS = ("cell", "count", "digest", "check")
_DIFF_SCHEMA = "struct<width: bigint, removed: array<bigint>, added: array<bigint>, likeness: double>"


def paragraph_digests(text: Column) -> Column:
    """Return the 64-bit digests of a text's distinct paragraphs, with whitespace normalized."""
    return array_distinct(hash_lines(coalesce(text, lit("")))["hash"])


def fingerprint(text: Column, width: int = DEFAULT_WIDTH) -> Column:
    """Serialize a text's table as `width/cell:count:digest:check,...`, with hex-encoded cells."""
    cells = _aggregate_cells(
        _build_entries(paragraph_digests(text), 1, lit(width).cast("bigint"))
    )
    serialized_cells = transform(
        cells,
        lambda cell: concat_ws(":", *(F.hex(cell[name]) for name in _CELL_FIELDS)),
    )
    return concat(lit(f"{width}/"), array_join(serialized_cells, ","))


class TextVersion(NamedTuple):
    """A text and its precomputed fingerprint."""

    text: Column
    fingerprint: Column


def diff_fingerprints(old: Column, new: Column) -> Column:
    """Compute the paragraph diff of two texts from their fingerprints alone.

    Returns a struct of the table `width`, the sorted digests of the paragraphs `removed` from the
    old text and `added` in the new one, and `likeness`: the Jaccard similarity of their paragraph
    sets, or 1 if both are empty. Returns null if the difference is too large to decode, or if the
    fingerprints are null or have different widths.
    """

    def diff_tables(tables: Column) -> Column:
        old_cells = tables[0]["cells"]
        new_cells = tables[1]["cells"]
        width = tables[0]["width"]
        negated = transform(
            new_cells, lambda cell: cell.withField("count", -cell["count"])
        )
        n_old = (
            aggregate(old_cells, lit(0.0), lambda acc, cell: acc + cell["count"])
            / _NUM_HASHES
        )
        diff = _decode_diff(concat(old_cells, negated), n_old, width)
        return when(width == tables[1]["width"], diff)

    return let(transform(array(old, new), _parse_fingerprint), diff_tables)


def reconcile_versions(old: TextVersion, new: TextVersion) -> Column:
    """Diff two versions like `diff_fingerprints`, retrying with wider tables until one decodes.

    The texts are only read when the diff cannot be decoded from the precomputed fingerprints.
    """

    def diff_with_retries(digests: Column) -> Column:
        def try_width(diff: Column, width: Column) -> Column:
            entries = concat(
                _build_entries(digests[0], 1, width),
                _build_entries(digests[1], -1, width),
            )
            return coalesce(diff, _decode_diff(entries, size(digests[0]), width))

        widths = lit(
            [
                DEFAULT_WIDTH * _GROWTH_FACTOR**attempt
                for attempt in range(1, _MAX_RETRIES + 1)
            ]
        )
        return aggregate(widths, lit(None).cast(_DIFF_SCHEMA), try_width)

    digest_arrays = array(paragraph_digests(old.text), paragraph_digests(new.text))
    return coalesce(
        diff_fingerprints(old.fingerprint, new.fingerprint),
        let(digest_arrays, diff_with_retries),
    )


def _cell(*values: Column) -> Column:
    return struct(
        *(value.cast("bigint").alias(name) for name, value in zip(_CELL_FIELDS, values))
    )


def _checksum(digest: Column) -> Column:
    return shiftrightunsigned(xxhash64(digest), 32)


def _entries(digest: Column, count: Column, width: Column) -> Column:
    """Build a digest's cell entries, one per table row."""
    return transform(
        sequence(lit(0), lit(_NUM_HASHES - 1)),
        lambda row: _cell(
            row * width + pmod(xxhash64(digest, row, width), width),
            count,
            digest,
            _checksum(digest),
        ),
    )


def _build_entries(digests: Column, count: int, width: Column) -> Column:
    return flatten(
        transform(digests, lambda digest: _entries(digest, lit(count), width))
    )


def _aggregate_cells(entries: Column) -> Column:
    """Sum counts and XOR digests and checksums per cell; return the non-empty cells in order."""

    def merge_entry(cell: Column, entry: Column) -> Column:
        return _cell(
            entry["cell"],
            cell["count"] + entry["count"],
            cell["digest"].bitwiseXOR(entry["digest"]),
            cell["check"].bitwiseXOR(entry["check"]),
        )

    def aggregate_sorted(sorted_entries: Column) -> Column:
        def merge_groups(starts: Column) -> Column:
            def merge_group(start: Column, group_idx: Column) -> Column:
                end = coalesce(get(starts, group_idx + 1), size(sorted_entries)) - 1
                empty = _cell(*[lit(0)] * len(_CELL_FIELDS))
                return aggregate(
                    sequence(start, end),
                    empty,
                    lambda acc, i: merge_entry(acc, sorted_entries[i]),
                )

            return transform(starts, merge_group)

        def is_group_start(i: Column) -> Column:
            return ~sorted_entries[i]["cell"].eqNullSafe(
                get(sorted_entries, i - 1)["cell"]
            )

        return let(
            F.filter(indices(size(sorted_entries)), is_group_start), merge_groups
        )

    return F.filter(
        let(sort_array(entries), aggregate_sorted),
        lambda cell: (cell["count"] != 0)
        | (cell["digest"] != 0)
        | (cell["check"] != 0),
    )


def _peel_table(diff_cells: Column, width: Column) -> Column:
    """Iteratively remove the digests of pure cells from a table until no pure cell remains.

    Returns the remaining `cells` and the decoded `removed` and `added` digests.
    """

    def build_state(*values: Column) -> Column:
        names = ("cells", "removed", "added", "moving")
        return struct(*(value.alias(name) for name, value in zip(names, values)))

    def find_pure_digests(cells: Column, count: int) -> Column:
        def is_pure(cell: Column) -> Column:
            return (cell["count"] == count) & (
                cell["check"] == _checksum(cell["digest"])
            )

        # Deduplicate digests, not cells: Spark hashes numbers but compares structs pairwise.
        return array_distinct(F.filter(cells, is_pure)["digest"])

    def peel_once(state: Column, _: Column) -> Column:
        def remove_digests(pure_digests: Column) -> Column:
            removed, added = pure_digests[0], pure_digests[1]
            inverse_entries = _build_entries(removed, -1, width), _build_entries(
                added, 1, width
            )
            return build_state(
                _aggregate_cells(concat(state["cells"], *inverse_entries)),
                concat(state["removed"], removed),
                concat(state["added"], added),
                size(removed) + size(added) > 0,
            )

        pure_digests = array(
            *(find_pure_digests(state["cells"], count) for count in (1, -1))
        )
        return when(state["moving"], let(pure_digests, remove_digests)).otherwise(state)

    def run_passes(cells: Column) -> Column:
        empty_digests = array().cast("array<bigint>")
        # Each pass that makes progress permanently empties a cell, so one pass per cell is enough.
        passes = indices(least(size(cells), lit(_MAX_PEEL_PASSES)))
        return aggregate(
            passes,
            build_state(cells, empty_digests, empty_digests, lit(True)),
            peel_once,
        )

    return let(diff_cells, run_passes)


def _decode_diff(entries: Column, n_old: Column, width: Column) -> Column:
    """Decode the diff from the signed entries of both texts, or return null if peeling fails."""
    return let(
        _peel_table(_aggregate_cells(entries), width),
        lambda peeled: _build_diff_result(peeled, n_old, width),
    )


def _build_diff_result(peeled: Column, n_old: Column, width: Column) -> Column:
    removed = sort_array(peeled["removed"])
    added = sort_array(peeled["added"])
    similarity = coalesce(
        try_divide(n_old - size(removed), n_old + size(added)), lit(1.0)
    )
    return when(
        size(peeled["cells"]) == 0,
        struct(
            width.alias("width"),
            removed.alias("removed"),
            added.alias("added"),
            similarity.alias("likeness"),
        ),
    )


def _parse_width(written: Column) -> Column:
    return substring_index(written, "/", 1).cast("bigint")


def _parse_fingerprint(written: Column) -> Column:
    def parse_cell(fields: Column) -> Column:
        return _cell(*(conv(fields[i], 16, -10) for i in range(len(_CELL_FIELDS))))

    serialized_cells = array_remove(split(substring_index(written, "/", -1), ","), "")
    cells = transform(serialized_cells, lambda text: let(split(text, ":"), parse_cell))
    return struct(_parse_width(written).alias("width"), cells.alias("cells"))
