"""Fingerprints for identifying the paragraphs that differ between two versions of a document.

A fingerprint is an invertible Bloom lookup table (IBLT) of paragraph digests (Eppstein et al., What's the Difference?,
2011). Each digest is added to three cells that hold a count and two XOR sums. Subtracting two tables cancels their
common digests, and pure cells (those with a single digest) are peeled until none remain. If peeling stalls, both tables
are rebuilt at four times the size. Everything is implemented as column expressions, with no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewick.llm.expressions import WHITE_SPACE, let, null_to_empty, with_struct_fields

# A table has one row of cells per hash function. It is stored sparsely, omitting empty cells.
NUM_HASHES = 3
DEFAULT_WIDTH = 64
CELL_FIELDS = {"cell": "int", "count": "int", "digests": "bigint", "checks": "int"}

WIDTH_GROWTH_FACTOR = 4
MAX_WIDTH = 2**29
PEELING_PASSES = 12


def with_fingerprint(docs: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add ``fingerprint``, a serialized sketch of at most ``NUM_HASHES * width`` cells regardless of text length.

    A paragraph is a line trimmed of ASCII whitespace. Blank paragraphs, duplicates and paragraph order are ignored.
    Equal texts have equal fingerprints, and the fingerprint of a null or empty text has no cells.
    """
    return docs.withColumn(
        "fingerprint", sketch_to_string(sketch(paragraph_digests("text"), width), width)
    )


def with_changes(
    versions: DataFrame, old_col: str, new_col: str, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Compare two text columns and add the fields returned by ``reconcile``. Null text is treated as empty."""
    return with_struct_fields(
        versions,
        reconcile(
            build_version_sketch(old_col, width),
            build_version_sketch(new_col, width),
            width,
        ),
    )


def paragraph_digests(text: Column | str) -> Column:
    """Return the distinct 64-bit digests of a text's paragraphs."""
    trimmed = F.transform(
        F.split(null_to_empty(text), "\n"),
        lambda line: F.btrim(line, F.lit(WHITE_SPACE)),
    )
    return F.array_distinct(
        F.transform(
            F.array_remove(trimmed, ""), lambda paragraph: F.xxhash64(paragraph)
        )
    )


def sketch(digests: Column, width: Column | int = DEFAULT_WIDTH) -> Column:
    """Build an IBLT sketch from an array of distinct digests."""
    return _sum_by_cell(_build_cell_entries(digests, 1, F.lit(width)))


def build_version_sketch(text: Column | str, width: int = DEFAULT_WIDTH) -> Column:
    """Return a struct of the text's ``sketch`` and the ``digests`` needed to rebuild it at a larger width."""
    return let(
        paragraph_digests(text),
        lambda arr: F.struct(sketch(arr, width).alias("sketch"), arr.alias("digests")),
    )


def diff_sketches(
    old: Column, new: Column, width: Column | int = DEFAULT_WIDTH
) -> Column:
    """Subtract and peel two sketches, returning the ``removed`` and ``added`` digests and any undecoded ``cells``."""
    width = F.lit(width)

    def make_state(cells: Column, removed: Column, added: Column) -> Column:
        return F.struct(
            cells.alias("cells"),
            removed.alias("removed"),
            added.alias("added"),
            width.alias("width"),
        )

    def get_pure_digests(cells: Column, count: int) -> Column:
        pure_cells = F.filter(
            cells,
            lambda cell: (cell["count"] == count)
            & (cell["checks"] == F.hash(cell["digests"])),
        )
        return F.array_distinct(pure_cells["digests"])

    def update_state(state: Column, removed: Column, added: Column) -> Column:
        entries = F.concat(
            state["cells"],
            _build_cell_entries(removed, -1, width),
            _build_cell_entries(added, 1, width),
        )
        peeled = make_state(
            _sum_by_cell(entries),
            F.concat(state["removed"], removed),
            F.concat(state["added"], added),
        )
        return F.when(F.size(removed) + F.size(added) > 0, peeled).otherwise(state)

    def peel(state: Column, _: Column) -> Column:
        decoded = F.array(
            get_pure_digests(state["cells"], 1), get_pure_digests(state["cells"], -1)
        )
        return F.when(
            F.size(state["cells"]) > 0,
            let(decoded, lambda d: update_state(state, d[0], d[1])),
        ).otherwise(state)

    negated = F.transform(
        new,
        lambda cell: _make_cell(
            cell["cell"], -cell["count"], cell["digests"], cell["checks"]
        ),
    )
    empty_array = F.array().cast("array<bigint>")
    initial_state = make_state(
        _sum_by_cell(F.concat(old, negated)), empty_array, empty_array
    )
    return F.aggregate(F.sequence(F.lit(1), F.lit(PEELING_PASSES)), initial_state, peel)


def reconcile(old: Column, new: Column, width: int = DEFAULT_WIDTH) -> Column:
    """Diff two results of ``build_version_sketch``, retrying with larger tables until peeling completes.

    Returns the sorted ``removed`` and ``added`` digests, the ``width`` that succeeded, and ``likeness``: the Jaccard
    similarity of the two paragraph sets, or 1 if both are empty.
    """
    retry_widths = [
        width * WIDTH_GROWTH_FACTOR**step
        for step in range(1, MAX_WIDTH.bit_length())
        if width * WIDTH_GROWTH_FACTOR**step <= MAX_WIDTH
    ]

    def compare(before: Column, after: Column) -> Column:
        def retry(diff: Column, new_width: Column) -> Column:
            new_diff = diff_sketches(
                sketch(before["digests"], new_width),
                sketch(after["digests"], new_width),
                new_width,
            )
            return F.when(F.size(diff["cells"]) > 0, new_diff).otherwise(diff)

        def finalize(diff: Column) -> Column:
            old_size = (
                F.aggregate(before["sketch"]["count"], F.lit(0), lambda acc, n: acc + n)
                / NUM_HASHES
            )
            intersection_size = old_size - F.size(diff["removed"])
            union_size = old_size + F.size(diff["added"])
            return F.struct(
                F.sort_array(diff["removed"]).alias("removed"),
                F.sort_array(diff["added"]).alias("added"),
                diff["width"].alias("width"),
                F.coalesce(
                    F.try_divide(intersection_size, union_size), F.lit(1.0)
                ).alias("likeness"),
            )

        return F.aggregate(
            F.lit(retry_widths),
            diff_sketches(before["sketch"], after["sketch"], width),
            retry,
            finalize,
        )

    return let(F.array(old, new), lambda versions: compare(versions[0], versions[1]))


def sketch_to_string(cells: Column, width: int = DEFAULT_WIDTH) -> Column:
    """Serialize a sketch to store with a document. The width is prefixed because only equal widths are comparable."""
    serialized = F.transform(
        cells, lambda cell: F.concat_ws(":", *(cell[name] for name in CELL_FIELDS))
    )
    return F.concat(F.lit(f"{width};"), F.array_join(serialized, ","))


def sketch_from_string(fingerprint: Column | str) -> Column:
    """Parse a sketch serialized by ``sketch_to_string``."""
    serialized = F.array_remove(
        F.split(F.substring_index(fingerprint, ";", -1), ","), ""
    )
    cells = F.transform(serialized, lambda cell: F.split(cell, ":"))
    return F.transform(
        cells,
        lambda cell: _make_cell(
            *(cell[i].cast(dtype) for i, dtype in enumerate(CELL_FIELDS.values()))
        ),
    )


def _make_cell(*values: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in zip(CELL_FIELDS, values)))


def _build_cell_entries(digests: Column, count: int, width: Column) -> Column:
    """Build the cell entries that insert each digest ``count`` times. Each width uses different hash functions."""

    def make_entry(row: int, digest: Column) -> Column:
        cell_index = row * width + F.pmod(F.xxhash64(digest, width + row), width).cast(
            "int"
        )
        return _make_cell(cell_index, F.lit(count), digest, F.hash(digest))

    return F.flatten(
        F.transform(
            digests,
            lambda digest: F.array(
                *(make_entry(row, digest) for row in range(NUM_HASHES))
            ),
        )
    )


def _sum_by_cell(entries: Column) -> Column:
    """Sort the entries and sum them by cell, dropping cells that cancel to zero."""

    def add(a: Column, b: Column) -> Column:
        xor_sums = (a[name].bitwiseXOR(b[name]) for name in ("digests", "checks"))
        return _make_cell(a["cell"], a["count"] + b["count"], *xor_sums)

    def sum_runs(ordered: Column) -> Column:
        def sum_run(start: Column, next_start: Column) -> Column:
            tail_length = F.coalesce(next_start, F.size(ordered)) - start - 1
            return F.aggregate(
                F.slice(ordered, start + 2, tail_length), ordered[start], add
            )

        markers = F.transform(
            ordered,
            lambda e, i: F.when(
                F.get(ordered, i - 1)["cell"] == e["cell"], -1
            ).otherwise(i),
        )
        run_starts = F.array_remove(markers, -1)
        return let(
            run_starts,
            lambda starts: F.transform(
                starts, lambda start, i: sum_run(start, F.get(starts, i + 1))
            ),
        )

    cells = let(F.sort_array(entries), sum_runs)
    return F.filter(
        cells,
        lambda cell: (cell["count"] != 0)
        | (cell["digests"] != 0)
        | (cell["checks"] != 0),
    )
