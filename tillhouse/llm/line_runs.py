"""Deduplicate runs of lines by winnowing over line hashes. Uses only built-in expressions.

Each text is split into a sequence of *units*. A non-blank line is one unit and a long line is several, so a repeated
paragraph is treated like a repeated run of short lines. Winnowing selects the minimum hash in each window of units
(Schleimer, Wilkerson and Aiken, 2003). Two texts that share a window select the same hash from it, so no shared run of
that length is missed, even though only about half of the positions are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import (
    DOCUMENT_KEY,
    select_with_key,
    unpack_row,
    join_results,
)
from tillhouse.llm.expressions import indices, let
from tillhouse.operators.joins import lookup_join, semi_join
from tillhouse.storage.scratch import materialize


def remove_repeated_lines(
    docs: DataFrame, min_run: int = 3, unit_chars: int = 100
) -> DataFrame:
    """Remove duplicate runs of lines from each row's ``text`` and count the removed lines in ``n_removed_lines``.

    A line counts as one unit, plus one for every full ``unit_chars`` characters. A run of consecutive lines with at
    least ``min_run`` units is removed if the same run starts earlier, either in a document with a smaller ``doc_id``
    or in the same document. By default that means three short lines, or one of 200 characters. Leading and trailing
    whitespace is ignored when comparing lines. Blank lines do not break a run and are never removed.

    Null and empty texts are unchanged. Null ids sort first, and different texts with the same id are ordered by hash.
    Rows with the same id and text are treated as one document and get the same result.
    """
    duplicate_runs = find_duplicate_runs(winnow(docs, min_run, unit_chars), min_run)
    rows = join_results(
        docs,
        duplicate_runs.groupBy(*DOCUMENT_KEY).agg(
            F.collect_set("start").alias("starts")
        ),
    )

    def remove_runs(lines: Column) -> Column:
        def get_duplicate_line_indices(unit_to_line: Column) -> Column:
            lines_per_run = F.transform(
                "starts",
                lambda start: F.array(
                    *(unit_to_line[start + n] for n in range(min_run))
                ),
            )
            return F.flatten(lines_per_run)

        def build_result(retained_indices: Column) -> Column:
            text = F.array_join(
                F.transform(retained_indices, lambda line_index: lines[line_index]),
                "\n",
            )
            return F.struct(
                text.alias("text"),
                (F.size(lines) - F.size(retained_indices)).alias("removed"),
            )

        duplicate_indices = let(
            _units(lines, min_run, unit_chars).line, get_duplicate_line_indices
        )
        return let(
            F.array_except(indices(F.size(lines)), duplicate_indices), build_result
        )

    rows = rows.withColumn(
        "cut",
        F.when(
            F.col("starts").isNotNull(), let(F.split("row.text", "\n"), remove_runs)
        ),
    )
    removed_count = F.coalesce("cut.removed", F.lit(0)).cast("long")
    return unpack_row(
        rows, text=F.coalesce("cut.text", "row.text"), n_removed_lines=removed_count
    )


def winnow(docs: DataFrame, window: int, unit_chars: int) -> DataFrame:
    """Return one row per selected unit, with its document key, ``position``, ``fingerprint`` and ``context``.

    The context holds the ``window - 1`` hashes on either side, padded with nulls at the ends of the text. It allows a
    match to be extended without rereading the document.
    """

    def select_fingerprints(hashes: Column) -> Column:
        def find_min_position(start: Column) -> Column:
            window_hashes = F.array(*(hashes[start + n] for n in range(window)))
            return (
                start
                + F.array_position(window_hashes, F.array_min(window_hashes)).cast(
                    "int"
                )
                - 1
            )

        def with_context(position: Column) -> Column:
            context = F.array(
                *(F.get(hashes, position + n) for n in range(1 - window, window))
            )
            return F.struct(position.alias("position"), context.alias("context"))

        positions = F.array_distinct(
            F.transform(indices(F.size(hashes) - (window - 1)), find_min_position)
        )
        return F.transform(positions, with_context)

    hashes = _units(F.split("text", "\n"), window, unit_chars).hash
    # inline_outer prevents Spark from evaluating the array a second time to check whether it is empty.
    rows = (
        select_with_key(docs, "text")
        .select(*DOCUMENT_KEY, F.inline_outer(let(hashes, select_fingerprints)))
        .filter("position IS NOT NULL")
    )
    return materialize(rows).withColumn("fingerprint", F.col("context")[window - 1])


def find_duplicate_runs(fingerprints: DataFrame, window: int) -> DataFrame:
    """Return the document key, ``start`` and ``earliest`` occurrence of each duplicate window of units.

    Positions that share a fingerprint are extended left and right to every possible full window. Each window is then
    joined only to its earliest occurrence instead of pairwise, so even a footer on a third of all documents costs one
    row per document. A longer match is the union of its windows.
    """
    shared_fingerprints = (
        fingerprints.groupBy("fingerprint").count().filter("count > 1").drop("count")
    )
    window_hashes = F.slice("context", window - F.col("to_the_left"), window)
    candidate_runs = materialize(
        semi_join(fingerprints, shared_fingerprints)
        .withColumn("to_the_left", F.explode(F.lit(list(range(window)))))
        .filter(window_hashes[0].isNotNull() & window_hashes[window - 1].isNotNull())
        .filter(F.array_min(window_hashes) == F.col("fingerprint"))
        .select(
            *DOCUMENT_KEY,
            F.expr("position - to_the_left AS start"),
            "fingerprint",
            F.xxhash64(window_hashes).alias("run")
        )
    )
    location = F.struct(*DOCUMENT_KEY, "start")
    first_occurrences = candidate_runs.groupBy("fingerprint", "run").agg(
        F.min(location).alias("earliest")
    )
    matches = lookup_join(
        candidate_runs, first_occurrences, ["fingerprint", "run"], "inner"
    )
    return matches.filter(location > F.col("earliest")).select(
        *DOCUMENT_KEY, "start", "earliest"
    )


def _units(lines: Column, max_units_per_line: int, unit_chars: int) -> Column:
    """Return an array with the ``hash`` and ``line`` index of every unit."""

    def line_to_units(line: Column, line_index: Column) -> Column:
        def build_units(trimmed: Column) -> Column:
            unit_count = F.when(
                trimmed != "",
                F.least(
                    F.floor(F.length(trimmed) / unit_chars) + 1,
                    F.lit(max_units_per_line),
                ),
            )
            return F.transform(
                indices(unit_count),
                lambda unit: F.struct(
                    F.xxhash64(trimmed, unit).alias("hash"), line_index.alias("line")
                ),
            )

        return let(F.btrim(line, F.lit(" \t\v\f\r")), build_units)

    return F.flatten(F.transform(lines, line_to_units))
