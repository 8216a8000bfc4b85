"""Corpus-wide deduplication of repeated sequences of lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.expressions import let
from riskframe.llm.tasks import unused_column_name

NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"


def dedup_lines(docs: DataFrame, width: int = 3) -> DataFrame:
    """Remove from ``text`` every line covered by a window of ``width`` consecutive lines that occurred earlier.

    Occurrences are ordered by ``doc_id``, then by position in the text. Lines are compared exactly, using a 128-bit
    hash of the window. Blank lines are ignored: they never break a window and are never removed. Adds ``n_lines``
    (non-blank lines before removal) and ``n_removed_lines``, overwriting existing columns with these names.

    All input rows are preserved. Null texts and texts with fewer than ``width`` lines are unchanged. Null ids sort
    last, and different texts with the same id are ordered by hash. Rows with the same id and text are treated as one
    document and get the same result.

    The only step keyed by window is a minimum with map-side partial aggregation, so even a passage shared by a third
    of the corpus shuffles at most one row per window per task. Texts are shuffled once, by document.
    """
    doc_key = F.struct(
        F.isnull("doc_id").alias("last"),
        F.col("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )
    hashes = let(
        F.filter(F.split("text", "\n"), _has_word),
        lambda lines: _window_hashes(lines, width),
    )
    keyed = docs.select(doc_key.alias("document"), "text")
    windows = keyed.select("document", F.posexplode(hashes).alias("start", "window"))
    first_seen = windows.groupBy("window.high", "window.low").agg(
        F.min(F.struct("document", "start")).alias("first")
    )

    join_key = unused_column_name(docs, "document")
    tmp_col = unused_column_name(docs, "work")
    starts = first_seen.groupBy(F.col("first.document").alias(join_key)).agg(
        F.collect_list("first.start").alias(tmp_col)
    )
    joined = docs.withColumn(join_key, doc_key).join(starts, join_key, "left")
    first_seen_starts = F.coalesce(F.col(tmp_col), F.array().cast("array<int>"))
    result = let(
        F.split("text", "\n"),
        lambda lines: _remove_duplicate_windows(lines, first_seen_starts, width),
    )
    counts = {
        name: F.coalesce(F.col(tmp_col)[name], F.lit(0)).cast("long")
        for name in ("n_lines", "n_removed_lines")
    }
    return (
        joined.withColumn(tmp_col, result)
        .withColumns({"text": F.col(tmp_col)["text"], **counts})
        .drop(join_key, tmp_col)
    )


def _has_word(line: Column) -> Column:
    return line.rlike(NON_WHITESPACE_PATTERN)


def _window_starts(n_lines: Column, width: int) -> Column:
    return F.when(n_lines >= width, F.sequence(F.lit(0), n_lines - width)).otherwise(
        F.array().cast("array<int>")
    )


def _window_elements(values: Column, start: Column, width: int) -> list[Column]:
    """Return a window's elements by index, since Spark's ``slice`` would copy the whole array for each window."""
    return [values[start + offset] for offset in range(width)]


def _window_hashes(lines: Column, width: int) -> Column:
    def hash_window(start: Column) -> Column:
        window = _window_elements(lines, start, width)
        return F.struct(
            F.xxhash64(*window).alias("high"),
            F.xxhash64(F.lit(1), *window).alias("low"),
        )

    return F.transform(_window_starts(F.size(lines), width), hash_window)


def _remove_duplicate_windows(
    lines: Column, first_seen_starts: Column, width: int
) -> Column:
    """Return the deduplicated text and line counts, given the starts of the windows that are first occurrences."""

    def remove_lines(nonblank_idx: Column) -> Column:
        dup_starts = F.array_except(
            _window_starts(F.size(nonblank_idx), width), first_seen_starts
        )
        dup_idx = F.flatten(
            F.transform(
                dup_starts,
                lambda start: F.array(*_window_elements(nonblank_idx, start, width)),
            )
        )
        return let(
            F.array_except(F.transform(lines, lambda _, i: i), dup_idx),
            lambda retained_idx: F.struct(
                F.array_join(F.transform(retained_idx, lambda i: lines[i]), "\n").alias(
                    "text"
                ),
                F.array_size(nonblank_idx).alias("n_lines"),
                (F.array_size(lines) - F.array_size(retained_idx)).alias(
                    "n_removed_lines"
                ),
            ),
        )

    return let(
        F.array_compact(F.transform(lines, lambda line, i: F.when(_has_word(line), i))),
        remove_lines,
    )
