"""Deduplicate repeated runs of lines using a suffix array over line IDs, keeping the first occurrence.

A line that occurs only once can't be part of a duplicate run. These lines split the documents into segments, and
every distinct segment goes into the suffix array, however short. Texts are shuffled once, to join them to their runs.
"""

from collections.abc import Iterator
from itertools import accumulate, compress, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    isnull,
    md5,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    unhex,
)

from claimdesk.llm.corpus import join_results, document_key, read_table, text_or_empty
from claimdesk.llm.suffix_array import find_longest_previous_matches
from claimdesk.llm.tasks import with_text_results
from claimdesk.operators.frames import union_all
from claimdesk.scratch import materialize

# Any run of more than 50 words is longer than this.
MIN_RUN_CHARS = 100

# Two texts may share a short line by chance. A line with at least this many occurrences is treated as boilerplate.
MIN_OCCURRENCES = 3


def delete_repeated_runs(
    documents: DataFrame,
    min_chars: int = MIN_RUN_CHARS,
    min_occurrences: int = MIN_OCCURRENCES,
) -> DataFrame:
    """Delete runs of whole lines from ``text`` that duplicate an earlier occurrence.

    Runs of at least ``min_chars`` characters are deleted entirely. In shorter runs, only non-blank lines that occur
    at least ``min_occurrences`` times in the corpus, counting the first occurrence, are deleted. A value of 2 deletes
    every duplicate of a non-blank line.

    Lines are split on line feeds, which count toward a run's length, and must match exactly. "Earlier" means
    previously in the same text, or in a document with a lower ID. Null IDs sort first, and different texts sharing an
    ID are ordered by hash. The first occurrence of every line is kept. Rows with the same ID and text are treated as
    one document and are not deduplicated against each other.

    Adds ``n_lines`` (the original line count), ``n_deleted`` and ``deleted_runs`` (zero-based ``first_line``,
    ``n_lines``), overwriting existing columns with those names. Deleted runs are maximal and may overlap. Null and
    empty texts have no lines and are unchanged. A text whose lines are all deleted becomes empty. Empty input returns
    no rows.
    """

    def deduplicate_batch(
        texts: pa.Array, null_mask: pa.Array, duplicates: pa.Array
    ) -> list:
        rows = zip(texts.to_pylist(), null_mask.to_pylist(), duplicates.to_pylist())
        return list(
            zip(
                *(
                    _remove_runs(None if is_null else text, matches, min_chars)
                    for text, is_null, matches in rows
                )
            )
        )

    segments = materialize(_find_repeated_segments(documents))
    runs = _find_duplicate_runs(segments).select(
        "doc", struct("first_line", "n_lines").alias("run")
    )
    duplicates_agg = struct(
        collect_list("run").alias("runs"), collect_list("line_no").alias("common_lines")
    )
    duplicates = (
        union_all([runs, _find_frequent_lines(segments, min_occurrences)])
        .groupBy("doc")
        .agg(duplicates_agg.alias("deleted_runs"))
    )
    schema = "text string, n_lines int, n_deleted int, deleted_runs array<struct<first_line: int, n_lines: int>>"
    joined = join_results(documents, materialize(duplicates))
    return with_text_results(
        joined, deduplicate_batch, schema, isnull("text"), col("deleted_runs")
    )


def dedup_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's text with duplicate runs of lines removed, along with details of the deletions."""
    cleaned = delete_repeated_runs(read_table(spark, corpus_dir))
    return cleaned.select("doc_id", "text", "n_lines", "n_deleted", "deleted_runs")


def _find_duplicate_runs(segments: DataFrame) -> DataFrame:
    """Return the longest previously seen run (``doc``, ``first_line``, ``n_lines``) for each starting line."""
    first_occurrences = (
        segments.groupBy("ids")
        .agg(F.min(struct("doc", "first_line")).alias("at"))
        .select("at.*", "ids")
    )
    sorted_segments = first_occurrences.sort("doc", "first_line").withColumn(
        "n_lines", size("ids")
    )
    lines = sorted_segments.select("*", posexplode("ids").alias("offset", "symbol"))
    symbols = lines.select(
        "doc",
        (col("first_line") + col("offset")).alias("first_line"),
        "symbol",
        monotonically_increasing_id().alias("position"),
        (col("n_lines") - col("offset")).alias("remaining"),
    )
    symbols = materialize(symbols)
    partial_matches = (
        find_longest_previous_matches(symbols)
        .filter("matched > 0")
        .withColumn("n_lines", col("matched").cast("int"))
    )
    full_matches = segments.join(symbols, ["doc", "first_line"], "left_anti")
    return partial_matches.select("doc", "first_line", "n_lines").union(
        full_matches.select("doc", "first_line", size("ids"))
    )


def _find_frequent_lines(segments: DataFrame, min_occurrences: int) -> DataFrame:
    """Return the positions (``doc``, ``line_no``) of lines that occur at least ``min_occurrences`` times."""
    occurrences = segments.select(
        "doc", "first_line", posexplode("ids").alias("offset", "id")
    )
    frequent_ids = materialize(
        occurrences.groupBy("id")
        .count()
        .filter(col("count") >= min_occurrences)
        .select("id")
    )
    line_no = (col("first_line") + col("offset")).alias("line_no")
    return occurrences.join(frequent_ids, "id", "left_semi").select("doc", line_no)


def _find_repeated_segments(documents: DataFrame) -> DataFrame:
    """Return the maximal runs of non-unique lines as ``doc``, ``first_line`` and the line ``ids``."""
    texts = documents.select(
        document_key().alias("doc"), text_or_empty().alias("text")
    ).filter("text != ''")
    lines = texts.select(
        "doc", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    lines = materialize(
        lines.select("doc", "line_no", unhex(md5("line")).alias("digest"))
    )
    repeated = lines.groupBy("digest").count().filter("count > 1")
    line_ids = materialize(
        repeated.select("digest", monotonically_increasing_id().alias("id"))
    )

    # collect_set deduplicates the lines of duplicate rows before the shuffle.
    sorted_lines = sort_array(collect_set(struct("line_no", "id")))
    by_document = (
        lines.join(line_ids, "digest").groupBy("doc").agg(sorted_lines.alias("lines"))
    )
    numbered = by_document.select("doc", posexplode("lines").alias("number", "line"))
    segments = numbered.groupBy("doc", col("line.line_no") - col("number")).agg(
        F.min("line.line_no").alias("first_line"),
        sort_array(collect_list("line"))["id"].alias("ids"),
    )
    return segments.select("doc", "first_line", "ids")


def _remove_runs(
    text: str | None, duplicates: dict | None, min_chars: int
) -> tuple[str | None, int, int, list[dict]]:
    if not duplicates:
        return text, text.count("\n") + 1 if text else 0, 0, []
    lines = text.split("\n")
    keep_mask = [True] * len(lines)
    deleted_runs = []
    max_stop = 0
    spans = _get_spans_to_delete(
        lines, duplicates["runs"], duplicates["common_lines"], min_chars
    )
    for start, stop in sorted(spans, key=lambda span: (span[0], -span[1])):
        if stop > max_stop:
            deleted_runs.append({"first_line": start, "n_lines": stop - start})
            start, max_stop = max(start, max_stop), stop
            keep_mask[start:stop] = [False] * (stop - start)
    return (
        "\n".join(compress(lines, keep_mask)),
        len(lines),
        keep_mask.count(False),
        deleted_runs,
    )


def _get_spans_to_delete(
    lines: list[str], runs: list[dict], common_lines: list[int], min_chars: int
) -> Iterator[tuple[int, int]]:
    """Yield half-open line ranges to delete: long runs in full, and only the boilerplate lines of short runs."""
    offsets = list(accumulate((len(line) + 1 for line in lines), initial=0))
    boilerplate = {i for i in common_lines if lines[i].strip()}
    for run in runs:
        start, stop = run["first_line"], run["first_line"] + run["n_lines"]
        if offsets[stop] - offsets[start] > min_chars:
            yield start, stop
        else:
            groups = (
                list(group)
                for is_boilerplate, group in groupby(
                    range(start, stop), lambda i: i in boilerplate
                )
                if is_boilerplate
            )
            yield from ((group[0], group[-1] + 1) for group in groups)
