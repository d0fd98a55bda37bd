"""Line-level deduplication using sliding windows of lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shiftbill.frames import materialize_as_table
from shiftbill.functions.sql import columns
from shiftbill.llm.repeats import find_later_occurrences, merge_ranges, with_spans
from shiftbill.llm.texts import WORD_PATTERN, select_texts

_LINES_EXPR = r"split(text, '\n')"


def line_windows(docs: DataFrame, window_size: int = 3) -> DataFrame:
    """Return the 128-bit ``digest``, ``start`` and exclusive ``end`` of each sliding window of non-blank lines."""
    nonblank_indices = f"array_compact(transform(lines, (line, i) -> if(line RLIKE {WORD_PATTERN}, i, NULL)))"
    window_text = rf"concat_ws('\n', {', '.join(f'lines[worded[i + {offset}]]' for offset in range(window_size))})"
    window_struct = f"named_struct('digest', unhex(md5({window_text})), 'start', line, 'end', worded[i + {window_size - 1}] + 1)"
    window_starts = f"slice(worded, 1, greatest(size(worded) - {window_size - 1}, 0))"
    return (
        select_texts(docs)
        .filter("doc_id IS NOT NULL")
        .withColumns(columns(lines=_LINES_EXPR))
        .withColumns(columns(worded=nonblank_indices))
        .selectExpr(
            "doc_id",
            f"inline(transform({window_starts}, (line, i) -> {window_struct}))",
        )
    )


def remove_repeated_lines(
    docs: DataFrame, window_size: int = 3, carry: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate windows of ``window_size`` lines across the corpus, keeping the first occurrence.

    Lines are split on line feeds and compared byte for byte. Blank lines do not count towards a window and are
    removed only inside a removed window. Duplicates are detected on the input, so they may overlap their earlier copy.

    Null texts become empty strings. Texts shorter than a window are unchanged. Rows with a null ``doc_id`` are
    excluded from matching and also unchanged. Rows with the same ``doc_id`` have the same lines removed.
    Texts are never truncated, other columns are ignored, and empty input produces empty output.

    Returns:
        For each row: ``doc_id``, the remaining ``text``, the input's ``n_lines``, and the removed line ``spans``
        (zero-based, end exclusive), whose lengths sum to ``n_removed``. The columns named in ``carry`` are passed
        through in the ``carried`` struct to avoid name collisions.
    """
    if window_size < 1:
        raise ValueError("a window needs at least one line")
    windows = materialize_as_table(line_windows(docs, window_size), "line-windows")
    duplicates = find_later_occurrences(windows, "digest", ["doc_id", "start"])
    gaps_template = "zip_with(array_prepend(spans.end, 0L), array_append(spans.start, n_lines), (first, stop) -> {})"
    retained_slices = gaps_template.format(
        "slice(lines, int(first) + 1, int(greatest(stop - first, 0)))"
    )
    return (
        with_spans(select_texts(docs, carry=carry), merge_ranges(duplicates))
        .withColumns(columns(lines=_LINES_EXPR))
        .withColumns(columns(n_lines="if(text = '', 0L, size(lines))"))
        .withColumns(columns(text=rf"array_join(flatten({retained_slices}), '\n')"))
        .drop("lines")
    )
