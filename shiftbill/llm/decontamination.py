"""Benchmark decontamination by approximate string matching.

An item allowed ``k`` edits is split into ``k + 1`` segments, so any match contains at least one segment unchanged.
Around each exact segment hit, the edit distance is computed as in Myers, "A Fast Bit-Vector Algorithm for Approximate
String Matching Based on Dynamic Programming" (1999). There are no false negatives within the edit budget.
"""

import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shiftbill.frames import join_summary, materialize_as_table, union_all
from shiftbill.functions.sql import alias_exprs
from shiftbill.llm.arrays import ngram_hashes
from shiftbill.llm.texts import (
    Words,
    flatten_bytes,
    split_batches,
    split_words,
    select_texts,
)
from shiftbill.operators.ordered import aggregate_preceding_rows

_MATCH_COLUMNS = ("doc_id", "item_id", "distance", "start", "end")
_MATCH_SCHEMA = ", ".join(f"{name} bigint" for name in _MATCH_COLUMNS)
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_FILTER_BITS = 22


def _normalize_words(texts: pa.Array) -> Words:
    """Lowercase and tokenize the texts, treating punctuation and symbols of any script as whitespace."""
    data, bounds = flatten_bytes(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " ")
    )
    return split_words(
        np.frombuffer(data.tobytes().translate(_PUNCTUATION_TO_SPACE), np.uint8), bounds
    )


def closest_match(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to a substring of ``text``, and the first such match's end.

    Each column of the distance matrix is encoded as two bit vectors: its positive and negative vertical deltas.
    """
    match_masks = defaultdict(int)
    for i, token in enumerate(pattern):
        match_masks[token] |= 1 << i
    full_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, token in enumerate(text, 1):
        match_mask = match_masks.get(token, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        ) & full_mask
        horiz_pos = vert_neg | (full_mask ^ (diag_zero | vert_pos))
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_row) - (horiz_neg >> last_row)
        vert_neg = (horiz_pos << 1) & diag_zero
        vert_pos = ((horiz_neg << 1) | ~(diag_zero | (horiz_pos << 1))) & full_mask
        best = min(best, (distance, end))
    return best


class _PieceIndex:
    """Inverted index from segment hash to item and word offset, for one block of benchmark items."""

    def __init__(self, texts: pa.Array, error_percent: int):
        words = _normalize_words(texts)
        hashes = words.hashes()
        self.items = [
            hashes[start:end].tolist() for start, end in pairwise(words.bounds)
        ]
        self.budgets = [len(item) * error_percent // 100 for item in self.items]
        self.pieces = defaultdict(list)
        ngrams_by_length = {}
        for item in np.flatnonzero(words.counts()).tolist():
            n_segments = self.budgets[item] + 1
            for start, end in pairwise(
                len(self.items[item]) * i // n_segments for i in range(n_segments + 1)
            ):
                if end - start not in ngrams_by_length:
                    ngrams_by_length[end - start] = ngram_hashes(hashes, end - start)
                self.pieces[
                    int(ngrams_by_length[end - start][words.bounds[item] + start])
                ].append((item, start))
        self.lengths = list(ngrams_by_length)
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[np.fromiter(self.pieces, np.uint64) >> (64 - _FILTER_BITS)] = True

    def hits(
        self, hashes: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the text row, word offset and segment hash of each exact segment match."""
        for length in self.lengths:
            ngrams = ngram_hashes(hashes, length)
            positions = np.flatnonzero(
                self.filter[(ngrams >> (64 - _FILTER_BITS)).view(np.int64)]
            )
            rows = np.searchsorted(bounds, positions, "right") - 1
            candidates = zip(
                rows.tolist(),
                (positions - bounds[rows]).tolist(),
                ngrams[positions].tolist(),
                strict=True,
            )
            yield from (hit for hit in candidates if hit[2] in self.pieces)

    def verify(
        self, item: int, text: np.ndarray, starts: set[int]
    ) -> tuple[int, int, int] | None:
        """Return the distance, start and end of the item's best match near ``starts``, or None if over budget."""
        pattern = self.items[item]
        max_edits = self.budgets[item]
        regions = []
        for start in sorted(starts):
            low, high = max(start - max_edits, 0), start + len(pattern) + max_edits
            regions.append(
                (regions.pop()[0] if regions and low < regions[-1][1] else low, high)
            )
        candidates = (
            (low, closest_match(pattern, text[low:high].tolist()))
            for low, high in regions
        )
        distance, end = min(
            (distance, low + length) for low, (distance, length) in candidates
        )
        if distance > max_edits:
            return None
        _, length = closest_match(
            pattern[::-1], text[:end][::-1][: len(pattern) + max_edits].tolist()
        )
        return distance, end - length, end

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, ...]]:
        """Yield the text row, item index, distance, start and end of each item's best match in each text."""
        words = _normalize_words(texts)
        hashes = words.hashes()
        for row, hits in groupby(
            sorted(self.hits(hashes, words.bounds)), itemgetter(0)
        ):
            starts = defaultdict(set)
            for _, position, segment_hash in hits:
                for item, offset in self.pieces[segment_hash]:
                    starts[item].add(position - offset)
            text = hashes[words.bounds[row] : words.bounds[row + 1]]
            yield from (
                (row, item, *match)
                for item in starts
                if (match := self.verify(item, text, starts[item]))
            )


def _scan_block(texts: DataFrame, block: DataFrame, error_percent: int) -> DataFrame:
    broadcast_items = texts.sparkSession.sparkContext.broadcast(
        block.select("item_id", "text").toArrow().to_pydict()
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids = broadcast_items.value["item_id"]
        index = _PieceIndex(pa.array(broadcast_items.value["text"]), error_percent)
        match_type = pa.struct([(name, pa.int64()) for name in _MATCH_COLUMNS])
        for batch in split_batches(batches):
            doc_ids = batch["doc_id"].to_pylist()
            match_rows = [
                (doc_ids[row], item_ids[item], *match)
                for row, item, *match in index.matches(batch["text"])
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(match_rows, match_type))

    matches = materialize_as_table(
        texts.mapInArrow(scan_partition, _MATCH_SCHEMA), "benchmark-matches"
    )
    broadcast_items.destroy()
    return matches


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int = 20,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Find the best match, if any, of each ``benchmark`` item (``item_id``, ``text``) in each document.

    An edit inserts, deletes or substitutes a word; case and punctuation are ignored. An item's edit budget is
    ``error_percent`` of its word count, rounded down. Items are deduplicated, and those without words never match.

    The documents are never shuffled. They are scanned once per block of items. Each block is broadcast and holds at
    most ``block_bytes`` plus one item.

    Returns:
        ``doc_id``, ``item_id``, ``distance``, and the matched word range from ``start`` to ``end`` (exclusive).
        Ties are broken by earliest end, then by shortest match.
    """
    if not 0 <= error_percent < 100:
        raise ValueError("error_percent must be at least 0 and below 100")
    texts = select_texts(docs).selectExpr("doc_id", "make_valid_utf8(text) AS text")
    items = (
        benchmark.filter("text != ''")
        .selectExpr(
            "0 AS everything",
            "bigint(item_id) AS item_id",
            "make_valid_utf8(text) AS text",
        )
        .distinct()
    )
    item_offsets = aggregate_preceding_rows(
        items,
        ["everything"],
        ["item_id", "text"],
        "sum",
        "octet_length(text) + 8",
        "before",
    )
    blocks = materialize_as_table(
        item_offsets.selectExpr(
            f"before DIV {block_bytes} AS block", "item_id", "text"
        ),
        "benchmark-blocks",
    )
    block_ids = sorted(row.block for row in blocks.select("block").distinct().collect())
    block_matches = [
        _scan_block(texts, blocks.filter(f"block = {block_id}"), error_percent)
        for block_id in block_ids
    ]
    return union_all(
        block_matches or [docs.sparkSession.createDataFrame([], _MATCH_SCHEMA)]
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, error_percent: int = 20
) -> DataFrame:
    """Flag each row whose document contains a benchmark item, as defined by ``find_benchmark_matches``.

    Null and empty texts never match, and an empty benchmark flags nothing. Rows with the same ``doc_id`` get the
    same result; all rows with a null ``doc_id`` are treated as one document.
    Texts are never truncated, other columns are ignored, and empty input produces empty output.

    Returns:
        ``doc_id``, ``contaminated``, ``n_items`` matched, and the ``closest`` match, if any: the one with the lowest
        ``distance``, then the lowest ``item_id``, with its ``start`` and ``end``.
    """
    summary = (
        find_benchmark_matches(docs, benchmark, error_percent)
        .groupBy(*alias_exprs(document="struct(doc_id)"))
        .agg(
            *alias_exprs(
                n_items="count(DISTINCT struct(item_id))",
                closest="min(struct(distance, item_id, start, end))",
            )
        )
    )
    doc_ids = select_texts(docs).selectExpr("doc_id", "struct(doc_id) AS document")
    return join_summary(doc_ids, summary, ["document"], "left").selectExpr(
        "doc_id",
        "closest IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "closest",
    )
