"""What a word is, in SQL and for the texts of one Arrow batch."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shiftbill.functions.sql import quoted, text
from shiftbill.llm.arrays import uint64_windows, expand_counts, slice_by_budget, mix64

# A word is a run of anything but ASCII white space, as a SQL pattern.
WORD_PATTERN = text(r"[^\x20\x09-\x0D]+")


def select_texts(
    docs: DataFrame, kind: str = "string", carry: Sequence[str] = ()
) -> DataFrame:
    """``doc_id``, a ``text`` that is never null, as a ``string`` or ``binary`` UTF-8, and any ``carried`` columns."""
    carried = [f"struct({', '.join(map(quoted, carry))}) AS carried"] if carry else []
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        f"cast(coalesce(text, '') AS {kind}) AS text",
        *carried,
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], budget: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``budget`` bytes of ``text``, which bounds the arrays made from them."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for rows in slice_by_budget(sizes, budget):
            yield batch[rows]


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and their bounds: text ``i`` is ``bounds[i]`` up to ``bounds[i + 1]``."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def slice_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Ranges of ``data`` as a binary column."""
    whole = data.tobytes()
    return pa.array(
        [
            whole[start:end]
            for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
        ],
        pa.binary(),
    )


class Words(NamedTuple):
    """The words of several texts, as ranges of ``data``. Text ``i`` has words ``bounds[i]`` up to ``bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every byte of each word."""
        limb_counts = (self.ends - self.starts + 7) // 8
        word, limb = expand_counts(limb_counts)
        at = self.starts[word] + 8 * limb
        left = (self.ends[word] - at).astype(np.uint64)
        limbs = uint64_windows(self.data)[at] << (64 - 8 * np.minimum(left, 8))
        return np.add.reduceat(
            mix64(limbs ^ mix64(left)), np.cumsum(limb_counts) - limb_counts
        )

    def passages(
        self, rows: np.ndarray, firsts: np.ndarray, ends: np.ndarray
    ) -> pa.Array:
        """The bytes from word ``firsts`` up to word ``ends`` of the texts ``rows``, as far as those have them."""
        firsts, ends = (
            np.minimum(self.bounds[rows] + word, self.bounds[rows + 1])
            for word in (firsts, ends)
        )
        return slice_bytes(
            self.data,
            np.append(self.starts, len(self.data))[firsts],
            np.append(0, self.ends)[ends],
        )


def split_words(data: np.ndarray, bounds: np.ndarray) -> Words:
    """Find the words in the result of ``flat_bytes``."""
    inside = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    joined = np.zeros(len(data) + 1, bool)
    joined[1:-1] = inside[:-1] & inside[1:]
    joined[bounds] = False
    starts = np.flatnonzero(inside & ~joined[:-1])
    return Words(
        data,
        starts,
        np.flatnonzero(inside & ~joined[1:]) + 1,
        np.searchsorted(starts, bounds),
    )


def unnest(lists: pa.Array, *fields: str) -> list[np.ndarray]:
    """For a column of lists of structs: the row of every struct, and then its ``fields``."""
    rows, _ = expand_counts(lists.value_lengths().to_numpy())
    structs = lists.flatten()
    return [
        rows,
        *(structs.field(name).to_numpy(zero_copy_only=False) for name in fields),
    ]


def nest(rows: np.ndarray, values: np.ndarray, n_rows: int) -> pa.Array:
    """A column of ``n_rows`` lists, from ``values`` and the ascending ``rows`` that they belong to."""
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32), values
    )
