"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from itertools import groupby

import pyarrow as pa
import pyarrow.parquet as pq

# Column names that collide with the operators' internal or output columns.
COLLIDING_COLUMNS = (
    *(
        "start",
        "end",
        "spans",
        "size",
        "score",
        "lines",
        "words",
        "fingerprint",
        "bucket",
        "label",
        "quality",
    ),
    *("digest", "n_removed", "carried", "source_key", "weight", "stratum", "odd.name"),
)
_COLUMN_TYPES = dict.fromkeys(
    ("doc_id", "page_id", "item_id", "n_chars"), pa.int64()
) | {"quality": pa.int32()}


def frame(spark, rows, columns=("doc_id", "text"), add_colliding=True):
    """Build a three-partition DataFrame from tuples, adding ``COLLIDING_COLUMNS`` by default."""
    arrays = {
        name: pa.array([row[i] for row in rows], _COLUMN_TYPES.get(name, pa.string()))
        for i, name in enumerate(columns)
    }
    extra_arrays = {
        name: pa.array(["extra"] * len(rows), pa.string())
        for name in COLLIDING_COLUMNS
        if add_colliding and name not in columns
    }
    return spark.createDataFrame(pa.table(arrays | extra_arrays)).repartition(3)


def read_sample_rows(data_dir, table, *columns):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values(),
            strict=True,
        )
    )


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(seed, count):
    """Generate random words that share no 5-gram with those generated from other seeds."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghiklmnoprstuñé", k=rng.randint(3, 9)))
        for _ in range(count)
    ]


def positions_to_spans(positions):
    """Merge consecutive positions into maximal half-open ``(start, end)`` spans."""
    runs = (
        [pos for _, pos in run]
        for _, run in groupby(
            enumerate(sorted(positions)), lambda pair: pair[1] - pair[0]
        )
    )
    return [(run[0], run[-1] + 1) for run in runs]


def make_edge_case_rows(first_id=1000):
    """Return rows with null, empty, blank, single-word and very long text, a duplicate, and null and extreme IDs."""
    duplicate_row = (
        first_id + 6,
        "\n".join(" ".join(generate_words(f"twice {line}", 20)) for line in range(4)),
    )
    return [
        (first_id, None),
        (first_id + 1, ""),
        (first_id + 2, " \t\n\r\n\x0b\x0c "),
        (first_id + 3, "Ünï😀\x00 x"),
        (first_id + 4, " ".join(generate_words("long", 40_000))),
        (first_id + 5, "z" * 70_000),
        duplicate_row,
        duplicate_row,
        (None, duplicate_row[1]),
        (None, None),
        (-(2**63), " ".join(generate_words("least", 60))),
        (2**63 - 1, " ".join(generate_words("least", 60))),
    ]
