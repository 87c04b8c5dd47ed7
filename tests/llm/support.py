"""Small synthetic corpora and naive reference implementations for testing the operators."""

import os
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
from xxhash import xxh64_intdigest

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "row key digest salt group_size kept fingerprint component variant start removed data prediction score "
    "statistics ids node vector payload size _key_hash"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two  Words",
    "12345 !!! ???",
    "it's THEY'LL we'd 'quoted' a'b",
    "żółć ΣΟΦΟΣ İstanbul é J̌ 中文没有空格 🙂🙂  x  y\x85 \x1c\x00",
    "a <|endoftext|> b<|startoftext|>c",
    "trailing  ",
    "x\n\n\ny \n z,,, a.b;c",
]


def generate_text(
    rng: random.Random, n_words: int, syllables: str = "ba de ki lo mu ran sel tor vin"
) -> str:
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def with_clashing_columns(df):
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in CLASHING_COLUMNS))


def create_documents_df(spark, rows, schema="doc_id long, text string", partitions=3):
    """Create a DataFrame from `rows`, adding columns whose names collide with the operators' internal columns."""
    return with_clashing_columns(
        spark.createDataFrame(rows, schema).coalesce(partitions)
    )


def to_multiset(rows) -> Counter:
    """Convert a DataFrame or an iterable of rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def find_reachable_rows(adjacency: np.ndarray) -> list[list[int]]:
    """Return the indices reachable from each row of an adjacency matrix."""
    reachable = (adjacency | np.eye(len(adjacency), dtype=bool)).astype(np.float32)
    for _ in range(len(adjacency).bit_length()):
        reachable = (reachable @ reachable > 0).astype(np.float32)
    return [row.nonzero()[0].tolist() for row in reachable]


def min_id(ids):
    return min((value for value in ids if value is not None), default=None)


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def reference_near_duplicates(rows, max_distance=3):
    """Return each row's id, unsigned fingerprint and component id, computed by comparing all pairs."""
    fingerprints = np.array([reference_simhash(text) for _, text in rows], np.uint64)
    groups = find_reachable_rows(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    )
    return [
        (row[0], int(fp), min_id(rows[i][0] for i in group))
        for row, fp, group in zip(rows, fingerprints, groups)
    ]


def reference_embedding_duplicates(rows, threshold=0.9):
    """Return each row's id, link count, component id and keep flag, computed by comparing all pairs."""
    vectors = [np.array(vector or [], float) for _, vector in rows]
    unit_vectors = [
        v / np.linalg.norm(v) if np.isfinite(v).all() and v.any() else None
        for v in vectors
    ]
    adjacency = np.array(
        [
            [
                a is not None
                and b is not None
                and len(a) == len(b)
                and a @ b >= threshold
                for b in unit_vectors
            ]
            for a in unit_vectors
        ]
    )
    np.fill_diagonal(adjacency, False)
    components = [
        min_id(rows[i][0] for i in group) for group in find_reachable_rows(adjacency)
    ]
    return [
        (row[0], int(n), component, row[0] == component)
        for row, n, component in zip(rows, adjacency.sum(axis=1), components)
    ]


def reference_repeated_passages(rows, window=50):
    """Return each row's id, byte length, removed ranges and remaining bytes, computed by indexing all windows."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_id_by_window = {}
    for doc_id, data in sorted(row for row in texts if row[0] is not None):
        for start in range(len(data) - window + 1):
            min_id_by_window.setdefault(data[start : start + window], doc_id)
    result = []
    for doc_id, data in texts:
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - window + 1):
            if (
                doc_id is not None
                and min_id_by_window[data[start : start + window]] < doc_id
            ):
                removed_mask[start : start + window] = True
        boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        remaining_bytes = np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
        result.append(
            (
                doc_id,
                len(data),
                tuple(zip(boundaries[::2], boundaries[1::2])),
                remaining_bytes,
            )
        )
    return result
