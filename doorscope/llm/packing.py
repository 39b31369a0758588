"""Pack documents' token ids into matrices of fixed-length rows, best fit decreasing.

Texts become ids, documents longer than a row are cut into pieces without
losing any id, and pieces fill rows: the longest first, each into the fullest
row that still has room. A segment tree over the free lengths finds that row.

Each task packs pools of a bounded number of ids from the documents it reads,
so nothing is shuffled and memory doesn't grow with the input.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from doorscope.llm.bpe_model import BpeModel, Memo, tokenizer_path
from doorscope.llm.common import read_documents
from doorscope.llm.token_counts import BYTE_FILE, pre_tokens

ROW_LENGTH = 2048
#: Ids that are packed together, and rows of one matrix.
POOL_IDS = 8_000_000
MATRIX_ROWS = 256
MEMO = 600_000

SCHEMA = (
    "n_rows int, row_length int, ids binary, cu_seqlens array<array<int>>, "
    "position_resets array<array<int>>, doc_ids array<array<long>>, doc_starts array<array<int>>"
)


class FreeLengths:
    """Rows by free length, with the smallest sufficient length found in log(row length) steps."""

    def __init__(self, length: int) -> None:
        self.width = 1 << length.bit_length()
        self.count = [0] * (2 * self.width)
        self.rows: list[list[int]] = [[] for _ in range(length + 1)]

    def add(self, free: int, row: int) -> None:
        self.rows[free].append(row)
        node = free + self.width
        while node:
            self.count[node] += 1
            node >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return (free length, row) of the fullest row with room for ``need``."""
        node = need + self.width
        while not self.count[node]:
            while node & 1:  # a right child: what lies further right hangs higher up
                node >>= 1
                if node <= 1:
                    return None
            node += 1
        while node < self.width:
            node = 2 * node + (not self.count[2 * node])
        free = node - self.width
        while node:
            self.count[node] -= 1
            node >>= 1
        return free, self.rows[free].pop()


def best_fit(lengths: np.ndarray, row_length: int) -> list[list[int]]:
    """Rows as lists of piece numbers; every length is between 1 and the row length."""
    free, rows = FreeLengths(row_length), []
    for piece in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[piece])
        found = free.take(need)
        if found is None:
            found = row_length, len(rows)
            rows.append([])
        rows[found[1]].append(piece)
        if found[0] > need:
            free.add(found[0] - need, found[1])
    return rows


class IdEncoder:
    """Token ids of texts as 16-bit integers; each Python worker remembers frequent words for all its tasks."""

    def __init__(self, model: BpeModel) -> None:
        self.__setstate__({"model": model})

    def __getstate__(self) -> dict:
        return {"model": self.model}

    def __setstate__(self, state: dict) -> None:
        self.model = state["model"]
        self.known = Memo(lambda word: array("H", self.model.encode_word(word)).tobytes(), MEMO)

    def __call__(self, text: str | None) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.known.__getitem__, pre_tokens(text or ""))), "u2")


def _matrices(pool: list[tuple[int, int, np.ndarray]], row_length: int, pad: int) -> Iterator[pd.DataFrame]:
    """``pool``: (doc_id, position of the piece in its document, ids)."""
    rows = best_fit(np.array([len(p[2]) for p in pool], np.int64), row_length) if pool else []
    for at in range(0, len(rows), MATRIX_ROWS):
        part = rows[at : at + MATRIX_ROWS]
        matrix = np.full((len(part), row_length), pad, "<u2")
        ends = []
        for line, row in zip(matrix, part, strict=True):
            joined = np.concatenate([pool[i][2] for i in row])
            line[: len(joined)] = joined
            ends.append([0, *np.cumsum([len(pool[i][2]) for i in row]).tolist()])
        yield pd.DataFrame(
            {
                "n_rows": [len(part)],
                "row_length": [row_length],
                "ids": [matrix.tobytes()],
                "cu_seqlens": [ends],
                "position_resets": [[e[:-1] for e in ends]],
                "doc_ids": [[[pool[i][0] for i in row] for row in part]],
                "doc_starts": [[[pool[i][1] for i in row] for row in part]],
            }
        )


def pack(docs: DataFrame, path: str, row_length: int = ROW_LENGTH) -> DataFrame:
    """Matrices of token ids over all documents.

    ``ids`` holds n_rows x row_length unsigned 16-bit ids, little-endian, row by
    row, filled up with the file's end-of-text token. For each row,
    ``cu_seqlens`` has the ends of its pieces after a leading 0,
    ``position_resets`` where positions start again from 0, and ``doc_ids`` and
    ``doc_starts`` which document each piece is from and at which of its ids.
    Null and empty texts have no ids and are in no row; repeated rows are packed
    each; a null doc_id stays null. The names of special tokens in a text are
    ordinary text.
    """
    model = BpeModel(path)
    pad = max(model.special.values(), default=0)
    if model.size > 1 << 16:
        raise ValueError("The tokenizer has more ids than 16 bits can tell apart")
    shared = docs.sparkSession.sparkContext.broadcast(IdEncoder(model))

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = shared.value
        pool, size = [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = encode(text)
                doc_id = None if pd.isna(doc_id) else int(doc_id)
                pool += [(doc_id, i, ids[i : i + row_length]) for i in range(0, len(ids), row_length)]
                size += len(ids)
                if size >= POOL_IDS:
                    yield from _matrices(pool, row_length, pad)
                    pool, size = [], 0
        yield from _matrices(pool, row_length, pad)

    return docs.select("doc_id", "text").mapInPandas(packed, SCHEMA)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as packed matrices, ready to be written and trained on."""
    return pack(read_documents(spark, data_dir), tokenizer_path(BYTE_FILE))
