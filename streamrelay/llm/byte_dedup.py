"""Removes every long byte string that occurs more than once in a corpus.

A byte goes if a string of ``size`` bytes around it also starts anywhere else.
Unlike a filter for whole duplicates this finds shared headers, quotes and
templates, and it removes all their occurrences.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from streamrelay.llm.repeats import Windows, covered, cut_documents, numbered, repeated_windows
from streamrelay.llm.sequences import byte_values

SIZE = 200


def _each_byte(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.arange(len(data)), np.arange(1, len(data) + 1)


def remove_repeated_bytes(docs: DataFrame, size: int = SIZE) -> DataFrame:
    """``doc_id``, the ``kept`` bytes, ``n_bytes``, ``n_removed`` and ``n_spans`` of every row.

    Texts are UTF-8 bytes; a cut may fall inside a character, so ``kept`` is
    binary. Strings never cross documents and are judged on the input, not on
    what is left. Null and short texts stay as they are. Repeated rows are each
    other's copies, so all of their text goes once it is ``size`` bytes long. Rows
    that only share a ``doc_id`` are documents of their own. An empty table gives
    no rows.
    """
    windows = Windows(size, max(1, size // 5), byte_values, _each_byte, pieces=(max(2, size // 12), 4))

    def cut(text: bytes, own: list[dict] | None) -> tuple:
        if not own:
            return text, len(text), 0, 0
        gone = covered(len(text), own, size)
        starts = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[0])
        return np.frombuffer(text, np.uint8)[~gone].tobytes(), len(text), int(gone.sum()), int(starts)

    docs = numbered(docs)
    return cut_documents(docs, repeated_windows(docs, windows, anywhere=True), cut,
                         "kept binary, n_bytes long, n_removed long, n_spans long")
