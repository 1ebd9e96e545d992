"""Removes passages that an earlier document already holds, word by word.

Neighbouring windows of ``size`` words that share an anchor travel as one run, so
that far fewer rows than windows are shuffled. Joins find the runs that several
documents share, and the place of each run in its documents gives the repeated
spans, up to the exact word where they end.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from streamrelay.llm.repeats import Windows, covered, cut_documents, numbered, repeated_windows
from streamrelay.llm.sequences import word_spans, word_values

SIZE = 13


def remove_repeated_passages(docs: DataFrame, size: int = SIZE, carried: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, the kept ``text``, ``n_words`` and ``n_removed`` of every row.

    A word goes if a window around it also occurs in a document with a smaller
    ``doc_id``, so the first document keeps its text. A removed span takes the
    white space behind it along. Null texts come back empty. A null
    ``doc_id`` comes after all others. Rows that share a ``doc_id`` are documents
    of their own, in an order that depends on their texts; of repeated rows one
    keeps its text. The ``carried`` columns of ``docs`` are passed on. An empty
    table gives no rows.
    """
    windows = Windows(size, max(1, size // 3), word_values, word_spans)

    def cut(text: bytes, own: list[dict] | None) -> tuple:
        begin, _ = word_spans(np.frombuffer(text, np.uint8))
        if not own:
            return text.decode("utf-8", "replace"), len(begin), 0
        gone = covered(len(begin), own, size)
        edge = np.flatnonzero(np.diff(np.concatenate(([False], gone, [False])).astype(np.int8)))
        at = np.append(begin, len(text))[edge].tolist()
        kept = b"".join(text[a:b] for a, b in zip([0, *at[1::2]], [*at[::2], len(text)]))
        return kept.decode("utf-8", "replace"), len(begin), int(gone.sum())

    docs = numbered(docs, *carried)
    return cut_documents(docs, repeated_windows(docs, windows, anywhere=False), cut,
                         "text string, n_words long, n_removed long", carried)
