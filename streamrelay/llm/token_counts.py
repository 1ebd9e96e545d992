"""How many word pieces greedy longest-match tokenisation makes of each text.

The vocabulary is a trie. Every node has a failure link: the node reached after
the longest piece at the start of its string is cut off, with the number of
pieces cut off on the way. A word is then read once, byte by byte; when no
child fits, the scan follows the failure link and adds its count. No piece is
ever built and no byte is read twice.

The vocabulary file holds one base64 piece and its rank per line. It must hold
every single byte, so each word can be cut. A word is matched with one leading
space, as such vocabularies write word starts.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from streamrelay.llm.text import map_texts

#: Word lengths remembered by each Python worker.
REMEMBERED = 1 << 18


class PieceCounter:
    """The automaton of one vocabulary."""

    def __init__(self, pieces: list[bytes]):
        self.children: list[dict[int, int]] = [{}]
        depth_piece = [False]
        order = []
        for piece in pieces:
            node = 0
            for byte in piece:
                child = self.children[node].get(byte)
                if child is None:
                    child = len(self.children)
                    self.children[node][byte] = child
                    self.children.append({})
                    depth_piece.append(False)
                node = child
            depth_piece[node] = True
        self.link, self.popped = [0] * len(self.children), [0] * len(self.children)
        order = [0]
        for node in order:
            for byte, child in self.children[node].items():
                order.append(child)
                if depth_piece[child]:
                    self.link[child], self.popped[child] = 0, 1
                else:
                    at, count = self.link[node], self.popped[node]
                    while byte not in self.children[at]:
                        count += self.popped[at]
                        at = self.link[at]
                    self.link[child], self.popped[child] = self.children[at][byte], count

    def count(self, word: bytes) -> int:
        node, total = 0, 0
        children, link, popped = self.children, self.link, self.popped
        for byte in word:
            following = children[node].get(byte)
            while following is None:
                total += popped[node]
                node = link[node]
                following = children[node].get(byte)
            node = following
        while node:
            total += popped[node]
            node = link[node]
        return total


def read_pieces(path: str) -> list[bytes]:
    with open(path, "rb") as lines:
        pieces = [base64.b64decode(line.split()[0]) for line in lines if line.strip()]
    missing = set(range(256)) - {p[0] for p in pieces if len(p) == 1}
    if missing:
        raise ValueError(f"the vocabulary lacks {len(missing)} single bytes, so some words cannot be cut")
    return pieces


@lru_cache(maxsize=1)
def _counter(path: str):
    counter = PieceCounter(read_pieces(path))
    return lru_cache(maxsize=REMEMBERED)(lambda word: counter.count(b" " + word))


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every row of ``docs``.

    ``vocabulary`` is the path of a rank file on the submitting machine; Spark
    ships it to the executors. Null, empty and blank texts have no words and no
    tokens; repeated rows are counted each; an empty table gives no rows.
    """
    docs.sparkSession.sparkContext.addFile(vocabulary)
    name = vocabulary.rsplit("/", 1)[-1]

    def count(texts, batch):
        of = _counter(SparkFiles.get(name))
        words = [t.split() for t in texts]
        return {
            "doc_id": batch.column(0),
            "n_words": np.array([len(w) for w in words], np.int64),
            "n_tokens": np.array([sum(map(of, w)) for w in words], np.int64),
        }

    return map_texts(docs, count, "doc_id long, n_words long, n_tokens long", "doc_id")
