"""Token counts by greedy longest match over a word-piece vocabulary, in one pass over the bytes.

The vocabulary is a byte trie. When a word leaves the trie, the automaton takes the longest piece
matched so far off the front and follows a failure link to the node that the rest of the word spells
(Song et al., "Fast WordPiece Tokenization", 2021). Both the link and the number of pieces taken off
are computed once per vocabulary, so counting never backs up and never builds a piece.

A word is a run of anything but ASCII white space. Every word is matched with one leading space, as
byte-level vocabularies store the beginning of a word; white space itself has no tokens. A byte that
no piece covers counts as one token.
"""

from __future__ import annotations

import base64
import os
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewstar.llm.storage import shipped

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
# Words whose counts a task keeps; the store is emptied when full, so its memory is bounded.
KEPT_WORDS = 200_000


def read_vocabulary(path: str | None = None) -> list[bytes]:
    """Pieces of a rank file (one base64 piece and its rank a line); by default from TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


class PieceCounter(dict):
    """Greedy longest-match piece counts by word, computed when a word is first asked for."""

    def __init__(self, pieces: Iterable[bytes]):
        super().__init__()
        self.step: dict[int, int] = {}  # node * 256 + byte: the node below
        ends = [False]
        # Every single byte is a piece, so that some piece always fits.
        for piece in {*pieces, *(bytes([b]) for b in range(256))} - {b""}:
            node = 0
            for byte in piece:
                below = self.step.setdefault(node << 8 | byte, len(ends))
                if below == len(ends):
                    ends.append(False)
                node = below
            ends[node] = True
        # rest[v] is the node spelled by what is left of v's text once its leading pieces, taken[v]
        # of them, are off.
        self.rest, self.taken = [0] * len(ends), [0] * len(ends)
        children: dict[int, list[tuple[int, int]]] = {}
        for edge, below in self.step.items():
            children.setdefault(edge >> 8, []).append((edge & 255, below))
        queue = deque([0])
        while queue:
            above = queue.popleft()
            for byte, node in children.get(above, ()):
                queue.append(node)
                if ends[node]:
                    self.taken[node] = 1
                else:
                    self.rest[node], self.taken[node] = self._follow(self.rest[above], byte, self.taken[above])

    def _follow(self, node: int, byte: int, taken: int) -> tuple[int, int]:
        """The node after ``byte``, and the pieces taken off so far."""
        while (below := self.step.get(node << 8 | byte)) is None:
            taken += self.taken[node]
            node = self.rest[node]
        return below, taken

    def __missing__(self, word: bytes) -> int:
        node = taken = 0
        step, rest, off = self.step, self.rest, self.taken
        for byte in b" " + word:  # _follow, without a call for each byte
            while (below := step.get(node << 8 | byte)) is None:
                taken += off[node]
                node = rest[node]
            node = below
        while node:
            taken += self.taken[node]
            node = self.rest[node]
        if len(self) >= KEPT_WORDS:
            self.clear()
        self[word] = taken
        return taken


def token_count(spark: SparkSession, text: Column | str, vocabulary: Iterable[bytes]) -> Column:
    """Tokens of each text as a long; a null text has none.

    The compiled vocabulary goes to the executors as a broadcast; its size is that of the vocabulary.
    """
    counter = shipped(spark, PieceCounter(vocabulary))

    @F.arrow_udf(T.LongType())
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = counter().__getitem__
        for texts in batches:
            yield pa.array([sum(map(known, (t.as_py() or "").encode().split())) for t in texts], pa.int64())

    return count(text)


def count_tokens(documents: DataFrame, vocabulary: Iterable[bytes], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``n_tokens``. Repeated rows stay; other columns are left out."""
    counted = token_count(documents.sparkSession, documents[text_col], vocabulary)
    return documents.select(documents[id_col], counted.alias("n_tokens"))
