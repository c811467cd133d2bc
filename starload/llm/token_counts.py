"""Word-piece counts of whole texts without building the pieces.

Greedy longest-match splitting restarts at every piece, which reads letters
again. Here the vocabulary is a trie whose failure links say where matching
goes on once no longer piece fits, and how many pieces are complete by then,
so that each letter of a word is read once.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

class PieceCounter:
    """Counts the pieces of words given as bytes.

    ``first`` holds pieces that begin a word, ``later`` those that go on with
    it. A word that no sequence of longest pieces covers counts as one unknown
    piece.
    """

    def __init__(self, first: Iterable[bytes], later: Iterable[bytes]):
        self.next: list[dict[int, int]] = [{}, {}]  # nodes 0 and 1 are the roots of first and later pieces
        ends = [False, False]
        for root, pieces in enumerate((first, later)):
            for piece in pieces:
                node = root
                for letter in piece:
                    if letter not in self.next[node]:
                        self.next[node][letter] = len(self.next)
                        self.next.append({})
                        ends.append(False)
                    node = self.next[node][letter]
                ends[node] = node > 1
        #: Where matching goes on from a node that can't take the next letter (-1: nowhere), and the pieces popped on the way.
        self.fail, self.popped = [-1] * len(self.next), [0] * len(self.next)
        level = [(0, -1, 0), (1, -1, 0)]
        while level:
            deeper = []
            for node, parent, letter in level:
                if ends[node]:
                    self.fail[node], self.popped[node] = 1, 1
                elif node > 1:
                    at, count = self.fail[parent], self.popped[parent]
                    while at >= 0 and letter not in self.next[at]:
                        count += self.popped[at]
                        at = self.fail[at]
                    if at >= 0:
                        self.fail[node], self.popped[node] = self.next[at][letter], count
                deeper += [(child, node, step) for step, child in self.next[node].items()]
            level = deeper

    def count(self, word: bytes) -> int:
        """Number of longest-match pieces of one word."""
        node, pieces = 0, 0
        for letter in word:
            while (step := self.next[node].get(letter)) is None:
                pieces += self.popped[node]
                node = self.fail[node]
                if node < 0:
                    return 1
            node = step
        while node > 1:
            pieces += self.popped[node]
            node = self.fail[node]
        return pieces if node == 1 or not word else 1


def read_pieces(path: str | None = None) -> list[bytes]:
    """Pieces of a rank file: one base64 text and a number on each line."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


class _Seen(dict):
    """Counts of words met before; it starts anew before it outgrows its bound."""

    def __init__(self, counter: PieceCounter, most: int = 200_000):
        super().__init__()
        self.counter, self.most = counter, most

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.most:
            self.clear()
        self[word] = count = self.counter.count(b" " + word)
        return count


def count_tokens(docs: DataFrame, pieces: list[bytes]) -> DataFrame:
    """Words and word pieces of every whole text.

    ``pieces`` that start with a blank begin words, the others go on with them.
    Returns one row for each row of ``docs`` (``doc_id``, ``text``):
    ``doc_id``, ``n_words`` and ``n_tokens``. Null, empty and blank texts have
    neither words nor tokens.
    """
    counter = PieceCounter((p for p in pieces if p[:1] == b" "), (p for p in pieces if p[:1] != b" "))
    shared = docs.sparkSession.sparkContext.broadcast(counter)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = _Seen(shared.value)
        for batch in batches:
            words, tokens = [], []
            for text in batch.column("text"):
                found = (text.as_py() or "").encode("utf-8", "surrogatepass").split()
                words.append(len(found))
                tokens.append(sum(map(seen.__getitem__, found)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())], ["doc_id", "n_words", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(rows, f"doc_id {kind}, n_words long, n_tokens long")
