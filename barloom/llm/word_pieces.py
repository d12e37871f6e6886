"""Count greedy longest-match word pieces in linear time, without materializing them (based on Song et al., 2021)."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from barloom.llm.frames import expand_struct
from barloom.llm.words import WordCache, map_texts, split_on_whitespace, to_struct_array

# Trie roots for word-initial pieces and continuation pieces, respectively.
_FIRST, _LATER = 0, 1


@dataclass(frozen=True)
class Vocabulary:
    """Word-initial pieces (``first``) and continuation pieces (``later``)."""

    first: Sequence[str]
    later: Sequence[str]

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a SentencePiece ``.model``, or a text file with one piece per line where ``##`` marks continuations."""
        if not path.endswith(".model"):
            pieces = Path(path).read_text(encoding="utf-8").split()
            return cls(
                [p for p in pieces if not p.startswith("##")],
                [p[2:] for p in pieces if p.startswith("##")],
            )
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_unknown,
            model.is_control,
            model.is_byte,
            model.is_unused,
        )
        pieces = [
            model.id_to_piece(i)
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        return cls(
            [p[1:] for p in pieces if p.startswith("▁")],
            [p for p in pieces if not p.startswith("▁")],
        )


class PieceCounter:
    """A trie of the vocabulary with failure links.

    When the next character has no edge, greedy matching would emit some pieces and continue with the remaining
    suffix. For each node, ``failure`` points to that suffix's node and ``popped`` holds the number of emitted
    pieces, so no character is read twice.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(_FIRST, piece) for piece in vocabulary.first}
        terminal_nodes |= {
            self._insert(_LATER, piece) for piece in vocabulary.later if piece
        }
        self.failure = [
            _LATER if node in terminal_nodes else None
            for node in range(len(self.edges))
        ]
        self.popped = [int(node in terminal_nodes) for node in range(len(self.edges))]
        queue = deque([_LATER, _FIRST])
        while queue:
            parent = queue.popleft()
            for character, node in self.edges[parent].items():
                queue.append(node)
                if node not in terminal_nodes:
                    self._link(node, parent, character)

    def _insert(self, node: int, piece: str) -> int:
        for character in piece:
            node = self.edges[node].setdefault(character, len(self.edges))
            if node == len(self.edges):
                self.edges.append({})
        return node

    def _link(self, node: int, parent: int, character: str) -> None:
        suffix_node = self.failure[parent]
        popped = self.popped[parent]
        while suffix_node is not None and character not in self.edges[suffix_node]:
            suffix_node, popped = (
                self.failure[suffix_node],
                popped + self.popped[suffix_node],
            )
        if suffix_node is not None:
            self.failure[node], self.popped[node] = (
                self.edges[suffix_node][character],
                popped,
            )

    def count(self, word: str) -> int:
        """Return the number of pieces in a word, or 0 if greedy matching cannot tokenize it."""
        edges = self.edges
        failure = self.failure
        popped = self.popped
        node, n_pieces = _FIRST, 0
        for character in word:
            while (next_node := edges[node].get(character)) is None:
                node, n_pieces = failure[node], n_pieces + popped[node]
                if node is None:
                    return 0
            node = next_node
        while node != _LATER:
            node, n_pieces = failure[node], n_pieces + popped[node]
            if node is None:
                return 0
        return n_pieces


def count_word_pieces(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` (words that cannot be tokenized, counted as one token each).

    Words are split on ASCII whitespace and have no length limit. Null or empty text has counts of 0. Duplicate
    rows are each counted, empty input returns no rows, and existing columns with the same name as an output
    column are overwritten.
    """

    def make_batch_counter() -> Callable[[pa.StringArray], pa.Array]:
        counter = PieceCounter(vocabulary)
        count_cache = WordCache(
            lambda new_words: list(map(counter.count, new_words)), pa.int32()
        )

        def count_batch(texts: pa.StringArray) -> pa.Array:
            words = split_on_whitespace(texts)
            piece_counts = count_cache(words.values).to_numpy()
            n_unknown = words.sum_by_text(piece_counts == 0)
            n_tokens = words.sum_by_text(piece_counts) + n_unknown
            return to_struct_array(
                n_words=np.diff(words.offsets), n_tokens=n_tokens, n_unknown=n_unknown
            )

        return count_batch

    return expand_struct(
        docs,
        map_texts(
            make_batch_counter, "n_words bigint, n_tokens bigint, n_unknown bigint"
        ),
    )
