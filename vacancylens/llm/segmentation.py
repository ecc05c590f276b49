"""SentencePiece n-best encoding, and decoding of token ids.

A forward Viterbi pass computes the best score up to each lattice node. A backward A* search uses these scores as its
heuristic. Because the heuristic is exact, complete paths are popped from the queue in score order (Nagata, 1994).

Pieces never cross word boundaries, and deviating from a word's best path costs at least the score gap to its second
best. The n best paths of a text therefore differ only in the n - 1 words with the smallest gaps, so the search only
covers the lattice of those words, regardless of text length.
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import count, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancylens.llm.arrays import (
    binary_array,
    slices_by_weight,
    list_array,
    unpack_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
)
from vacancylens.llm.encoding import read_tokenizer
from vacancylens.llm.piece_lattice import Lattice, PieceModel
from vacancylens.llm.tasks import Columns, map_batches, map_texts
from vacancylens.llm.words import Texts, WordCache

_SEGMENTATION_SCHEMA = (
    "n_tokens long, score double, ids array<int>, "
    "alternatives array<struct<score double, edits array<struct<position int, n_replaced int, ids array<int>>>>>"
)
_IDS_PER_BATCH = 1 << 20


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    n_best: int = 4,
    check_round_trip: bool = False,
    carry: Sequence[str | Column] = ("doc_id",),
) -> DataFrame:
    """Tokenize each text and return its n best segmentations alongside the ``carry`` columns.

    ``n_tokens``, ``score`` (log-probability) and ``ids`` describe the best segmentation. ``alternatives`` holds up to
    ``n_best - 1`` more, best first, each stored as a score and a list of ``edits`` to ``ids``; use ``apply_edits`` to
    reconstruct one. ``model_path`` is a SentencePiece model file (see ``PieceModel``). Ties for the best segmentation
    are broken by the longest last piece, and alternatives prefer earlier words. An empty text has no ids, no
    alternatives and a score of 0.

    With ``check_round_trip``, a ``round_trips`` column indicates whether decoding the ids reproduces the text.
    """
    model_data = read_tokenizer(model_path)

    def init_task():
        model = PieceModel(model_data)
        segmenter = Segmenter(model, n_best)
        decoder = Decoder(model)

        def encode_and_check(texts):
            columns = segmenter.encode(texts)
            return {
                **columns,
                "round_trips": pc.equal(
                    decoder.decode(columns["ids"]), binary_array(*texts)
                ),
            }

        return encode_and_check if check_round_trip else segmenter.encode

    return map_texts(
        docs,
        init_task,
        (
            f"{_SEGMENTATION_SCHEMA}, round_trips boolean"
            if check_round_trip
            else _SEGMENTATION_SCHEMA
        ),
        carry,
    )


def apply_edits(ids: Column, edits: Column) -> Column:
    """Reconstruct an alternative's token ids. Edits are applied in reverse order so their positions stay valid."""
    return F.aggregate(
        F.reverse(edits),
        ids,
        lambda acc, edit: F.concat(
            F.slice(acc, 1, edit.position),
            edit.ids,
            F.slice(acc, edit.position + edit.n_replaced + 1, F.size(acc)),
        ),
    )


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Decode the ``ids`` column into a ``text`` column, replacing any existing column of that name.

    Control ids and null lists decode to an empty string. Null and out-of-vocabulary ids are treated as the unknown
    piece. Invalid UTF-8 bytes become U+FFFD. A literal U+2581 in the original text decodes to a space.
    """
    model_data = read_tokenizer(model_path)
    df = df.drop("text")

    def decode(batches):
        decoder = Decoder(PieceModel(model_data))
        for batch in batches:
            for row_slice in slices_by_weight(
                batch["ids"].value_lengths().fill_null(0).to_numpy(), _IDS_PER_BATCH
            ):
                columns = dict(zip(batch.schema.names, batch[row_slice].columns))
                yield {**columns, "text": decoder.decode(columns["ids"])}

    decoded = map_batches(df, decode, df.schema[:].add("text", "binary"))
    return decoded.withColumn("text", F.make_valid_utf8(F.col("text").cast("string")))


class Decoder:
    """Decodes lists of token ids to bytes with a single gather from a lookup table of surface forms."""

    def __init__(self, model: PieceModel):
        surfaces = model.surfaces(at_start=False)
        self._size = len(surfaces)
        self._unknown_id = model.unknown_id
        self._spells_anything = np.array(list(map(bool, surfaces)))
        self._surfaces = pa.array(
            surfaces + model.surfaces(at_start=True), pa.large_binary()
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list. Its first non-empty token uses the start-of-text form in the table's second half."""
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ids = id_lists.flatten().fill_null(self._unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < self._size), ids, self._unknown_id)
        non_empty_indices = np.append(
            np.flatnonzero(self._spells_anything[ids]), len(ids)
        )
        first_indices = non_empty_indices[
            np.searchsorted(non_empty_indices, offsets[:-1])
        ]
        ids[first_indices[first_indices < offsets[1:]]] += self._size
        decoded = Texts.of(self._surfaces.take(ids))
        return binary_array(decoded.data, decoded.offsets[offsets])


class Segmenter:
    """Encodes the batches of one task, caching the best path of each word."""

    def __init__(self, model: PieceModel, n_best: int):
        self._model, self._n_best = model, n_best
        self._cache = WordCache(self._best_paths)

    def encode(self, texts: Texts) -> Columns:
        """Compute the ``encode_pieces`` output columns for a batch of texts."""
        words = self._model.words(texts)
        word_tokens, word_scores, gaps = self._cache.lookup(words.vocabulary).flatten()
        ids, id_offsets = unpack_list_array(word_tokens.take(words.ids))
        text_offsets = id_offsets[words.offsets]
        scores = words.total(word_scores.to_numpy(), float)

        candidates = _top_k_indices_per_segment(
            gaps.to_numpy()[words.ids], words.offsets, self._n_best - 1
        )
        candidate_offsets = np.searchsorted(candidates, words.offsets)
        search = _AStarSearch(self._model, words.vocabulary.take(words.ids[candidates]))
        best_ids = word_tokens.take(words.ids[candidates]).to_pylist()
        positions = (
            id_offsets[candidates]
            - text_offsets[offsets_to_segment_ids(candidate_offsets)]
        ).tolist()

        def iter_alternatives(score, start, stop):
            for loss, path_ids in search.paths(start, stop, self._n_best):
                changes = zip(positions[start:stop], best_ids[start:stop], path_ids)
                if edits := [
                    (position, len(old), new)
                    for position, old, new in changes
                    if new != old
                ]:
                    yield score - loss, edits

        return {
            "n_tokens": np.diff(text_offsets),
            "score": scores,
            "ids": list_array(ids, text_offsets),
            "alternatives": [
                list(islice(iter_alternatives(score, *span), self._n_best - 1))
                for score, span in zip(
                    scores.tolist(), pairwise(candidate_offsets.tolist())
                )
            ],
        }

    def _best_paths(self, words: pa.Array) -> pa.Array:
        """Return the ``ids`` and ``score`` of each word's best path, and the score ``gap`` to its second best."""
        lattice = Lattice(self._model, words)
        best_scores = np.zeros(lattice.size)
        second_scores = np.full(lattice.size, -np.inf)
        backpointers = np.zeros(lattice.size, np.int64)
        for nodes, edges, edge_offsets, best_edges in lattice.viterbi(best_scores):
            source_scores = best_scores[lattice.sources[edges]]
            source_scores[best_edges - edges.start] = second_scores[
                lattice.sources[best_edges]
            ]
            second_scores[nodes], backpointers[nodes] = (
                np.maximum.reduceat(
                    source_scores + lattice.scores[edges], edge_offsets
                ),
                best_edges,
            )

        on_path = np.zeros(lattice.size, bool)
        nodes = lattice.cuts[1:]
        while len(nodes):
            on_path[nodes] = True
            nodes = lattice.sources[backpointers[nodes]]
            nodes = nodes[nodes > 0]
        nodes = np.flatnonzero(on_path)
        ids = self._spell_unknown(
            lattice,
            backpointers[nodes],
            np.searchsorted(nodes, lattice.word_nodes, "right"),
        )
        fields = [
            ids,
            lattice.by_word(np.add, best_scores),
            lattice.by_word(np.minimum, best_scores - second_scores),
        ]
        return pa.StructArray.from_arrays(fields, ["ids", "score", "gap"])

    def _spell_unknown(
        self, lattice: Lattice, path: np.ndarray, word_offsets: np.ndarray
    ) -> pa.Array:
        """Return each word's ids. Unknown characters use byte fallback if available, or else one token per run."""
        pieces = lattice.pieces[path].astype(np.int32)
        byte_ids = self._model.byte_ids
        unknown_indices = np.flatnonzero(pieces == self._model.unknown_id)
        n_ids = np.ones(len(path), np.int64)
        byte_starts = lattice.node_bytes[lattice.starts[path[unknown_indices]]]
        if len(byte_ids):
            n_ids[unknown_indices] = (
                lattice.node_bytes[lattice.ends[path[unknown_indices]]] - byte_starts
            )
        else:
            n_ids[unknown_indices] = (
                np.diff(unknown_indices, prepend=-2) > 1
            ) | np.isin(unknown_indices, word_offsets)
        ids = np.repeat(pieces, n_ids)
        offsets = lengths_to_offsets(n_ids)
        if len(byte_ids):
            ids[concat_ranges(offsets[unknown_indices], n_ids[unknown_indices])] = (
                byte_ids[
                    lattice.data[concat_ranges(byte_starts, n_ids[unknown_indices])]
                ]
            )
        return list_array(ids, offsets[word_offsets])


class _AStarSearch:
    """Backward A* search over the lattice of the given words."""

    def __init__(self, model: PieceModel, words: pa.Array):
        self._model = model
        self._lattice = Lattice(model, words)
        lattice = self._lattice
        best_scores = np.zeros(self._lattice.size)
        for _ in lattice.viterbi(best_scores):
            pass
        # An edge's loss is relative to the best path to its end node. A path's total loss is its A* priority.
        losses = (
            best_scores[lattice.ends] - best_scores[lattice.sources] - lattice.scores
        )
        order = np.argsort(lattice.ends, kind="stable")
        self._edges = list(
            zip(
                *(
                    values[order].tolist()
                    for values in (losses, lattice.starts, lattice.pieces)
                )
            )
        )
        self._first_edge = np.searchsorted(
            lattice.ends[order], np.arange(lattice.size + 1)
        ).tolist()
        self._word_nodes = lattice.word_nodes.tolist()

    def paths(
        self, start_word: int, stop_word: int, max_paths: int
    ) -> Iterator[tuple[float, list[list[int]]]]:
        """Yield the best paths through a range of words as (loss relative to the best path, token ids per word)."""
        word_nodes = self._word_nodes[start_word : stop_word + 1]
        tie_breaker = count()
        visits = Counter()
        queue = [(0.0, word_nodes[-1], next(tie_breaker), None)]
        while queue:
            loss, node, _, path = heapq.heappop(queue)
            visits[node] += 1
            if visits[node] > max_paths:
                continue
            if node == word_nodes[0]:
                yield loss, self._ids_by_word(path, word_nodes)
                continue
            for edge_loss, start, piece in self._edges[
                self._first_edge[node] : self._first_edge[node + 1]
            ]:
                heapq.heappush(
                    queue,
                    (loss + edge_loss, start, next(tie_breaker), (start, piece, path)),
                )

    def _ids_by_word(
        self, path: tuple | None, word_nodes: list[int]
    ) -> list[list[int]]:
        model, word_tokens = self._model, []
        while path:
            start, piece, path = path
            if start == word_nodes[len(word_tokens)]:
                word_tokens.append([])
            if piece == model.unknown_id and len(model.byte_ids):
                byte_start, byte_stop = self._lattice.node_bytes[start : start + 2]
                word_tokens[-1] += model.byte_ids[
                    self._lattice.data[byte_start:byte_stop]
                ].tolist()
            elif piece != model.unknown_id or word_tokens[-1][-1:] != [piece]:
                word_tokens[-1].append(piece)
        return word_tokens


def _top_k_indices_per_segment(
    values: np.ndarray, offsets: np.ndarray, k: int
) -> np.ndarray:
    """Return the sorted indices of up to ``k`` smallest finite values per segment. Ties go to the lowest index."""
    offsets, values, is_selected = (
        np.unique(offsets),
        values.copy(),
        np.zeros(len(values), bool),
    )
    for _ in range(k):
        min_indices = np.flatnonzero(
            values
            == np.repeat(np.minimum.reduceat(values, offsets[:-1]), np.diff(offsets))
        )
        indices = min_indices[
            run_offsets(np.searchsorted(offsets, min_indices, "right"))[:-1]
        ]
        is_selected[indices] |= np.isfinite(values[indices])
        values[indices] = np.inf
    return np.flatnonzero(is_selected)
