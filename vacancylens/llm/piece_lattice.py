"""Unigram model over a SentencePiece vocabulary, and the lattice of all segmentations of words into its pieces."""

from collections.abc import Iterator
from itertools import chain, pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from vacancylens.llm.arrays import offsets_to_segment_ids, run_offsets
from vacancylens.llm.words import Texts, Words

# SentencePiece's whitespace marker, and the penalty for an unknown character relative to the lowest piece score.
SPACE = "▁"
UNKNOWN_PENALTY = 10.0


class PieceModel:
    """A SentencePiece vocabulary with log-probabilities and an Aho-Corasick automaton for matching its pieces.

    Unigram models store log-probabilities directly. BPE models only store ranks, so log-probabilities are derived from
    Zipf's law and quantised to multiples of 1/64, which sum without rounding error. The resulting ids decode to the
    same text as the BPE tokenizer's, but the ids themselves may differ.
    """

    def __init__(self, model_proto: bytes):
        self._processor = processor = SentencePieceProcessor(model_proto=model_proto)
        ids = list(range(processor.get_piece_size()))
        self.pieces = processor.id_to_piece(ids)
        self.unknown_id = processor.unk_id()
        self.byte_ids = np.flatnonzero(processor.is_byte(ids))
        self.is_ordinary = ~np.any(
            [
                predicate(ids)
                for predicate in (
                    processor.is_byte,
                    processor.is_control,
                    processor.is_unknown,
                    processor.is_unused,
                )
            ],
            axis=0,
        )

        self.scores = np.array(processor.get_score(ids))
        if not _is_unigram(processor):
            zipf_weights = 1 / np.clip(1 - self.scores, 1, len(ids))
            self.scores = (
                np.round(
                    64 * np.log(zipf_weights / zipf_weights[self.is_ordinary].sum())
                )
                / 64
            )
        self.scores[self.unknown_id] = (
            self.scores[self.is_ordinary].min() - UNKNOWN_PENALTY
        )

        self.lengths = np.where(self.is_ordinary, list(map(len, self.pieces)), 1)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece_id in np.flatnonzero(self.is_ordinary).tolist():
            self.automaton.add_word(self.pieces[piece_id], piece_id)
        self.automaton.make_automaton()

        piece_texts = Texts.of(pa.array(self.pieces).filter(self.is_ordinary))
        bigram_starts = np.delete(
            np.arange(len(piece_texts.data)), piece_texts.offsets[1:] - 1
        )
        self._is_joined = np.zeros((256, 256), bool)
        self._is_joined[
            piece_texts.data[bigram_starts], piece_texts.data[bigram_starts + 1]
        ] = True
        self._known_ascii = bytes(
            byte < 0x80 and chr(byte) in self.automaton for byte in range(256)
        )

    def words(self, texts: Texts) -> Words:
        """Apply the model's normalisation and split the texts into words at boundaries that no piece can span.

        A word starts at a space or known ASCII character that never follows the preceding byte within any piece.
        """
        texts = Texts.of(
            pa.array(map(self._processor.normalize, texts.strings()), pa.large_string())
        )
        data, (first, second, third) = texts.data, SPACE.encode()
        is_start = texts.mask(self._known_ascii).copy()
        is_start[:-2] |= (
            (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        )
        is_start[1:] &= ~self._is_joined.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        return texts.cut(np.flatnonzero(is_start))

    def surfaces(self, at_start: bool) -> list[bytes]:
        """Return the decoded bytes of each id. If ``at_start``, strip the dummy prefix space added by encoding."""
        strip_prefix = at_start and self._processor.normalize("a").startswith(SPACE)
        surfaces = [
            (
                (piece.removeprefix(SPACE) if strip_prefix else piece)
                .replace(SPACE, " ")
                .encode()
                if is_ordinary
                else b""
            )
            for piece, is_ordinary in zip(self.pieces, self.is_ordinary)
        ]
        for byte, piece_id in enumerate(self.byte_ids):
            surfaces[piece_id] = bytes([byte])
        surfaces[self.unknown_id] = self._processor.decode([self.unknown_id]).encode()
        return surfaces


class ViterbiStep(NamedTuple):
    """One Viterbi step: the updated ``nodes`` and their incoming ``edges``.

    For each node, ``firsts`` holds the offset of its first edge in ``edges`` and ``winners`` the index of its best edge.
    """

    nodes: np.ndarray
    edges: slice
    firsts: np.ndarray
    winners: np.ndarray


class Lattice:
    """A segmentation lattice with one edge per piece occurrence, from node ``starts`` to node ``ends``.

    Nodes are character positions in the concatenated words. A node that no edge spans is a *cut*: every path visits
    it, so the segments between cuts can be solved in parallel. Values are therefore stored relative to the previous
    cut, and an edge leaving a cut uses node 0, whose values are all zero, as its entry in ``sources``.
    """

    def __init__(self, model: PieceModel, words: pa.Array):
        self.data, byte_offsets = Texts.of(words)
        self.node_bytes = np.append(
            np.flatnonzero(self.data & 0xC0 != 0x80), len(self.data)
        )
        self.word_nodes = np.searchsorted(self.node_bytes, byte_offsets)
        self.size = n_nodes = len(self.node_bytes)

        matches = np.fromiter(
            chain.from_iterable(model.automaton.iter(self.data.tobytes().decode())),
            np.int64,
        )
        ends, piece_ids = matches[::2] + 1, matches[1::2]
        is_unknown = np.arange(n_nodes) > 0
        is_unknown[ends[model.lengths[piece_ids] == 1]] = False
        ends = np.append(ends, np.flatnonzero(is_unknown))
        piece_ids = np.append(
            piece_ids, np.full(len(ends) - len(piece_ids), model.unknown_id)
        )
        starts = ends - model.lengths[piece_ids]
        in_word_edges = np.flatnonzero(
            starts >= self.word_nodes[offsets_to_segment_ids(self.word_nodes)][ends - 1]
        )

        coverage_deltas = np.bincount(
            starts[in_word_edges] + 1, minlength=n_nodes
        ) - np.bincount(ends[in_word_edges], minlength=n_nodes)
        is_cut = np.cumsum(coverage_deltas) == 0
        if not len(model.byte_ids):
            # Without byte fallback, consecutive unknown characters form one token, so they must share a segment.
            is_cut[:-1] &= ~(is_unknown[:-1] & is_unknown[1:])
            is_cut[self.word_nodes] = True
        self.cuts = np.flatnonzero(is_cut)

        depths = np.arange(1, n_nodes) - np.repeat(self.cuts[:-1], np.diff(self.cuts))
        edges = in_word_edges[np.argsort(ends[in_word_edges], kind="stable")]
        downcast_depths = depths.astype(np.min_scalar_type(depths.max(initial=0)))
        edges = edges[np.argsort(downcast_depths[ends[edges] - 1], kind="stable")]
        self.starts = starts[edges]
        self.ends = ends[edges]
        self.pieces = piece_ids[edges]
        self.sources = np.where(is_cut[self.starts], 0, self.starts)
        self.scores = model.scores[self.pieces]
        self._steps = run_offsets(depths[self.ends - 1])

    def viterbi(self, best_scores: np.ndarray) -> Iterator[ViterbiStep]:
        """Fill ``best_scores`` with each node's best path score, yielding one step per distance from the previous cut.

        Ties are broken in favour of the longest edge, as in SentencePiece. The automaton emits that edge first.
        """
        for start, stop in pairwise(self._steps):
            edges = slice(start, stop)
            offsets = run_offsets(self.ends[edges])
            first_edges = offsets[:-1]
            path_scores = best_scores[self.sources[edges]] + self.scores[edges]
            max_indices = np.flatnonzero(
                path_scores
                == np.repeat(
                    np.maximum.reduceat(path_scores, first_edges), np.diff(offsets)
                )
            )
            best_edges = max_indices[run_offsets(self.ends[start + max_indices])[:-1]]
            nodes = self.ends[start + first_edges]
            best_scores[nodes] = path_scores[best_edges]
            yield ViterbiStep(nodes, edges, first_edges, start + best_edges)

    def by_word(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """For each word, reduce the values at the end nodes of its segments with ``ufunc``."""
        return ufunc.reduceat(
            values[self.cuts[1:]], np.searchsorted(self.cuts, self.word_nodes[:-1])
        )


def _is_unigram(processor: SentencePieceProcessor) -> bool:
    """Return whether the processor holds a unigram model.

    SentencePiece does not expose the model type, so try n-best encoding, which only unigram models support.
    """
    try:
        return bool(processor.nbest_encode("a", nbest_size=1))
    except RuntimeError:
        return False
