"""Token counting for a unigram tokenizer, without materializing the tokens."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vacancylens.llm.encoding import read_tokenizer
from vacancylens.llm.piece_lattice import Lattice, PieceModel
from vacancylens.llm.tasks import map_texts
from vacancylens.llm.words import WordCache


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Compute the token count and log-probability of each text's best segmentation.

    Returns ``(doc_id, n_bytes, n_tokens, score)``. ``model_path`` is a SentencePiece model file (see ``PieceModel``).
    Ties are broken by the longest last piece, then the piece before it, and so on. If the model has byte fallback, an
    unknown character counts as one token per byte; otherwise a run of unknown characters counts as one token. An empty
    text has no tokens and a score of 0.
    """
    model_data = read_tokenizer(model_path)

    def init_task():
        model = PieceModel(model_data)
        cache = WordCache(lambda words: count_word_tokens(model, words))

        def count_batch_tokens(texts):
            words = model.words(texts)
            counts, scores = (
                field.to_numpy() for field in cache.lookup(words.vocabulary).flatten()
            )
            totals = {
                "n_tokens": words.total(counts),
                "score": words.total(scores, float),
            }
            return {"n_bytes": np.diff(texts.offsets), **totals}

        return count_batch_tokens

    return map_texts(docs, init_task, "n_bytes long, n_tokens long, score double")


def count_word_tokens(model: PieceModel, words: pa.Array) -> pa.Array:
    """Return ``(n_tokens, score)`` per normalised word. Counts accumulate in the forward pass to avoid backtracking."""
    lattice = Lattice(model, words)
    best_scores = np.zeros(lattice.size)
    counts = np.zeros(lattice.size, np.int32)
    ends_with_unknown = np.zeros(lattice.size, bool)
    for nodes, _, _, best_edges in lattice.viterbi(best_scores):
        sources = lattice.sources[best_edges]
        ends_with_unknown[nodes] = lattice.pieces[best_edges] == model.unknown_id
        if len(model.byte_ids):
            n_unknown_tokens = lattice.node_bytes[nodes] - lattice.node_bytes[nodes - 1]
        else:
            n_unknown_tokens = ~ends_with_unknown[sources]
        counts[nodes] = counts[sources] + np.where(
            ends_with_unknown[nodes], n_unknown_tokens, 1
        )
    totals = [lattice.by_word(np.add, values) for values in (counts, best_scores)]
    return pa.StructArray.from_arrays(totals, ["n_tokens", "score"])
