"""Encoding batches of texts with the ``tokenizers`` library, without encoding the same word again and again."""

import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from vacancylens.llm.arrays import list_array, unpack_list_array, lengths_to_offsets
from vacancylens.llm.words import Texts, WordCache, byte_class

# The first bytes of characters that are certainly not white space, in ASCII or elsewhere in Unicode.
_VISIBLE = byte_class(rb"[\x21-\x7E\xC3-\xE0\xE4-\xF4]")
_LETTER = byte_class(rb"[A-Za-z]")
_PUNCTUATION = byte_class(rb"[!-&(-/:;?]")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in a folder, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> bytes:
    """A tokenizer file's content. It travels with the tasks, so only the submitting machine needs the file."""
    return Path(path).read_bytes()


class TextEncoder:
    """Gives the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    The texts of a byte-level tokenizer are cut where its pattern always starts a new token, and the library encodes
    each distinct piece once. Any other tokenizer gets the texts whole.
    """

    def __init__(self, definition: str):
        # A task has one core, so the library's own threads would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary = tokenizer.get_vocab()
        self.largest_id = max(vocabulary.values())
        # A byte-level vocabulary spells each byte as one character.
        self._token_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)

        splitter = tokenizer.pre_tokenizer
        added = tokenizer.get_added_tokens_decoder().values()
        # An added token ends the text before it, so white space there is grouped as at the end of a text.
        openers = {token.content.encode()[0] for token in added}
        self._visible = bytes(
            is_visible and value not in openers
            for value, is_visible in enumerate(_VISIBLE)
        )
        self._can_be_cut = (
            isinstance(splitter, ByteLevel)
            and splitter.use_regex
            and not splitter.add_prefix_space
            and tokenizer.normalizer is None
            and not any(
                token.lstrip or token.rstrip or token.single_word for token in added
            )
            and not any(
                len(self._token_starts(Texts.of(pa.array([token.content + "x"]))))
                for token in added
            )
        )
        self._cache = WordCache(
            lambda pieces: self._encode_pieces(Texts.of(pieces)), max_bytes=32 << 20
        )

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the offsets that divide them."""
        if not self._can_be_cut:
            return unpack_list_array(self._encode_each(texts))
        pieces = texts.cut(self._token_starts(texts))
        ids, offsets = unpack_list_array(
            self._cache.lookup(pieces.vocabulary).take(pieces.ids)
        )
        return ids, offsets[pieces.offsets]

    def _encode_pieces(self, pieces: Texts) -> pa.Array:
        """A text costs the library more than a word does, so pieces that start with a space are encoded in runs."""
        starts = pieces.offsets[1:-1]
        padded = Texts(np.pad(pieces.data, (0, 1)), pieces.offsets)
        is_spaced = (padded.data[starts] == ord(" ")) & padded.mask(self._visible)[
            starts + 1
        ]
        joins = np.flatnonzero(is_spaced & (pieces.offsets[2:] > starts + 1)) + 1
        ids, _ = unpack_list_array(
            self._encode_each(Texts(pieces.data, np.delete(pieces.offsets, joins)))
        )
        token_offsets = lengths_to_offsets(self._token_bytes[ids])
        if token_offsets[-1] != len(pieces.data):
            return self._encode_each(pieces)
        return list_array(ids, np.searchsorted(token_offsets, pieces.offsets))

    def _encode_each(self, texts: Texts) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(
            texts.strings(), add_special_tokens=False
        )
        ids = [encoding.ids for encoding in encodings]
        return list_array(
            np.fromiter(chain.from_iterable(ids), np.uint32),
            lengths_to_offsets(list(map(len, ids))),
        )

    def _token_starts(self, texts: Texts) -> np.ndarray:
        """Before a space and around a line break that precede a visible character, and before punctuation."""
        is_visible = np.append(texts.mask(self._visible), False)
        is_visible[texts.offsets] = False
        spaces, breaks = (
            np.flatnonzero((texts.data == blank) & is_visible[1:]) for blank in b" \n"
        )
        word_ends = np.flatnonzero(
            texts.mask(_LETTER)[:-1] & texts.mask(_PUNCTUATION)[1:]
        )
        return np.concatenate([spaces, breaks, breaks + 1, word_ends + 1])
