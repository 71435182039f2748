"""Public tokenizers over whole Arrow text columns.

Natural text repeats its words, so a column is cut into short pieces at places
where the tokenizer can't join across, each distinct piece is encoded once, and
the results are put together again.  This gives the library's own tokens for
the whole text.

A cut lies before a single separator between two characters that are certainly
not white space:

* ``tokenizers`` files with a plain byte-level BPE split their input before such
  a space or line feed themselves.
* ``sentencepiece`` models mark a word's start with a symbol of its own.  If no
  vocabulary entry has that symbol after another character, no merge crosses the
  cut, and the mark put before each piece stands for the removed space.

With other tokenizers, every text is one piece.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderly.llm.words import Bytes

#: Bytes encoded at a time: the batches are balanced by bytes, not by rows.
BATCH_BYTES = 8 << 20

#: Distinct pieces in one call of a tokenizer library.
CALL_PIECES = 10_000

#: Distinct pieces, and bytes of them and their ids, that a process remembers; beyond that it starts anew.
KNOWN_PIECES, KNOWN_BYTES = 1_000_000, 64 << 20

#: Visible ASCII characters, and first bytes of two-byte characters except combining marks.
_VISIBLE = np.zeros(256, bool)
_VISIBLE[0x21:0x7F] = True
_LETTER_LEAD = np.zeros(256, bool)
_LETTER_LEAD[0xC3:0xE0] = True
_LETTER_LEAD[[0xCC, 0xCD]] = False


class Encoded(NamedTuple):
    """Token ids of a column one after another, and the number of ids of each text."""

    ids: np.ndarray
    counts: np.ndarray


class Known(NamedTuple):
    """Pieces encoded lately: their token counts, and where their ids start in ``ids``."""

    pieces: pa.Array
    sizes: np.ndarray
    starts: np.ndarray
    ids: np.ndarray


_NOTHING = Known(pa.array([], pa.large_string()), *(np.zeros(0, t) for t in (np.int64, np.int64, np.uint32)))


class Encoder:
    """A tokenizer file: ``.json`` for the tokenizers library, ``.model`` for sentencepiece.

    No begin, end or other special tokens are added, nothing is cut off or
    padded.  Special strings inside a text are handled as the library does by
    default, or are ordinary text if ``plain``.
    """

    def __init__(self, path: str, plain: bool = False):
        self.separators: bytes = b""
        self.drops_separator = False
        self.known = _NOTHING
        if path.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self._encode = lambda texts: model.encode(texts, num_threads=1)
            self.size = model.get_piece_size()
            inner_mark = any(re.search("[^▁]▁", model.id_to_piece(i)) for i in range(self.size))
            if not inner_mark and model.encode("a a") == 2 * model.encode("a"):
                self.separators, self.drops_separator = b" ", True
        else:
            import tokenizers

            model = tokenizers.Tokenizer.from_file(path)
            model.no_truncation()
            model.no_padding()
            model.encode_special_tokens = plain
            self._encode = lambda texts: [e.ids for e in model.encode_batch_fast(texts, add_special_tokens=False)]
            self.size = model.get_vocab_size()
            if _splits_at_spaces(json.loads(model.to_str())):
                self.separators = b" \n"

    def counts(self, texts: Bytes) -> np.ndarray:
        """The number of tokens of each text."""
        counts = np.zeros(len(texts.offsets) - 1, np.int64)
        for owners, places in self._batches(texts):
            counts += np.bincount(owners, self.known.sizes[places], len(counts)).astype(np.int64)
        return counts

    def encode(self, texts: Bytes) -> Encoded:
        """The token ids of each text."""
        counts, parts = np.zeros(len(texts.offsets) - 1, np.int64), [np.zeros(0, np.uint32)]
        for owners, places in self._batches(texts):
            sizes = self.known.sizes[places]
            counts += np.bincount(owners, sizes, len(counts)).astype(np.int64)
            shift = self.known.starts[places] - (np.cumsum(sizes) - sizes)
            parts.append(self.known.ids[np.arange(sizes.sum()) + np.repeat(shift, sizes)])
        return Encoded(np.concatenate(parts), counts)

    def _batches(self, texts: Bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Per batch of pieces: the text of each piece, and its place among the known pieces."""
        data, edges, owners = self._pieces(texts)
        at = 0
        while at < len(owners):
            to = max(at + 1, int(np.searchsorted(edges, edges[at] + BATCH_BYTES, "right")) - 1)
            pieces = pa.LargeStringArray.from_buffers(
                to - at, pa.py_buffer(edges[at : to + 1] - edges[at]), pa.py_buffer(data[edges[at] : edges[to]])
            ).dictionary_encode()
            yield owners[at:to], self._learn(pieces.dictionary)[pieces.indices.to_numpy(zero_copy_only=False)]
            at = to

    def _learn(self, pieces: pa.Array) -> np.ndarray:
        """Encode the pieces not met lately, and give the place of each piece among the known ones."""
        if len(self.known.pieces) > KNOWN_PIECES or self.known.pieces.nbytes + self.known.ids.nbytes > KNOWN_BYTES:
            self.known = _NOTHING
        places = pc.index_in(pieces, value_set=self.known.pieces)
        new = pieces.filter(places.is_null())
        known, sizes, ids = self.known, [self.known.sizes], [self.known.ids]
        for at in range(0, len(new), CALL_PIECES):  # the libraries' results are large, so only some are held at a time
            found = self._encode(new.slice(at, CALL_PIECES).to_pylist())
            sizes.append(np.fromiter(map(len, found), np.int64, len(found)))
            ids.append(np.fromiter((i for some in found for i in some), np.uint32, int(sizes[-1].sum())))
        places = places.to_numpy(zero_copy_only=False)
        places = np.where(np.isnan(places), len(known.pieces) + np.cumsum(np.isnan(places)) - 1, places).astype(np.int64)
        all_sizes = np.concatenate(sizes)
        self.known = Known(pa.concat_arrays([known.pieces, new]), all_sizes, np.cumsum(all_sizes) - all_sizes, np.concatenate(ids))
        return places

    def _pieces(self, texts: Bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bytes to encode, the edges of the pieces in them, and the text of each piece (empty texts have none)."""
        data, offsets = texts
        cuts = np.zeros(0, np.int64)
        if self.separators and len(data) > 3:
            cuts = np.flatnonzero(np.isin(data[1:-1], np.frombuffer(self.separators, np.uint8))) + 1
            before, after = data[cuts - 1], data[cuts + 1]
            shown = _VISIBLE[before] | ((before >= 0x80) & _LETTER_LEAD[data[np.maximum(cuts - 2, 0)]])
            cuts = cuts[shown & (_VISIBLE[after] | _LETTER_LEAD[after])]
            # The separator's neighbours must be in the same text.
            text = np.searchsorted(offsets, cuts, "right")
            cuts = cuts[(offsets[text - 1] < cuts) & (cuts + 1 < offsets[text])]
        starts = offsets[:-1][np.diff(offsets) > 0]
        order = np.searchsorted(starts, cuts)
        edges = np.insert(starts, order, cuts)
        owners = np.searchsorted(offsets, edges, "right") - 1
        edges = np.append(edges, offsets[-1])
        if self.drops_separator and len(cuts):
            kept = np.ones(len(data), bool)
            kept[cuts] = False
            edges -= np.searchsorted(cuts, edges)
            data = data[kept]
        return data, edges, owners


def _splits_at_spaces(settings: dict) -> bool:
    """Whether a tokenizers file splits a text before a space or line feed that follows a visible character."""
    added = settings.get("added_tokens") or []
    rule = settings.get("pre_tokenizer") or {}
    return (
        settings.get("normalizer") is None
        and rule.get("type") == "ByteLevel"
        and bool(rule.get("use_regex"))
        and not rule.get("add_prefix_space")
        and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s", t["content"]) for t in added)
    )


@lru_cache(maxsize=2)
def encoder(path: str, plain: bool = False) -> Encoder:
    """The tokenizer of a file, loaded once per process."""
    return Encoder(path, plain)
