"""Array-backed SentencePiece BPE vocabulary for vectorised batch encoding and decoding."""

from __future__ import annotations

import heapq
import re
from array import array
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm import arrays
from tallyhouse.llm.texts import TextBatch

# The character SentencePiece uses to represent a space within a piece.
SPACE_MARK = "▁"

# Each round merges one pair per word, so a single long word would force many extra rounds. Longer
# words are split between characters that no piece joins, which handles scripts without spaces.
LONG_WORD = 200

_ID_BITS = 24
_ID_MASK = (1 << _ID_BITS) - 1
_NO_MERGE = np.iinfo(np.int64).max

# Sample inputs that detect models which normalise, trim or split text differently.
_PROBES = ["  Two  spaces,\ta tab\r\n", "ﬁne Ａ é 1234 \U00013000", "unreasonableness"]


@dataclass(frozen=True)
class PieceModel:
    """A BPE model with byte fallback and no normalisation other than adding a leading space.

    ``merges[i]`` is the result of merging the id pair ``pairs[i]``, with the new piece's rank in
    the high bits and its id in the low bits. A trailing sentinel covers pairs that do not merge.
    ``joinable`` holds the character pairs that are adjacent in at least one piece.
    """

    end_id: int
    characters: pd.Index
    character_ids: np.ndarray
    byte_ids: np.ndarray
    joinable: pd.Index
    pairs: pd.Index
    merges: np.ndarray
    surfaces: pa.LargeBinaryArray
    is_control: np.ndarray

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a model file, raising ``ValueError`` if the model type is unsupported."""
        processor = SentencePieceProcessor(model_file=path)
        model = cls._from_vocabulary(processor)
        ids = model.encode(TextBatch.of(pa.array(_PROBES)), add_end=False)
        if ids.to_pylist() != [processor.encode(probe) for probe in _PROBES]:
            raise ValueError(
                f"{path} is not a BPE model with byte fallback and no normalisation"
            )
        return model

    @classmethod
    def _from_vocabulary(cls, processor: SentencePieceProcessor) -> PieceModel:
        all_ids = list(range(processor.get_piece_size()))
        pieces = [
            piece.replace(SPACE_MARK, " ") for piece in processor.id_to_piece(all_ids)
        ]
        is_control = np.array(processor.is_control(all_ids))
        byte_ids = processor.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        special_ids = {
            *byte_ids,
            processor.unk_id(),
            *np.flatnonzero(is_control).tolist(),
        }
        vocab = {
            piece: id_ for id_, piece in enumerate(pieces) if id_ not in special_ids
        }
        if (
            any(" " in piece.lstrip(" ") for piece in vocab)
            or not set("".join(vocab)) <= vocab.keys()
        ):
            raise ValueError(
                "pieces must lie within a word, and their characters must be pieces"
            )

        ranks = np.unique(-np.array(processor.get_score(all_ids)), return_inverse=True)[
            1
        ].tolist()
        merges = {
            vocab[piece[:split]] << _ID_BITS
            | vocab[piece[split:]]: ranks[id_] << _ID_BITS
            | id_
            for piece, id_ in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        }
        characters = {
            ord(piece): id_ for piece, id_ in vocab.items() if len(piece) == 1
        }
        joinable = {
            vocab[a] << _ID_BITS | vocab[b]
            for piece in vocab
            for a, b in pairwise(piece)
        }

        surfaces = [
            b"" if id_ in special_ids else piece.encode()
            for id_, piece in enumerate(pieces)
        ]
        initial_surfaces = [surface.removeprefix(b" ") for surface in surfaces]
        literal_surfaces = {id_: bytes([byte]) for byte, id_ in enumerate(byte_ids)}
        literal_surfaces[processor.unk_id()] = processor.decode(
            [processor.unk_id()]
        ).encode()
        for id_, surface in literal_surfaces.items():
            surfaces[id_] = initial_surfaces[id_] = surface
        return cls(
            end_id=processor.eos_id(),
            characters=pd.Index(list(characters)),
            character_ids=np.array([*characters.values(), -1]),
            byte_ids=np.array(byte_ids),
            joinable=pd.Index(list(joinable)),
            pairs=pd.Index(list(merges)),
            merges=np.array([*merges.values(), _NO_MERGE]),
            surfaces=pa.array(surfaces + initial_surfaces, pa.large_binary()),
            is_control=is_control,
        )

    def encode(self, texts: TextBatch, add_end: bool = True) -> pa.ListArray:
        """Encode valid UTF-8 texts as token ids, running BPE once per distinct word in the batch."""
        words, text_offsets = _split_words(texts)
        words = words.dictionary_encode()
        encoded_words = self._merge(*self._symbols(TextBatch.of(words.dictionary)))
        offsets, ids = arrays.unpack_lists(encoded_words.take(words.indices))
        offsets = offsets[text_offsets]
        ids = ids.to_numpy()
        if add_end:
            ids = np.insert(ids, offsets[1:], self.end_id)
            offsets += np.arange(len(offsets))
        return arrays.list_array(offsets, ids)

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        """Decode lists of token ids to text, replacing each invalid UTF-8 byte with U+FFFD."""
        offsets, ids = arrays.unpack_lists(id_lists)
        ids = ids.fill_null(self.end_id).to_numpy()
        vocab_size = len(self.is_control)
        if len(ids) and not 0 <= ids.min() <= ids.max() < vocab_size:
            raise ValueError(f"ids must lie between 0 and {vocab_size - 1}")

        # The second half of the surface table omits the leading space added during encoding.
        content_positions = np.append(np.flatnonzero(~self.is_control[ids]), len(ids))
        first_positions = content_positions[
            np.searchsorted(content_positions, offsets[:-1])
        ]
        surface_ids = ids.copy()
        surface_ids[first_positions[first_positions < offsets[1:]]] += vocab_size
        pieces = TextBatch.of(self.surfaces.take(surface_ids))

        # A control token within a list terminates any incomplete byte-fallback sequence.
        boundaries = np.union1d(offsets, np.flatnonzero(self.is_control[ids]))
        segments = TextBatch(pieces.offsets[boundaries], pieces.data).to_arrow()
        try:
            segments = segments.cast(pa.string())
        except pa.ArrowInvalid:
            segments = pa.array(
                map(_replace_invalid_utf8, segments.to_pylist()), pa.string()
            )
        valid_segments = TextBatch.of(segments)
        texts = TextBatch(
            valid_segments.offsets[np.searchsorted(boundaries, offsets)],
            valid_segments.data,
        )
        return texts.to_arrow().cast(pa.string())

    def _symbols(self, words: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return symbol ids (one per character, or per byte if unknown) and word offsets."""
        is_char_start = ~words.continues_character()
        code_points = np.frombuffer(
            words.data.tobytes().decode().encode("utf-32-le"), np.int32
        )
        ids = self.character_ids[
            self.characters.get_indexer(code_points.astype(np.int64))
        ]
        id_at_byte = ids[np.cumsum(is_char_start) - 1]
        is_symbol = is_char_start | (id_at_byte < 0)
        symbols = np.where(id_at_byte < 0, self.byte_ids[words.data], id_at_byte)[
            is_symbol
        ]
        return symbols, arrays.lengths_to_offsets(is_symbol)[words.offsets]

    def _merge(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Apply BPE merges and return the piece ids of each word.

        While merging, each piece is stored at the position of its first symbol.
        """
        boundaries = self._cut_long_words(symbols, offsets)
        pieces = np.full(len(symbols), -1, np.int32)
        lengths = np.diff(boundaries)
        if len(long_indices := np.flatnonzero(lengths > LONG_WORD)):
            merges_by_pair = dict(zip(self.pairs.tolist(), self.merges.tolist()))
            for start, end in zip(
                boundaries[long_indices], boundaries[long_indices + 1]
            ):
                pieces[start:end] = _merge_with_heap(
                    symbols[start:end].tolist(), merges_by_pair
                )
        starts = boundaries[:-1][lengths <= LONG_WORD]
        lengths = lengths[lengths <= LONG_WORD]
        for batch in arrays.portions(arrays.lengths_to_offsets(lengths), 1 << 16):
            positions = arrays.ranges(starts[batch], lengths[batch])
            pieces[positions] = self._merge_in_rounds(
                symbols[positions], lengths[batch]
            )
        return arrays.list_array(
            arrays.lengths_to_offsets(pieces >= 0)[offsets], pieces[pieces >= 0]
        )

    def _cut_long_words(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_long = np.diff(offsets) > LONG_WORD
        candidates = arrays.ranges(
            offsets[:-1][is_long] + 1, np.diff(offsets)[is_long] - 1
        )
        is_boundary = (
            self.joinable.get_indexer(
                symbols[candidates - 1] << _ID_BITS | symbols[candidates]
            )
            < 0
        )
        return np.sort(np.concatenate([offsets, candidates[is_boundary]]))

    def _merge_in_rounds(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Merge each word's leftmost lowest-rank pair, one per round, until no merges remain.

        After each round, the arrays are compacted by dropping finished words and the right symbol
        of each merged pair.
        """
        pieces = np.full(len(symbols), -1)
        positions = np.arange(len(symbols))
        merges = self._merge_of(symbols, np.roll(symbols, -1))
        merges[np.cumsum(lengths) - 1] = _NO_MERGE
        while len(symbols):
            offsets = arrays.lengths_to_offsets(lengths)
            rank_and_position = (merges & ~_ID_MASK) | np.arange(len(merges))
            best_positions = (
                np.minimum.reduceat(rank_and_position, offsets[:-1]) & _ID_MASK
            )
            has_merge = merges[best_positions] != _NO_MERGE
            finished = arrays.ranges(offsets[:-1][~has_merge], lengths[~has_merge])
            pieces[positions[finished]] = symbols[finished]

            merge_positions = best_positions[has_merge]
            symbols[merge_positions] = merges[merge_positions] & _ID_MASK
            merges[merge_positions] = _NO_MERGE
            interior = merge_positions[merge_positions > offsets[:-1][has_merge]]
            merges[interior - 1] = self._merge_of(
                symbols[interior - 1], symbols[interior]
            )
            interior = merge_positions[merge_positions + 2 < offsets[1:][has_merge]]
            merges[interior] = self._merge_of(symbols[interior], symbols[interior + 2])

            keep_mask = np.ones(len(symbols), bool)
            keep_mask[finished] = keep_mask[merge_positions + 1] = False
            remaining = np.flatnonzero(keep_mask)
            symbols = symbols[remaining]
            merges = merges[remaining]
            positions = positions[remaining]
            lengths = lengths[has_merge] - 1
        return pieces

    def _merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.merges[self.pairs.get_indexer(left << _ID_BITS | right)]


def _merge_with_heap(symbols: list[int], merges_by_pair: dict[int, int]) -> list[int]:
    """Merge a long, unsplittable word using a heap, in the same order as ``_merge_in_rounds``."""
    size = len(symbols)
    prev_index = array("i", range(-1, size))
    next_index = array("i", range(1, size + 1))

    def get_merge(left: int) -> int | None:
        is_pair = left >= 0 and symbols[left] >= 0 and next_index[left] < size
        return (
            merges_by_pair.get(symbols[left] << _ID_BITS | symbols[next_index[left]])
            if is_pair
            else None
        )

    def push_candidate(left: int) -> None:
        if (merge := get_merge(left)) is not None:
            heapq.heappush(heap, (merge >> _ID_BITS) * size + left)

    heap: list[int] = []
    for position in range(size):
        push_candidate(position)
    while heap:
        rank, left = divmod(heapq.heappop(heap), size)
        merge, right = get_merge(left), next_index[left]
        if merge is not None and merge >> _ID_BITS == rank:
            symbols[left], symbols[right] = merge & _ID_MASK, -1
            next_index[left], prev_index[next_index[right]] = next_index[right], left
            push_candidate(prev_index[left])
            push_candidate(left)
    return symbols


def _split_words(texts: TextBatch) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Split texts into words, keeping leading spaces, and return the words and per-text offsets."""
    if SPACE_MARK.encode() in texts.data.tobytes():
        texts = TextBatch.of(pc.replace_substring(texts.to_arrow(), SPACE_MARK, " "))
    is_nonempty = np.diff(texts.offsets) > 0
    data = np.insert(texts.data, texts.offsets[:-1][is_nonempty], ord(" "))
    offsets = texts.offsets + arrays.lengths_to_offsets(is_nonempty)

    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] > is_space[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return arrays.binary_array(boundaries, data), np.searchsorted(boundaries, offsets)


def _replace_invalid_utf8(data: bytes) -> str:
    return re.sub("[\udc80-\udcff]", "�", data.decode(errors="surrogateescape"))
