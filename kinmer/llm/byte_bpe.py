"""Tokenize each distinct word once instead of once per occurrence, producing identical token ids."""

import json
import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Each worker caches token ids for the first pieces it sees, up to this many bytes (about two million pieces).
CACHE_BYTES = 32 << 20
# Matches pieces that a byte-level pre-tokenizer would not split: Latin or Cyrillic letters after an optional space.
PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ſА-я]+$"

# Bit flags for properties decidable from one UTF-8 byte. Non-ASCII whitespace starts with one of the lead bytes below.
LETTER = 1
ASCII_OTHER = 2
ASCII_VISIBLE = 4
STARTS_VISIBLE = 8
WHITE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
BYTE_FLAGS = bytes(
    (LETTER if bytes([byte]).isalpha() else ASCII_OTHER * (byte < 0x80))
    | (ASCII_VISIBLE | STARTS_VISIBLE) * (0x20 < byte < 0x7F)
    | STARTS_VISIBLE * (byte > 0xC0 and byte not in WHITE_SPACE_LEAD_BYTES)
    for byte in range(256)
)
# Byte-level vocabularies map visible Latin-1 bytes to themselves, and all others to code points starting at U+0100.
NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
BYTE_TO_CODE_POINT = {
    byte: 0x100 + index for index, byte in enumerate(NON_PRINTABLE_BYTES)
}


def _pretokenize(
    texts: pa.Array, skip_split: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts at guaranteed byte-level word boundaries. Return the pieces and each text's offset into them.

    Splits occur before a word's leading space, after a run of letters, and after a single line break.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = texts.buffers()[2][offsets[0] : offsets[-1]].to_pybytes()
    offsets = offsets - offsets[0]
    values = np.frombuffer(data, np.uint8)
    flags = np.frombuffer(data.translate(BYTE_FLAGS), np.uint8)
    starts_visible = flags & STARTS_VISIBLE != 0

    is_boundary = np.zeros(len(data) + 2, bool)
    is_boundary[: len(values[1:])] = (values[:-1] == ord(" ")) & starts_visible[1:]
    # Do not treat a text's trailing space as the leading space of the next text's first word.
    is_boundary[offsets - 1] = False
    is_boundary[1 : len(data)] |= (flags[:-1] & LETTER != 0) & (
        flags[1:] & ASCII_OTHER != 0
    )
    is_boundary[2 : len(data)] |= (
        (flags[:-2] & ASCII_VISIBLE != 0)
        & (values[1:-1] == ord("\n"))
        & starts_visible[2:]
    )
    for row in np.flatnonzero(skip_split):
        is_boundary[offsets[row] : offsets[row + 1]] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    pieces = pa.Array.from_buffers(
        pa.string(),
        len(boundaries) - 1,
        [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
    )
    return pieces, np.searchsorted(boundaries, offsets)


def _to_list_array(ids: array, end_offsets: list[int]) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array([0, *end_offsets], pa.int32()), np.asarray(ids, np.int32)
    )


class TextEncoder:
    """A `tokenizers.Tokenizer` wrapper that caches token ids per piece for byte-level tokenizers."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.symbols = max(self.tokenizer.get_vocab().values()) + 1
        config = json.loads(self.tokenizer.to_str())
        pre_tokenizer = config["pre_tokenizer"] or {}
        splits_at_words = (
            pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer["use_regex"]
        )
        self.by_piece = splits_at_words and not (
            pre_tokenizer["add_prefix_space"] or config["normalizer"]
        )
        self.added_tokens = "|".join(
            re.escape(token["content"]) for token in config["added_tokens"]
        )
        self.known_pieces = pa.array([], pa.string())
        self.known_ids = _to_list_array(array("i"), [])

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        ids, end_offsets = array("i"), []
        for text in texts.to_pylist():
            ids.extend(self.tokenizer.encode(text, add_special_tokens=False).ids)
            end_offsets.append(len(ids))
        return _to_list_array(ids, end_offsets)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode plain words directly with the tokenizer's model, since pre-tokenization would dominate the runtime."""
        byte_level_text = (
            "\0".join(words.to_pylist())
            .encode()
            .decode("latin-1")
            .translate(BYTE_TO_CODE_POINT)
        )
        ids = []
        end_offsets = []
        tokenize = self.tokenizer.model.tokenize
        for word in (
            byte_level_text.split(chr(BYTE_TO_CODE_POINT[0])) if len(words) else ()
        ):
            ids += [token.id for token in tokenize(word)]
            end_offsets.append(len(ids))
        return _to_list_array(array("i", ids), end_offsets)

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids for distinct pieces, encoding only the cache misses."""
        cache_matches = pc.index_in(self.known_pieces, pieces)
        lookup_indices = np.full(len(pieces), -1)
        lookup_indices[cache_matches.drop_null().to_numpy()] = np.flatnonzero(
            cache_matches.is_valid()
        )
        misses = np.flatnonzero(lookup_indices < 0)
        is_plain = pc.match_substring_regex(pieces.take(misses), PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        if self.added_tokens:
            is_plain &= ~pc.match_substring_regex(
                pieces.take(misses), self.added_tokens
            ).to_numpy(zero_copy_only=False)
        lookup_indices[np.append(misses[is_plain], misses[~is_plain])] = len(
            self.known_pieces
        ) + np.arange(len(misses))

        words = pieces.take(misses[is_plain])
        other_pieces = pieces.take(misses[~is_plain])
        ids = pa.concat_arrays(
            [self.known_ids, self._encode_words(words), self._encode_each(other_pieces)]
        )
        if self.known_pieces.nbytes + words.nbytes + other_pieces.nbytes <= CACHE_BYTES:
            self.known_pieces, self.known_ids = (
                pa.concat_arrays([self.known_pieces, words, other_pieces]),
                ids,
            )
        return ids.take(lookup_indices)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and each text's end offset. Adds no special tokens and treats nulls as empty."""
        texts = texts.cast(pa.string()).fill_null("")
        if not self.by_piece:
            id_lists = self._encode_each(texts)
            return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()[1:]
        skip_split = np.zeros(len(texts), bool)
        if self.added_tokens:
            skip_split = pc.match_substring_regex(texts, self.added_tokens).to_numpy(
                zero_copy_only=False
            )
        pieces, piece_offsets = _pretokenize(texts, skip_split)
        dict_encoded = pieces.dictionary_encode()
        id_lists = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return (
            id_lists.values.to_numpy(),
            id_lists.offsets.to_numpy()[piece_offsets[1:]],
        )
