"""Vectorized byte-level BPE that encodes a batch of texts in merge rounds over one flat array."""

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortwise.llm.kernels.pretokenizer import character_classes, word_starts

NO_MERGE = np.iinfo(np.int32).max


class UnsupportedTokenizer(ValueError):
    """Raised when a tokenizer file requires features beyond plain byte-level BPE."""


class ByteBpe:
    """Byte-level BPE tokenizer built from the parsed JSON of a `tokenizers` file."""

    def __init__(self, spec: dict):
        _validate_tokenizer_spec(spec)
        vocabulary = spec["model"]["vocab"]
        alphabet = _byte_alphabet()
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        ]
        ids = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges]
        left, right, self.merged_ids = np.array(ids, np.int32).reshape(-1, 3).T
        self.special_ids = {
            t["content"].encode(): t["id"] for t in spec["added_tokens"]
        }
        self.byte_ids = np.array([vocabulary[char] for char in alphabet], np.int32)
        self.classes = character_classes()

        keys = np.append(_pair_keys(left, right), np.iinfo(np.int64).max)
        self.pair_ranks = np.argsort(keys).astype(np.int32)
        self.pair_keys = keys[self.pair_ranks]

        char_to_byte = str.maketrans({char: byte for byte, char in enumerate(alphabet)})
        token_bytes = {
            i: t.translate(char_to_byte).encode("latin-1", "ignore")
            for t, i in vocabulary.items()
        }
        token_bytes |= {i: content for content, i in self.special_ids.items()}
        self.spellings = pa.array(
            [token_bytes.get(i, b"") for i in range(max(token_bytes) + 2)]
        )

        # A token cannot span two bytes that no merge joins, so long words can be split there.
        self.can_join = np.zeros((256, 256), bool)
        for a, b, _ in ids:
            self.can_join[token_bytes[a][-1], token_bytes[b][0]] = True

        # Merging every occurrence of a word's lowest-ranked pair at once is only correct if no
        # merge creates a lower-ranked pair.
        ranks = np.arange(len(merges))
        creation_rank = np.full(len(self.spellings), -1)
        np.maximum.at(creation_rank, self.merged_ids, ranks)
        if (np.maximum(creation_rank[left], creation_rank[right]) > ranks).any() or len(
            set(ids)
        ) < len(ids):
            raise UnsupportedTokenizer(
                "Merges repeat, or use a token before it is made."
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, encoding each distinct word in the batch only once."""
        text_bytes = texts.cast(pa.large_binary()).to_pylist()
        data = b"".join(text_bytes)
        text_offsets = np.cumsum([0, *map(len, text_bytes)])
        word_offsets = self._word_offsets(data, text_offsets)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)
        dict_encoded = words.dictionary_encode()
        ids_by_word = self._encode_words(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        offsets = ids_by_word.offsets.take(np.searchsorted(word_offsets, text_offsets))
        return pa.ListArray.from_arrays(offsets, ids_by_word.values)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each id list, skipping null and unknown ids. Invalid UTF-8 becomes U+FFFD."""
        empty_id = len(self.spellings) - 1
        ids = id_lists.flatten().fill_null(empty_id).to_numpy()
        valid_ids = np.where((ids < 0) | (ids > empty_id), empty_id, ids)
        data, offsets = _flat_bytes(self.spellings.take(valid_ids))
        ends = np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
        chunks = (
            data[start:end].tobytes() for start, end in pairwise([0, *offsets[ends]])
        )
        return pa.array(
            [chunk.decode(errors="replace") for chunk in chunks], pa.string()
        )

    def _word_offsets(self, data: bytes, text_offsets: np.ndarray) -> np.ndarray:
        """Return word start offsets plus the final end offset. A special token is one word."""
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        special_re = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        spans = [
            m.span()
            for bounds in pairwise(text_offsets)
            for m in special_re.finditer(data, *bounds)
        ]
        is_start = word_starts(
            data, np.append(text_offsets, np.array(spans, int)), self.classes
        )
        for start, end in spans:
            is_start[start + 1 : end] = False
        return np.append(np.flatnonzero(is_start), len(data))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = _flat_bytes(words)
        is_start = np.zeros(len(data), bool)
        is_start[1:] = ~self.can_join[data[:-1], data[1:]]
        is_start[offsets[:-1]] = True
        ids = self._merge(self.byte_ids[data], is_start)
        special_tokens = pa.array(list(self.special_ids), words.type)
        for word_idx in np.flatnonzero(pc.is_in(words, special_tokens)):
            ids[offsets[word_idx] : offsets[word_idx + 1]] = -1
            ids[offsets[word_idx]] = self.special_ids[words[word_idx].as_py()]
        token_starts = np.flatnonzero(ids >= 0)
        list_offsets = np.searchsorted(token_starts, offsets).astype(np.int32)
        return pa.ListArray.from_arrays(list_offsets, ids[token_starts])

    def _merge(self, symbols: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Apply the merges and return each token's id at its first byte, with -1 elsewhere.

        Each round merges all occurrences of the lowest-ranked pair in every word. Only changed
        pairs are looked up again, and words with no remaining merges are dropped from the array.
        """
        token_ids = np.full(len(symbols), -1, np.int32)
        positions = np.arange(len(symbols), dtype=np.int32)
        ranks = np.empty(len(symbols), np.int32)
        changed = np.ones(len(symbols), bool)
        while len(symbols):
            left = np.flatnonzero(changed | np.roll(changed, -1))
            right = (left + 1) % len(symbols)
            keys = _pair_keys(symbols[left], symbols[right])
            pair_idx = np.searchsorted(self.pair_keys, keys)
            can_merge = (self.pair_keys[pair_idx] == keys) & ~is_start[right]
            ranks[left] = np.where(can_merge, self.pair_ranks[pair_idx], NO_MERGE)

            starts = np.flatnonzero(is_start)
            min_ranks = np.minimum.reduceat(ranks, starts).repeat(
                np.diff(starts, append=len(ranks))
            )
            is_active = min_ranks != NO_MERGE
            token_ids[positions[~is_active]] = symbols[~is_active]

            merge_idx = _select_non_overlapping(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            symbols[merge_idx] = self.merged_ids[ranks[merge_idx]]
            changed[:] = False
            changed[merge_idx] = True
            is_active[merge_idx + 1] = False
            symbols, positions, ranks, changed, is_start = (
                array[is_active]
                for array in (symbols, positions, ranks, changed, is_start)
            )
        return token_ids


def _select_non_overlapping(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of overlapping pairs (as in "aaaa"), from the left."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_starts) % 2 == 0]


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a binary array, which must not be sliced."""
    offsets = np.append(0, np.cumsum(pc.binary_length(values).to_numpy()))
    return np.frombuffer(values.buffers()[2] or b"", np.uint8, offsets[-1]), offsets


def _byte_alphabet() -> list[str]:
    """Return each byte's vocabulary character: itself if visible, else one from U+0100 upward."""
    substitutes = map(chr, range(256, 512))
    chars = map(chr, range(256))
    return [c if c.isprintable() and c != " " else next(substitutes) for c in chars]


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    is_supported = (
        model.get("type") == "BPE"
        and not any(model.get(option) for option in model_options)
        and all(char in model["vocab"] for char in _byte_alphabet())
        and not spec.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token.get(o) for token in spec["added_tokens"] for o in token_options
        )
    )
    if not is_supported:
        raise UnsupportedTokenizer(
            "Only byte-level BPE without further options is supported."
        )
