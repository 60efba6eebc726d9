"""Byte-pair encoding and decoding of text columns with an existing vocabulary.

Token ids match those of the ``tokenizers`` library, without added special tokens, truncation or
padding. Merging and decoding are implemented here. Normalisation and pre-tokenization are delegated
to that library, because their results depend on its Unicode tables.

No shuffle is needed. Each task processes texts in batches and merges each distinct word once per
batch. It also keeps a size-limited cache of results, so common words are merged once per task.
"""

import json
import re
from array import array
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillproof.llm.batches import iter_slices
from tillproof.llm.bpe_merges import MergeTable, merge_words

TEXT_BYTES_AT_ONCE = 2 << 20
REMEMBERED_BYTES = 16 << 20
# Split patterns for which no word spans a chunk boundary from _split_into_chunks.
SUPPORTED_SPLITS = (
    r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+",
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+",
)
_ASCII_LETTER, _ASCII_SPACE, _ASCII_OTHER = 1, 2, 4
_BYTE_KINDS = bytes(
    (
        _ASCII_LETTER
        if byte.isalpha()
        else _ASCII_SPACE if byte.isspace() else _ASCII_OTHER
    )
    for byte in map(int.to_bytes, range(0x80))
).ljust(0x100, b"\0")
# The last two UTF-8 bytes of each non-ASCII whitespace character.
_SPACE_ENDINGS = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]
# Byte-level vocabularies map these bytes to themselves, and the others to U+0100 onwards.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_BYTE_OF_SYMBOL = dict(
    enumerate(sorted(set(range(0x100)) - set(_VISIBLE_BYTES)), start=0x100)
)

Encoder = Callable[[pa.Array], pa.ListArray]


class BpeCodec:
    """Byte-level BPE codec loaded from a ``tokenizers`` JSON file, which only the driver needs.

    Each row is processed independently and in full, so duplicate rows give identical results and
    empty input gives empty output.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        if unsupported := _find_unsupported_features(json.loads(self._definition)):
            raise ValueError(
                f"{path} uses what is not supported: {', '.join(unsupported)}"
            )

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids.

        Null text gives an empty array. Special tokens in the text map to their ids.
        """

        @F.arrow_udf("array<int>")
        def bpe_encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(
                _build_encoder(json.loads(self._definition)),
                iter_slices(texts, TEXT_BYTES_AT_ONCE),
            )

        return bpe_encode(text)

    def decode(self, token_ids: Column | str) -> Column:
        """Decode token ids to text, skipping null and unknown ids. A null array gives empty text.

        If the file defines no decoder, the raw vocabulary tokens are joined with spaces. Otherwise,
        invalid UTF-8 bytes become replacement characters.
        """

        @F.arrow_udf("string")
        def bpe_decode(ids: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(_build_decoder(json.loads(self._definition)), iter_slices(ids))

        return bpe_decode(token_ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of ``token_ids`` and their ``decoded`` text, using one Python UDF."""

        @F.arrow_udf("token_ids array<int>, decoded string")
        def bpe_round_trip(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            spec = json.loads(self._definition)
            decode = _build_decoder(spec)
            for ids in iter_slices(
                map(_build_encoder(spec), iter_slices(texts, TEXT_BYTES_AT_ONCE))
            ):
                yield pa.StructArray.from_arrays(
                    [ids, decode(ids)], ["token_ids", "decoded"]
                )

        return bpe_round_trip(text)


def _find_unsupported_features(spec: dict) -> list[str]:
    model = spec["model"]
    normalizers = _get_component_steps(spec["normalizer"], "normalizers")
    *splits, last = _get_component_steps(spec["pre_tokenizer"], "pretokenizers") or [
        {"type": None}
    ]
    model_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    unsupported = {
        "model": model["type"] != "BPE" or any(map(model.get, model_options)),
        "normalizer": any(
            step["type"] not in ("NFC", "NFD", "Lowercase")
            and (step.get("pattern"), step.get("content")) != ({"Regex": r"\s+"}, " ")
            for step in normalizers
        ),
        "pre_tokenizer": last["type"] != "ByteLevel"
        or last["add_prefix_space"]
        or not (splits or last["use_regex"])
        or any(
            step.get("pattern", {}).get("Regex") not in SUPPORTED_SPLITS
            for step in splits
        ),
        "added_tokens": any(
            any(map(token.get, token_options)) for token in spec["added_tokens"]
        ),
        "decoder": spec["decoder"] is not None
        and spec["decoder"]["type"] != "ByteLevel",
    }
    return [
        component for component, is_unsupported in unsupported.items() if is_unsupported
    ]


def _get_component_steps(component: dict | None, steps_key: str) -> list[dict]:
    return component.get(steps_key, [component]) if component else []


def _build_encoder(spec: dict) -> Encoder:
    """Build a text encoder that deduplicates chunks and words before encoding them."""
    empty_model = {
        "model": {"type": "BPE", "vocab": {}, "merges": []},
        "added_tokens": [],
    }
    tokenizer = Tokenizer.from_str(json.dumps(spec | empty_model))
    normalise = tokenizer.normalizer.normalize_str if spec["normalizer"] else str
    split = tokenizer.pre_tokenizer.pre_tokenize_str
    encode_words = _build_word_encoder(spec["model"])
    special_tokens = {
        token["content"]: index for index, token in enumerate(spec["added_tokens"])
    }
    special_ids = pa.array(
        [[token["id"]] for token in spec["added_tokens"]], pa.list_(pa.int32())
    )

    @_with_cache
    def encode_chunks(chunks: pa.Array) -> pa.ListArray:
        word_to_index = defaultdict(count(len(special_tokens)).__next__)
        indices, offsets = array("i"), array("i", [0])
        for chunk in chunks.to_numpy(zero_copy_only=False):
            if chunk in special_tokens:
                indices.append(special_tokens[chunk])
            else:
                indices.extend(
                    [word_to_index[word] for word, _ in split(normalise(chunk))]
                )
            offsets.append(len(indices))
        word_indices = pa.ListArray.from_arrays(
            np.asarray(offsets), np.asarray(indices)
        )
        return _expand_indices(
            word_indices, pa.concat_arrays([special_ids, encode_words(word_to_index)])
        )

    def encode(texts: pa.Array) -> pa.ListArray:
        chunk_indices, chunks = _split_into_chunks(texts, special_tokens)
        return _expand_indices(chunk_indices, encode_chunks(chunks))

    return encode


def _with_cache(encode: Encoder) -> Encoder:
    """Wrap ``encode`` with a cache of chunks and their ids, limited to ``REMEMBERED_BYTES``.

    Common chunks appear early, so the cache needs no eviction.
    """
    cached, cached_ids = pa.array([], pa.large_string()), pa.array(
        [], pa.list_(pa.int32())
    )

    def encode_with_cache(chunks: pa.Array) -> pa.ListArray:
        nonlocal cached, cached_ids
        # Look up cached chunks in the batch so that the hash table is built on the smaller side.
        positions = pc.index_in(cached, chunks)
        hit_positions, is_new = positions.drop_null().to_numpy(), np.ones(
            len(chunks), bool
        )
        is_new[hit_positions] = False
        new = chunks.filter(is_new)
        new_ids = encode(new)
        ids = pa.concat_arrays([cached_ids.filter(positions.is_valid()), new_ids])
        if (
            cached.nbytes + cached_ids.nbytes + new.nbytes + new_ids.nbytes
            <= REMEMBERED_BYTES
        ):
            cached, cached_ids = map(
                pa.concat_arrays, ([cached, new], [cached_ids, new_ids])
            )
        return ids.take(np.argsort(np.r_[hit_positions, np.flatnonzero(is_new)]))

    return encode_with_cache


def _split_into_chunks(
    texts: pa.Array, special_tokens: Collection[str]
) -> tuple[pa.ListArray, pa.Array]:
    """Split texts into dictionary-encoded chunks; return each text's indices and the dictionary.

    Texts are split around special tokens, where whitespace begins, and where an ASCII letter is
    followed by an ASCII non-letter. Neither normalisation nor pre-tokenization crosses these
    boundaries, so a chunk always produces the same words.
    """
    texts = texts.fill_null("").cast(pa.large_binary())
    text_offsets = np.cumsum(np.r_[0, pc.binary_length(texts).to_numpy()])
    content = b"".join(text.as_buffer() for text in texts)
    kinds = np.frombuffer(content.translate(_BYTE_KINDS), np.uint8)
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = (kinds[1:] == _ASCII_SPACE) & (kinds[:-1] != _ASCII_SPACE)
    non_ascii_ends = np.flatnonzero(is_boundary[1:] & (kinds == 0))
    codes = np.frombuffer(content, np.uint8)
    endings = codes[non_ascii_ends - 1].astype(int) << 8 | codes[non_ascii_ends]
    is_boundary[non_ascii_ends + 1] = ~np.isin(endings, _SPACE_ENDINGS)
    is_boundary[1:-1] |= (kinds[1:] == _ASCII_OTHER) & (kinds[:-1] == _ASCII_LETTER)
    if special_tokens:
        longest_first = sorted(
            (token.encode() for token in special_tokens), key=len, reverse=True
        )
        special_pattern = re.compile(b"|".join(map(re.escape, longest_first)))
        for start, end in pairwise(text_offsets):
            for match in special_pattern.finditer(content, start, end):
                is_boundary[match.start() : match.end()] = False
                is_boundary[list(match.span())] = True
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, *map(pa.py_buffer, (offsets, content))
    )
    encoded = chunks.dictionary_encode()
    return (
        pa.ListArray.from_arrays(
            np.searchsorted(offsets, text_offsets), encoded.indices
        ),
        encoded.dictionary,
    )


def _build_word_encoder(model: dict) -> Callable[[Collection[str]], pa.ListArray]:
    """Build a function that encodes words in the byte-level alphabet as token ids."""
    vocab = model["vocab"]
    suffix = model.get("end_of_word_suffix") or ""
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    table = MergeTable(
        [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
    )
    inner_ids, final_ids = np.zeros((2, max(_BYTE_OF_SYMBOL) + 1), np.int32)
    for code in (*_VISIBLE_BYTES, *_BYTE_OF_SYMBOL):
        inner_ids[code], final_ids[code] = vocab[chr(code)], vocab[chr(code) + suffix]

    def encode_words(words: Collection[str]) -> pa.ListArray:
        codes = np.frombuffer("".join(words).encode("utf-16-le"), "<u2")
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        symbols = inner_ids[codes]
        word_ends = np.cumsum(lengths) - 1
        symbols[word_ends] = final_ids[codes[word_ends]]
        return pa.ListArray.from_arrays(*merge_words(symbols, lengths, table))

    return encode_words


def _expand_indices(indices: pa.ListArray, lookup: pa.ListArray) -> pa.ListArray:
    """Replace each index with that row of ``lookup``, flattening the result within each list."""
    gathered = lookup.take(indices.values)
    return pa.ListArray.from_arrays(
        gathered.offsets.take(indices.offsets), gathered.values
    )


def _build_decoder(spec: dict) -> Callable[[pa.ListArray], pa.Array]:
    """Build a function that decodes lists of token ids to text."""
    id_to_token = {
        token_id: token for token, token_id in spec["model"]["vocab"].items()
    }
    if spec["decoder"]:
        id_to_bytes = {
            i: s.translate(_BYTE_OF_SYMBOL).encode("latin-1")
            for i, s in id_to_token.items()
        }
    else:
        id_to_bytes = {
            token_id: token.encode() for token_id, token in id_to_token.items()
        }
    id_to_bytes |= {
        token["id"]: token["content"].encode() for token in spec["added_tokens"]
    }
    unknown_id = max(id_to_bytes) + 1
    lookup = pa.array([id_to_bytes.get(i) for i in range(unknown_id + 1)], pa.binary())
    separator = b"" if spec["decoder"] else b" "

    def decode(id_lists: pa.ListArray) -> pa.Array:
        ids = pc.list_flatten(id_lists).fill_null(unknown_id).to_numpy()
        tokens = lookup.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
        offsets = np.cumsum(
            np.r_[0, pc.list_value_length(id_lists).fill_null(0).to_numpy()]
        )
        n_valid_before = np.cumsum(
            np.r_[False, np.asarray(tokens.is_valid())], dtype=np.int32
        )
        token_lists = pa.ListArray.from_arrays(
            n_valid_before[offsets], tokens.drop_null()
        )
        joined = pc.binary_join(token_lists, separator).to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    return decode
