"""Test byte-pair encoding for parity with the tokenizers library and lossless round trips."""

import hashlib
import json
import os
import random
import struct
from itertools import chain, pairwise, product
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.datasets import physical_plan
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    to_multiset,
    write_data_dir,
    table,
    with_clashing_columns,
)
from tillproof.llm import bpe, queries
from tillproof.llm.bpe import BpeCodec
from tillproof.llm.bpe_merges import MergeTable, merge_words

WORD_LEVEL = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = (
    *(
        "Hello",
        "it's",
        "DON'T",
        "we'll",
        "!'s",
        "ΟΔΟΣ",
        "İ",
        "ß",
        "ǅ",
        "ﬁ",
        "漢字",
        "😀",
        "½",
        "2025",
    ),
    *(
        "\N{COMBINING ACUTE ACCENT}",
        "\N{ANGSTROM SIGN}",
        "\N{ZERO WIDTH NO-BREAK SPACE}",
        "\0",
    ),
    *(
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\x1c",
        "\x85",
        "\xa0",
        "\N{EN QUAD}",
        "\N{LINE SEPARATOR}",
    ),
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "<|",
        "</w>",
        "...",
        "aaaaaaa",
    ),
)


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def generate_edge_case_texts() -> list[str]:
    rng = random.Random(0)
    code_points = [code for code in range(1, 0x32000, 7) if not 0xD800 <= code < 0xE000]
    return [
        "",
        *("".join(rng.choices(EDGE_CASE_FRAGMENTS, k=12)) for _ in range(1500)),
        " ".join(f"a{chr(code)}!{chr(code)}" for code in code_points),
        "".join(rng.choices("etaoinshr", k=100_000)),
        "a" * 100_001,
        " " * 100_000,
    ]


def compute_digests(docs) -> list[tuple]:
    reference = Tokenizer.from_file(get_tokenizer_path(WORD_LEVEL))
    rows = []
    for doc in docs.collect():
        ids = reference.encode(doc.text or "", add_special_tokens=False).ids
        decoded = reference.decode(ids, skip_special_tokens=False)
        contents = struct.pack(f"<{len(ids)}I", *ids), decoded.encode()
        rows.append(
            (doc.doc_id, len(ids), *(hashlib.sha256(c).hexdigest() for c in contents))
        )
    return rows


def run_merge_words(
    words: list[str], pairs: list[tuple[str, str]], heap_threshold: int
) -> list[list[str]]:
    vocab = sorted({*"".join(words), *chain(*pairs), *map("".join, pairs)})
    merge_table = MergeTable(
        [tuple(map(vocab.index, (*pair, "".join(pair)))) for pair in pairs]
    )
    symbols = np.array([vocab.index(letter) for letter in "".join(words)], np.int32)
    offsets, ids = merge_words(
        symbols, np.array(list(map(len, words)), int), merge_table, heap_threshold
    )
    return [
        [vocab[token_id] for token_id in ids[start:end]]
        for start, end in pairwise(offsets)
    ]


def reference_merge(word: str, pairs: list[tuple[str, str]]) -> list[str]:
    tokens = list(word)
    while ranked := [
        (pairs.index(p), i) for i, p in enumerate(pairwise(tokens)) if p in pairs
    ]:
        _, i = min(ranked)
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return tokens


@pytest.mark.parametrize("short", [0, 128])
def test_merges_lowest_rank_first_with_leftmost_tiebreak(short):
    assert run_merge_words(["abc"], [("b", "c"), ("a", "b")], short) == [["a", "bc"]]
    assert run_merge_words(["aaa"], [("a", "a")], short) == [["aa", "a"]]
    assert run_merge_words(["abc"], [("a", "bc"), ("b", "c")], short) == [["abc"]]
    assert run_merge_words(["a"], [], short) == [["a"]]


@settings(deadline=None)
@given(
    st.lists(st.text("ab", min_size=1, max_size=40)), st.randoms(use_true_random=True)
)
def test_scan_and_heap_merges_match_reference_for_random_ranks(words, rng):
    tokens = [
        "".join(letters) for size in (1, 2, 3) for letters in product("ab", repeat=size)
    ]
    pairs = rng.sample(list(product(tokens, tokens)), 150)
    for heap_threshold in (0, 5, 128):
        assert run_merge_words(words, pairs, heap_threshold) == [
            reference_merge(word, pairs) for word in words
        ]


@pytest.mark.parametrize("name", [WORD_LEVEL, BYTE_LEVEL])
def test_edge_case_texts_match_reference_tokenizer(spark, name):
    codec = BpeCodec(get_tokenizer_path(name))
    reference = Tokenizer.from_file(get_tokenizer_path(name))
    texts = table(spark, "text string", zip(generate_edge_case_texts())).coalesce(2)
    for text, (ids, decoded) in texts.select(
        "text", codec.round_trip("text")
    ).collect():
        assert ids == reference.encode(text, add_special_tokens=False).ids, ascii(
            text[:200]
        )
        assert decoded == reference.decode(ids, skip_special_tokens=False)
        assert name == WORD_LEVEL or decoded == text


@pytest.mark.parametrize("remembered_bytes", [0, 5000, 10**6])
def test_task_cache_size_does_not_affect_token_ids(
    spark, monkeypatch, remembered_bytes
):
    monkeypatch.setattr(bpe, "TEXT_BYTES_AT_ONCE", 500)
    monkeypatch.setattr(bpe, "REMEMBERED_BYTES", remembered_bytes)
    codec = BpeCodec(get_tokenizer_path(WORD_LEVEL))
    reference = Tokenizer.from_file(get_tokenizer_path(WORD_LEVEL))
    texts = table(
        spark, "text string", zip(generate_edge_case_texts()[:200] * 2)
    ).coalesce(1)
    for text, ids in texts.select("text", codec.encode("text")).collect():
        assert ids == reference.encode(text, add_special_tokens=False).ids, ascii(text)


def test_byte_level_round_trip_is_lossless(spark, odd_documents):
    codec = BpeCodec(get_tokenizer_path(BYTE_LEVEL))
    decoded_df = odd_documents.coalesce(1).select(codec.decode(codec.encode("text")))
    assert to_multiset(decoded_df) == to_multiset(
        odd_documents.selectExpr("nvl(text, '')")
    )


@pytest.mark.parametrize("name", [WORD_LEVEL, BYTE_LEVEL])
def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark, name):
    df = table(
        spark, "ids array<int>", [([500, None, -1, 10**6, 127, 600],), (None,), ([],)]
    )
    decoded = (
        df.coalesce(1)
        .select(BpeCodec(get_tokenizer_path(name)).decode("ids"))
        .collect()
    )
    expected = Tokenizer.from_file(get_tokenizer_path(name)).decode([500, 127, 600])
    assert [row[0] for row in decoded] == [expected, "", ""]


def test_sample_documents_are_encoded_in_one_pass(spark, medium_data):
    result = queries.tokenized_documents(spark, medium_data)
    assert physical_plan(result).count("bpe_round_trip") == 1
    assert to_multiset(result) == to_multiset(
        compute_digests(spark.read.parquet(f"{medium_data}/documents.parquet"))
    )


def test_edge_case_document_digests_match_reference(spark, odd_documents, tmp_path):
    data_dir = write_data_dir(
        tmp_path, documents=with_clashing_columns(odd_documents).coalesce(1)
    )
    assert to_multiset(queries.tokenized_documents(spark, data_dir)) == to_multiset(
        compute_digests(odd_documents)
    )


@pytest.mark.parametrize("text", [None, "", " ", "<|endoftext|>"])
def test_handles_batch_with_no_words(spark, tmp_path, text):
    docs = table(spark, DOCUMENTS_SCHEMA, [(1, text)])
    data_dir = write_data_dir(tmp_path, documents=docs)
    assert to_multiset(queries.tokenized_documents(spark, data_dir)) == to_multiset(
        compute_digests(docs)
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    data_dir = write_data_dir(tmp_path, documents=table(spark, DOCUMENTS_SCHEMA, []))
    assert queries.tokenized_documents(spark, data_dir).collect() == []


def test_rejects_unsupported_normalizer(tmp_path):
    spec = json.loads(Path(get_tokenizer_path(BYTE_LEVEL)).read_text(encoding="utf-8"))
    path = tmp_path / "other.json"
    path.write_text(json.dumps(spec | {"normalizer": {"type": "Strip"}}))
    with pytest.raises(ValueError, match="normalizer"):
        BpeCodec(path)
