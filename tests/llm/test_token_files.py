"""Tests that token files match the tokenizer output and follow the documented layout."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from takeup.llm import token_files
from takeup.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, table

# Synthetic text that exercises tokenizer normalisation and special tokens.
TOKENIZER_EDGE_CASES = [
    "é ́e ΟΔΟΣ Σ İ",
    "it's IT'S a<|endoftext|>b <|ENDOFTEXT|> <| endoftext|>",
    "12 3.5　x\x85y",
]
ROWS = [
    *EDGE_CASE_ROWS,
    *enumerate(TOKENIZER_EDGE_CASES, 500),
    *((i * 37 % 200, generate_text(i, i)) for i in range(200)),
]


def _get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize(
    ("name", "by_word", "end_id", "dtype"),
    [
        ("word_bpe_49k.json", True, 1, "<u2"),
        ("byte_bpe_50k.json", False, 2**32 - 1, "<u4"),
    ],
)
def test_writes_all_rows_in_id_order(spark, tmp_path, name, by_word, end_id, dtype):
    output_dir = tmp_path / "token files"
    tokenizer = Tokenizer.from_file(_get_tokenizer_path(name))
    manifest = write_token_files(
        table(spark, ROWS),
        str(output_dir),
        _get_tokenizer_path(name),
        end_id,
        by_word,
        25,
    )
    stored = sorted(
        read_token_files(spark, str(output_dir)).collect(), key=lambda row: row.start
    )

    expected = [
        (i, [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id])
        for i, text in ROWS
    ]
    assert sorted(((row.doc_id, row.ids) for row in stored), key=repr) == sorted(
        expected, key=repr
    )
    assert [row.doc_id for row in stored] == sorted(
        (i for i, _ in ROWS), key=lambda i: (i is None, i or 0)
    )
    assert [row.start for row in stored] == [
        0,
        *np.cumsum([len(row.ids) for row in stored])[:-1],
    ]

    assert manifest["dtype"] == dtype and len(manifest["shards"]) >= 9
    documents = iter(stored)
    for shard in manifest["shards"]:
        tokens = np.memmap(output_dir / f"{shard['name']}.bin", dtype, "r")
        offsets = np.memmap(output_dir / f"{shard['name']}.idx", "<u8", "r")
        for start, end, row in zip(offsets, offsets[1:], documents):
            assert (
                shard["base"] + start,
                end - start,
                tokens[start:end].tolist(),
            ) == row[1:]

    binary_rows = (
        read_token_files(spark, str(output_dir), as_bytes=True)
        .orderBy("start")
        .collect()
    )
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in binary_rows] == [
        row.ids for row in stored
    ]


def test_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(token_files, "MAX_REMEMBERED_WORDS", 30)
    tokenizer = Tokenizer.from_file(_get_tokenizer_path("word_bpe_49k.json"))
    encoder = token_files._CachedWordEncoder(tokenizer, "<u2")
    texts = pa.array([generate_text(seed % 3, 80) for seed in range(8)])
    for start in range(0, len(texts), 2):
        expected = tokenizer.encode_batch(
            texts[start : start + 2].to_pylist(), add_special_tokens=False
        )
        assert encoder.encode(texts[start : start + 2]).to_pylist() == [
            encoding.ids for encoding in expected
        ]


@pytest.mark.parametrize("change", [None, "added word", "marks stay attached"])
def test_plain_words_skip_preprocessing_only_when_token_ids_are_unchanged(change):
    tokenizer = Tokenizer.from_file(_get_tokenizer_path("word_bpe_49k.json"))
    rng = random.Random(0)
    if change == "added word":
        tokenizer.add_tokens(["zuzu"])
    elif change:
        tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    fragments = [
        *map(chr, range(0x180)),
        *".,;:!? " * 12,
        *" " * 60,
        "zuzu",
        "'s",
        "\u0301",
    ]
    texts = [
        *TOKENIZER_EDGE_CASES,
        *("".join(rng.choices(fragments, k=300)) for _ in range(300)),
    ]

    encoder = token_files._CachedWordEncoder(tokenizer, "<u2")
    expected = tokenizer.encode_batch(texts, add_special_tokens=False)
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        encoding.ids for encoding in expected
    ]
    assert encoder._skips_steps == (change is None)


def test_empty_input_writes_empty_output_that_cannot_be_overwritten(spark, tmp_path):
    args = (
        table(spark, []),
        str(tmp_path / "tokens"),
        _get_tokenizer_path("word_bpe_49k.json"),
        1,
    )
    assert write_token_files(*args)["n_tokens"] == 0
    assert read_token_files(spark, str(tmp_path / "tokens")).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(*args)


def test_by_word_rejects_whitespace_preserving_tokenizer(spark, tmp_path):
    with pytest.raises(ValueError, match="word by word"):
        write_token_files(
            table(spark, ROWS),
            str(tmp_path),
            _get_tokenizer_path("byte_bpe_50k.json"),
            1,
            by_word=True,
        )


def test_truncated_shard_raises(spark, tmp_path):
    write_token_files(
        table(spark, [(1, "a b c")]),
        str(tmp_path),
        _get_tokenizer_path("word_bpe_49k.json"),
        1,
    )
    os.truncate(next(tmp_path.glob("*.bin")), 2)
    with pytest.raises(Exception, match="sizes that the manifest gives"):
        read_token_files(spark, str(tmp_path)).collect()
