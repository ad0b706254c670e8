from urllib.parse import unquote

import numpy as np
import pytest

from plaudit.llm.token_counts import count_document_tokens


def collect_token_counts(spark, directory, **options):
    rows = count_document_tokens(spark, str(directory), **options).collect()
    return sorted((unquote(row.file).rpartition("/")[2], *row[1:]) for row in rows)


def brute_force_token_counts(filename, tokens, separator):
    start, documents = 0, []
    for pos, token in enumerate(tokens):
        if token == separator:
            documents.append((filename, len(documents), start, pos - start, True))
            start = pos + 1
    return documents + [
        (filename, len(documents), start, len(tokens) - start, False)
    ] * (start < len(tokens))


@pytest.mark.parametrize(
    ("block_tokens", "token_bytes"), [(1, 2), (7, 4), (64, 2), (10**6, 2)]
)
def test_any_block_size_matches_brute_force(spark, tmp_path, block_tokens, token_bytes):
    rng = np.random.default_rng(block_tokens)
    expected = []
    for filename, size, vocab_size in (
        ("dense.bin", 300, 3),
        ("sparse.bin", 9000, 900),
    ):
        tokens = rng.integers(0, vocab_size, size) * 64
        tokens.astype(f"<u{token_bytes}").tofile(tmp_path / filename)
        expected += brute_force_token_counts(filename, tokens, 64)
    assert (
        collect_token_counts(
            spark,
            tmp_path,
            separator=64,
            token_bytes=token_bytes,
            block_tokens=block_tokens,
        )
        == expected
    )


def test_edge_case_files(spark, tmp_path):
    contents = {
        "a b%.bin": [9, 9, 1, 9, 1, 9],
        "empty.bin": [],
        "endless.bin": [9 * 256] * 1000,
        "_hidden": [9],
    }
    for filename, tokens in contents.items():
        np.array(tokens, "<u2").tofile(tmp_path / filename)
    (tmp_path / "length=1").mkdir()
    (tmp_path / "length=1" / "torn.bin").write_bytes(b"\x01\x00\x09\x00\x05")
    (tmp_path / "one_byte.bin").write_bytes(b"\x09")
    assert collect_token_counts(spark, tmp_path, separator=9, block_tokens=2) == [
        ("a b%.bin", 0, 0, 0, True),
        ("a b%.bin", 1, 1, 0, True),
        ("a b%.bin", 2, 2, 1, True),
        ("a b%.bin", 3, 4, 1, True),
        ("endless.bin", 0, 0, 1000, False),
        ("torn.bin", 0, 0, 1, True),
    ]


def test_empty_directory(spark, tmp_path):
    assert collect_token_counts(spark, tmp_path, separator=0) == []


def test_rejects_out_of_range_separator(spark, tmp_path):
    with pytest.raises(ValueError, match="must fit"):
        collect_token_counts(spark, tmp_path, separator=100_257)
