import os
import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from settlemill.llm.arrays import sizes_to_offsets
from settlemill.llm.pfor import BLOCK_SIZE, pack_blocks, unpack_blocks
from settlemill.llm.token_files import TokenFile, read_token_files, write_token_files
from settlemill.llm.tokenizing import TextEncoder, get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_prose,
    table,
    add_conflicting_columns,
)
from tests.support import create_session

needs_vocabularies = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)
BYTE_LEVEL_TOKENIZER_FILE = "byte_bpe_50k.json"


def encode_with_reference_tokenizer(name, texts, special_as_text=True):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    tokenizer.encode_special_tokens = special_as_text
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("percentile", [1, 50, 90, 100])
@pytest.mark.parametrize("count", [1, BLOCK_SIZE, 5 * BLOCK_SIZE + 1, 40 * BLOCK_SIZE])
def test_pack_unpack_blocks_round_trip(count, percentile):
    rng = np.random.default_rng(count)
    bit_widths = np.repeat(rng.integers(0, 33, count // BLOCK_SIZE + 1), BLOCK_SIZE)[
        :count
    ]
    values = np.where(
        rng.random(count) < 0.05, 2**32 - 1, rng.integers(0, 2**bit_widths)
    ).astype(np.uint32)
    for case in (values, np.full(count, 7, np.uint32), values | np.uint32(2**31)):
        packed, sizes = pack_blocks(case, percentile)
        assert (
            unpack_blocks(packed, sizes_to_offsets(sizes)[:-1])[:count] == case
        ).all() and sizes.sum() == len(packed)


def test_outlier_is_stored_as_exception_without_increasing_bit_width():
    values = 1000 + np.arange(BLOCK_SIZE, dtype=np.uint32) % 8
    values[5] = 1000 + (300 << 3)
    packed, _ = pack_blocks(values, 90)
    assert bytes(packed[:7]) == (1000).to_bytes(4, "little") + bytes([3, 1, 2])
    assert bytes(packed[7 + 3 * 16 :]) == bytes([5]) + (300).to_bytes(2, "little")


@needs_vocabularies
@pytest.mark.parametrize("name", [BYTE_LEVEL_TOKENIZER_FILE, "word_bpe_49k.json"])
@pytest.mark.parametrize("special_as_text", [True, False])
def test_piecewise_encoding_matches_reference_tokenizer(name, special_as_text):
    rng = random.Random(16)
    parts = [*"    \n\n\t\r\x0b\x1c\x00\x85\xa0\u1680\u2003\u3000.,!1é€я漢😀"]
    parts += ["the", "ing", "'s", "'ll", "'", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(4000)]
    with open(get_tokenizer_path(name), encoding="utf-8") as file:
        encoder = TextEncoder(file.read(), special_as_text)
    for batch in (texts, [""], [" "]):
        ids, offsets = encoder.encode(pa.array(batch))
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == encode_with_reference_tokenizer(name, batch, special_as_text)


@needs_vocabularies
def test_edge_case_documents_round_trip_in_order_across_files(spark, tmp_path):
    rng = random.Random(17)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(rng, 100_000),
        *(generate_prose(rng, rng.randrange(300)) for _ in range(200)),
    ]
    rows = [
        (None, "no id"),
        (-5, "a"),
        (-5, "a"),
        (-5, "b"),
        *((2**53 + 3 * n, text) for n, text in enumerate(texts)),
    ]
    session = create_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    docs_df = table(session, "doc_id long, text string", rng.sample(rows, len(rows)))
    docs_df = add_conflicting_columns(docs_df, "id", "ids", "start")
    output_dir = tmp_path / "ids 100%"
    manifest = write_token_files(
        docs_df,
        str(output_dir),
        get_tokenizer_path(BYTE_LEVEL_TOKENIZER_FILE),
        2,
        file_ids=4000,
    ).collect()
    expected = [
        [*ids, 2]
        for ids in encode_with_reference_tokenizer(
            BYTE_LEVEL_TOKENIZER_FILE, [text for _, text in rows]
        )
    ]
    starts = accumulate(map(len, expected), initial=0)
    actual = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    assert actual == [
        (row[0], start, len(ids), ids)
        for row, start, ids in zip(rows, starts, expected)
    ]
    binary_rows = (
        read_token_files(spark, str(output_dir), as_bytes=True)
        .orderBy("start")
        .collect()
    )
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in binary_rows] == expected

    assert len(manifest) > 12 and sum(entry.n_bytes for entry in manifest) < 2.2 * sum(
        map(len, expected)
    )
    largest = max(manifest, key=lambda entry: entry.n_docs)
    all_ids = [token_id for ids in expected for token_id in ids]
    assert (
        TokenFile(f"file:{output_dir / largest.file}").ids(127, 700).tolist()
        == all_ids[largest.start + 127 : largest.start + 700]
    )


@needs_vocabularies
def test_accepts_empty_input_and_rejects_existing_output_and_truncated_file(
    spark, tmp_path
):
    docs_df = table(spark, "doc_id long, text string", [])
    assert (
        write_token_files(
            docs_df, str(tmp_path), get_tokenizer_path(BYTE_LEVEL_TOKENIZER_FILE), 2
        ).collect()
        == []
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(
            docs_df, str(tmp_path), get_tokenizer_path(BYTE_LEVEL_TOKENIZER_FILE), 2
        )
    (tmp_path / "cut.pfor").write_bytes(bytes(100))
    with pytest.raises(ValueError, match="not a whole token file"):
        TokenFile(f"file:{tmp_path}/cut.pfor")
