"""Tests for tokenization and record file round trips."""

import os
import struct
import uuid
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql.functions import udf
from tokenizers import Tokenizer, models

from sigmaloom.llm import queries, records, tokens
from sigmaloom.llm.tokens import Encoder, read_tokenizer_json, broadcast_tokenizer
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import collect_tuples

EDGE_CASE_FRAGMENTS = [
    *"abİß€1.!|'sé\u0301Σ製 \n\t\r\x0b\x1c\x85\xa0 \u3000",
    "  ",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = read_tokenizer_json(request.param)
    return Encoder(Tokenizer.from_str(tokenizer_json)), Tokenizer.from_str(
        tokenizer_json
    )


@pytest.fixture(scope="module")
def definition():
    return read_tokenizer_json("byte_bpe_50k.json")


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def read_token_ids(path, index_df):
    rows = records.read_records(str(path), index_df).collect()
    return [
        (row.start, row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    ]


def test_tasks_on_same_worker_reuse_tokenizer(spark, definition):
    tokenizer = broadcast_tokenizer(spark, definition)

    @udf("worker int, mark string")
    def identify_tokenizer():
        return os.getpid(), vars(tokenizer.value).setdefault("mark", uuid.uuid4().hex)

    num_tasks = 16 * spark.sparkContext.defaultParallelism
    instances = set(
        collect_tuples(
            spark.range(num_tasks, numPartitions=num_tasks)
            .select(identify_tokenizer().alias("load"))
            .select("load.*")
        )
    )
    assert len(instances) == len(dict(instances)) < num_tasks


def test_broadcast_tokenizer_disables_truncation_and_padding(spark, definition):
    tokenizer = Tokenizer.from_str(definition)
    text = generate_text(1, 20)
    expected = reference_token_ids(tokenizer, text)
    tokenizer.enable_truncation(3)
    tokenizer.enable_padding(length=500)
    assert (
        reference_token_ids(broadcast_tokenizer(spark, tokenizer.to_str()).value, text)
        == expected
    )


@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join)
        | st.text(max_size=20),
        max_size=4,
    )
)
@settings(deadline=None, database=None, max_examples=500)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    assert encoder.by_word
    actual = encoder.encode(pa.array(texts, pa.string()), end_id=7)
    assert [row.tolist() for row in actual] == [
        [*reference_token_ids(tokenizer, text), 7] for text in texts
    ]


def test_word_cache_eviction_does_not_change_token_ids(encoders, monkeypatch):
    encoder, tokenizer = encoders
    monkeypatch.setattr(tokens, "_MEMORY_BYTES", 100)
    for text in (generate_text(1, 300), generate_text(2, 300)):
        assert encoder.encode(pa.array([text])).values.tolist() == reference_token_ids(
            tokenizer, text
        )


def test_falls_back_to_full_text_encoding_for_multiword_tokens():
    encoder = Encoder(Tokenizer(models.WordLevel({"?": 0, "two words": 1}, "?")))
    assert not encoder.by_word
    assert encoder.encode(pa.array(["two words"])).values.tolist() == [1]


def test_record_contains_length_and_two_masked_checksums():
    # 0xCBF43926 is the standard CRC-32 check value for "123456789".
    masked_crc = ((0xCBF43926 >> 15 | 0xCBF43926 << 17) + 0xA282EAD8) % 2**32
    record = records.frame(b"123456789")
    assert struct.unpack("<Q4x9sI", record) == (9, b"123456789", masked_crc)
    assert records.decode_record(record) == b"123456789"
    # Deliberately corrupt the record: flip a bit in each byte in turn, then truncate it.
    for corrupted in [
        *(record[:i] + bytes([record[i] ^ 1]) + record[i + 1 :] for i in range(25)),
        record[:-1],
    ]:
        with pytest.raises(records.CorruptRecordError):
            records.decode_record(corrupted)


def test_multi_file_round_trip_in_id_order_and_with_seeded_shuffle(
    spark, tmp_path, definition
):
    texts = {i * 7919 % 1000: generate_text(i, i % 50) for i in range(200)}
    records.write_records(
        make_documents(spark, list(texts.items())),
        str(tmp_path),
        definition,
        70_000,
        file_bytes=5000,
    )
    index_df = records.read_index(spark, str(tmp_path))
    tokenizer = Tokenizer.from_str(definition)
    expected, start = [], 0
    for doc_id in sorted(texts):
        expected.append(
            (start, doc_id, [*reference_token_ids(tokenizer, texts[doc_id]), 70_000])
        )
        start += len(expected[-1][2])
    assert (
        sorted(read_token_ids(tmp_path, records.sort_index_by_file(index_df)))
        == expected
    )

    shuffled, same_seed_rows, other_seed_rows = (
        read_token_ids(tmp_path, records.shuffle_index(index_df, seed))
        for seed in (1, 1, 2)
    )
    assert (
        sorted(shuffled) == expected
        and expected != shuffled == same_seed_rows != other_seed_rows
    )

    files = sorted((tmp_path / "data").iterdir())
    stream = b"".join(file.read_bytes() for file in files)
    stored_ids = []
    while stream:
        length, doc_id = struct.unpack_from("<Q4xq", stream)
        stream = stream[16 + length :]
        stored_ids.append(doc_id)
    assert len(files) > 3 and stored_ids == sorted(texts)

    # Deliberately corrupt the end of the first file.
    files[0].write_bytes(files[0].read_bytes()[:-6] + b"damage")
    with pytest.raises(PythonException, match="CorruptRecordError"):
        read_token_ids(tmp_path, index_df)


def test_ignores_file_from_failed_task_attempt(
    spark, tmp_path, definition, monkeypatch
):
    def fail_first_attempt(payload, original_frame=records.frame):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the first attempt is made to fail")
        return original_frame(payload)

    monkeypatch.setattr(records, "frame", fail_first_attempt)
    records.write_records(
        make_documents(spark, ["a", "b"]), str(tmp_path), definition, 0
    )
    monkeypatch.undo()
    assert len(list(Path(tmp_path, "data").iterdir())) == 2
    assert sorted(
        read_token_ids(tmp_path, records.read_index(spark, str(tmp_path)))
    ) == [(0, 0, [64, 0]), (2, 1, [65, 0])]


def test_writes_one_record_per_edge_case_row(spark, tmp_path, definition):
    records.write_records(
        make_edge_case_documents(spark), str(tmp_path / "odd"), definition, 0
    )
    tokenizer = Tokenizer.from_str(definition)
    sorted_rows = sorted(
        EDGE_CASE_ROWS, key=lambda row: (row[0] is not None, row[0] or 0, row[1] or "")
    )
    actual = sorted(
        read_token_ids(
            tmp_path / "odd", records.read_index(spark, str(tmp_path / "odd"))
        )
    )
    assert [row[1:] for row in actual] == [
        (row[0], [*reference_token_ids(tokenizer, row[1]), 0]) for row in sorted_rows
    ]
    records.write_records(
        make_documents(spark, []), str(tmp_path / "empty"), definition, 0
    )
    assert (
        read_token_ids(
            tmp_path / "empty", records.read_index(spark, str(tmp_path / "empty"))
        )
        == []
    )


def test_token_records_query_matches_reference_tokenizer(spark, small_dir, definition):
    tokenizer = Tokenizer.from_str(definition)
    expected = []
    start = 0
    for doc_id, text in sorted(
        collect_tuples(queries.read_documents(spark, small_dir), "doc_id", "text")
    ):
        ids = np.array([*reference_token_ids(tokenizer, text), 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(collect_tuples(queries.token_records(spark, small_dir))) == expected
