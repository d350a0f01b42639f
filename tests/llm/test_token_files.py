"""Tests for token record files: ordering, random access and corruption detection."""

import struct
import zlib
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import AnalysisException, PythonException
from tokenizers import Tokenizer

from sunsift.llm.queries import WORD_TOKENIZER, resolve_tokenizer_path
from sunsift.llm.records import CorruptRecordError, pack_record, unpack_record
from sunsift.llm.token_files import read_index, read_records, write_token_files
from tests.llm.support import make_docs_df, make_text, table, with_extra_columns
from tests.support import collect_sorted_rows

WORDS = resolve_tokenizer_path(WORD_TOKENIZER)
BYTES = resolve_tokenizer_path("byte_bpe_50k.json")
TEXTS = [
    None,
    "",
    " \t\n",
    "It's  ΟΔΟΣ İ e\u0301 \u0301a\xa0b\x1fc\x0bd\u2003e 's 1234 ...!",
    "e.g., it's. a.b,c... x.'s y.\u0338 z,<|endoftext|>. é. 1.5",
    "a<|endoftext|>b <|startoftext|> 🙂",
    *(make_text(80, seed) for seed in range(60)),
]


def expected_ids(tokenizer_file, texts):
    encodings = Tokenizer.from_file(tokenizer_file).encode_batch_fast(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 2] for encoding in encodings]


def read_all(spark, data_dir, **options):
    return read_records(
        read_index(spark, str(data_dir)), str(data_dir), **options
    ).collect()


@pytest.fixture
def written(spark, settings, tmp_path):
    """Write multiple token files from each of several tasks and return the output directory."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    output_dir = tmp_path / "token files"
    docs_df = make_docs_df(spark, TEXTS)
    write_token_files(
        docs_df, str(output_dir), WORDS, end_id=2, by_word=True, file_bytes=2000
    )
    return output_dir


def test_files_sorted_by_name_form_framed_record_stream(written):
    def masked_crc32(data):
        crc = zlib.crc32(data)
        return ((crc >> 15) + (crc << 17) + 0xA282EAD8) % 2**32

    files = sorted((written / "records").iterdir())
    data, actual = b"".join(file.read_bytes() for file in files), []
    while data:
        length, checksum = struct.unpack_from("<QI", data)
        payload = data[12 : 12 + length]
        assert checksum == masked_crc32(data[:8])
        assert struct.unpack_from("<I", data, 12 + length) == (masked_crc32(payload),)
        actual.append(np.frombuffer(payload[10:], "<u2").tolist())
        data = data[16 + length :]
    assert actual == expected_ids(WORDS, TEXTS) and len(files) > 8


def test_supports_sequential_shuffled_and_single_record_reads(spark, written):
    ids = expected_ids(WORDS, TEXTS)
    expected = list(zip(range(len(ids)), accumulate(map(len, ids), initial=0), ids))
    assert read_all(spark, written) == expected

    shuffled = read_all(spark, written, shuffle_seed=1)
    assert shuffled != expected == sorted(shuffled)
    assert read_all(spark, written, shuffle_seed=1) == shuffled

    index_entry_df = read_index(spark, str(written)).filter("doc_id = 9")
    assert read_records(
        index_entry_df, str(written), packed=True
    ).first().ids == struct.pack(f"<{len(ids[9])}I", *ids[9])


def test_ignores_orphaned_files_and_reports_corruption(spark, written):
    first_file = min((written / "records").iterdir())
    # Simulate a partial file from a failed task attempt, then flip a bit in a valid file.
    first_file.with_name("part-00000000-00000000-lost.rec").write_bytes(
        first_file.read_bytes()[:30]
    )
    assert len(read_all(spark, written)) == len(TEXTS)

    content = bytearray(first_file.read_bytes())
    content[-6] ^= 1
    first_file.write_bytes(content)
    with pytest.raises(PythonException, match=first_file.name):
        read_all(spark, written)


def test_does_not_overwrite_existing_output(spark, written):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_files(make_docs_df(spark, ["a"]), str(written), WORDS, end_id=2)


def test_detects_bit_flips_and_truncation_at_every_offset():
    record = pack_record(-7, np.array([1, 70_000]))
    doc_id, ids = unpack_record(record)
    assert (doc_id, ids.tolist()) == (-7, [1, 70_000])
    for offset in range(len(record)):
        flipped = record[:offset] + bytes([record[offset] ^ 4]) + record[offset + 1 :]
        for corrupt_record in (flipped, record[:offset]):
            with pytest.raises(CorruptRecordError):
                unpack_record(corrupt_record)


@pytest.mark.parametrize(("tokenizer", "by_word"), [(WORDS, True), (BYTES, False)])
def test_writes_records_for_null_ids_duplicates_and_long_texts(
    spark, tmp_path, tokenizer, by_word
):
    rows = [(None, "a  b"), (0, make_text(150_000, 0)), (3, "same"), (3, "same")]
    docs_df = with_extra_columns(table(spark, rows), "file", "ids", "start")
    write_token_files(docs_df, str(tmp_path), tokenizer, end_id=2, by_word=by_word)
    doc_ids, texts = zip(*rows)
    assert [(row.doc_id, row.ids) for row in read_all(spark, tmp_path)] == list(
        zip(doc_ids, expected_ids(tokenizer, texts))
    )


def test_by_word_rejects_whitespace_preserving_tokenizer(spark, tmp_path):
    with pytest.raises(ValueError, match="word by word"):
        write_token_files(
            make_docs_df(spark, []), str(tmp_path), BYTES, end_id=2, by_word=True
        )


def test_empty_input_produces_empty_index(spark, tmp_path):
    write_token_files(make_docs_df(spark, []), str(tmp_path), WORDS, end_id=2)
    assert (
        collect_sorted_rows(read_index(spark, str(tmp_path)))
        == read_all(spark, tmp_path)
        == []
    )
