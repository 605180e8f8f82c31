import os
import zlib

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from eventlens.llm import queries, token_files
from eventlens.llm.bpe import DEFAULT_FILE, Tokenizer
from eventlens.llm.token_files import SequenceReader, read_documents, write_token_files
from eventlens.llm.vocabularies import TOKENIZER_DIR_ENV_VAR, read_vocabulary
from tests.llm.corpus import EDGE_CASE_ROWS, prose

TEXT_FRAGMENTS = [
    *" \n\t\x1c\x85\u00a0\u2003\u3000'.,|é1ast",
    "  ",
    "'ll",
    "<|endoftext|>",
    "😀",
    "—",
]


@pytest.fixture(scope="module")
def ids_of():
    reference = tokenizers.Tokenizer.from_buffer(read_vocabulary(None, DEFAULT_FILE))
    return lambda text: reference.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encode(tokenizer):
    return tokenizer.encoder()


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encode, ids_of, texts):
    assert encode(pa.array(texts, pa.string())).to_lists().to_pylist() == list(
        map(ids_of, texts)
    )


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], "word_bpe_49k.json")
    text = "It's  a Test."
    expected = (
        tokenizers.Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    )
    assert (
        Tokenizer.from_file(path).encoder()(pa.array([text])).values.tolist()
        == expected
    )


def test_packed_documents_query_matches_reference(
    spark, sample_dir, sample_texts, ids_of
):
    expected, offset = [], 0
    for doc_id, text in sorted(sample_texts.items()):
        ids = [*ids_of(text), 2]
        packed = b"".join(id_.to_bytes(4, "little") for id_ in ids)
        expected.append((doc_id, offset, len(ids), zlib.crc32(packed)))
        offset += len(ids)
    assert sorted(queries.packed_documents(spark, sample_dir).collect()) == expected


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_edge_case_rows_round_trip(
    spark, odd_documents, tokenizer, ids_of, tmp_path, monkeypatch, end_id
):
    monkeypatch.setattr(token_files, "BATCH_TOKENS", 4096)
    path = str(tmp_path / "token files")
    options = {"end_id": end_id, "sequence_length": 512, "file_tokens": 300}
    write_token_files(odd_documents, path, tokenizer, **options)

    rows = read_documents(spark, path).orderBy("start").collect()
    expected = [
        (doc_id, [*ids_of(text), end_id]) for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert sorted(((r.doc_id, r.token_ids) for r in rows), key=str) == sorted(
        expected, key=str
    )
    assert [row.doc_id for row in rows] == [
        None,
        *sorted(row.doc_id for row in rows[1:]),
    ]

    sequences = list(SequenceReader(path))
    assert {(len(ids), len(mask)) for ids, mask in sequences} == {(512, 512)}
    stream = [id_ for ids, mask in sequences for id_ in ids.filter(mask).to_pylist()]
    assert all(
        stream[row.start : row.start + row.n_tokens] == row.token_ids for row in rows
    )


def test_random_access_is_zero_copy(documents, tokenizer, tmp_path):
    write_token_files(documents(prose(1, 5000)), str(tmp_path), tokenizer, end_id=2)
    reader = SequenceReader(str(tmp_path))
    allocated_before = pa.total_allocated_bytes()
    ids, mask = reader[3]
    assert pa.total_allocated_bytes() <= allocated_before
    assert (
        not ids.buffers()[1].is_mutable
        and mask.true_count == len(ids.to_numpy()) == 2048
    )


def test_ignores_files_not_in_manifest_and_rejects_overwrite(
    spark, documents, tokenizer, tmp_path
):
    write_token_files(documents("one", "two"), str(tmp_path), tokenizer, end_id=2)
    (tmp_path / "data" / "tokens-000000-0000-lost.arrows").write_bytes(
        b"made-up leftovers"
    )
    assert read_documents(spark, str(tmp_path)).count() == 2
    with pytest.raises(FileExistsError):
        write_token_files(documents("three"), str(tmp_path), tokenizer, end_id=2)


def test_empty_input_writes_empty_dataset(spark, documents, tokenizer, tmp_path):
    write_token_files(documents(), str(tmp_path), tokenizer, end_id=2)
    assert read_documents(spark, str(tmp_path)).collect() == []
    assert len(SequenceReader(str(tmp_path))) == 0
