import math
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from eventlens.llm import queries, segment_cache
from eventlens.llm.trie import DoubleArrayTrie
from eventlens.llm.unigram import DEFAULT_MODEL, UnigramModel, decode_ids, encode_texts
from eventlens.llm.vocabularies import read_vocabulary


@pytest.fixture(scope="module")
def model() -> UnigramModel:
    return UnigramModel.from_file()


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_proto=read_vocabulary(None, DEFAULT_MODEL)
    )


def encode(model, *texts) -> list[list[int]]:
    return model.encoder()(pa.array(texts, pa.string())).to_lists().to_pylist()


@given(st.sets(st.binary(min_size=1, max_size=3), max_size=40), st.data())
def test_trie_finds_every_key_at_every_position(keys, data):
    entries = {key: index for index, key in enumerate(sorted(keys))}
    text = b"".join(
        data.draw(st.lists(st.sampled_from([b"\0", b"\xff", *entries]), max_size=8))
    )
    starts = np.arange(len(text))
    limits = np.full(len(text), len(text))
    matches = DoubleArrayTrie(entries).prefixes(
        np.frombuffer(text, np.uint8), starts, limits
    )
    actual = {
        (pos, n, value)
        for n, hits, values in matches
        for pos, value in zip(hits, values)
    }
    assert actual == {
        (pos, len(key), n)
        for pos in starts
        for key, n in entries.items()
        if text.startswith(key, pos)
    }


def test_encoder_selects_highest_scoring_segmentation():
    rng = random.Random(1)
    texts = ["".join(rng.choices("ab ", k=rng.randint(1, 9))) for _ in range(200)]
    pieces = sorted(
        {"a", "b", "▁", *(text[:4].replace(" ", "▁") for text in texts[:40])}
    )
    scores = {piece: -rng.randint(1, 40) / 8 for piece in pieces}
    model = UnigramModel(
        {piece: (n + 1, scores[piece]) for n, piece in enumerate(pieces)}
    )

    def best_score(text: str) -> float:
        candidates = (
            scores[p] + best_score(text[len(p) :]) for p in pieces if text.startswith(p)
        )
        return max(candidates, default=0)

    for text, ids in zip(texts, encode(model, *texts)):
        normalized = f" {text}".replace(" ", "▁")
        assert "".join(pieces[id_ - 1] for id_ in ids) == normalized
        assert sum(scores[pieces[id_ - 1]] for id_ in ids) == best_score(normalized)


def test_ties_prefer_longer_last_piece_and_unknown_characters_map_to_unk_id():
    model = UnigramModel({"a": (1, -1.0), "aa": (2, -1.5)}, leading_marker=False)
    assert encode(model, "aaa", "aéa", None) == [[1, 2], [1, 0, 1], []]


def test_scores_match_reference_unigram_encoder(model, library, sample_texts):
    first_id = library.piece_to_id("<0xFF>") + 1
    vocab_size = library.get_piece_size()
    total = sum(1 / rank for rank in range(1, vocab_size - first_id + 1))
    scores = [-40.0] * first_id + [
        -math.log(rank * total) for rank in range(1, vocab_size - first_id + 1)
    ]
    pieces = [(library.id_to_piece(id_), score) for id_, score in enumerate(scores)]
    reference = tokenizers.models.Unigram(pieces, unk_id=0, byte_fallback=True)

    for text, ids in zip(sample_texts.values(), encode(model, *sample_texts.values())):
        expected = sum(
            scores[token.id]
            for token in reference.tokenize(f" {text}".replace(" ", "▁"))
        )
        assert sum(scores[id_] for id_ in ids) == pytest.approx(expected)
        assert library.decode(ids) == text


@settings(deadline=None)
@given(st.lists(st.text() | st.text(" ▁\n<0x41>s/😀"), max_size=4))
def test_arbitrary_text_round_trips(model, texts):
    ids = pa.array(encode(model, *texts), pa.list_(pa.int32()))
    assert model.decode(ids).to_pylist() == texts


def test_full_segment_cache_does_not_affect_results(model, monkeypatch):
    texts = ["one two three", "four one five", "two six one"]
    expected = encode(model, *texts)
    monkeypatch.setattr(segment_cache, "MAX_SEGMENTS", 3)
    encoder = model.encoder()
    assert [encoder(pa.array([text])).values.tolist() for text in texts] == expected


def test_edge_case_rows_round_trip(model, odd_documents):
    rows = decode_ids(encode_texts(odd_documents, model), model, "decoded").collect()
    assert len(rows) == odd_documents.count()
    assert all(row.decoded == (row.text or "") and row.key == "extra" for row in rows)
    assert all(row.n_tokens == len(row.token_ids) for row in rows)
    assert {row.doc_id for row in rows if row.n_byte_tokens} == {5, 6}
    assert (
        decode_ids(encode_texts(odd_documents.limit(0), model), model).collect() == []
    )


def test_replaces_invalid_utf8_bytes(model, table):
    # Synthetic text containing an invalid UTF-8 byte.
    invalid_df = table("text binary", (b"a\xffb",)).selectExpr("cast(text as string)")
    assert decode_ids(encode_texts(invalid_df, model), model).first().text == "a\ufffdb"


def test_decode_handles_null_special_and_invalid_ids(model, library, table):
    word_id = library.piece_to_id("▁the")
    invalid_byte_id = library.piece_to_id("<0xFF>")
    id_lists = [
        None,
        [1, word_id, word_id, 2],
        [word_id, None, 10**6],
        [invalid_byte_id],
    ]
    tokens_df = table("n int, token_ids array<int>", *enumerate(id_lists))
    texts = [row.text for row in decode_ids(tokens_df, model).orderBy("n").collect()]
    assert texts == ["", "the the", "the ⁇  ⁇ ", "\ufffd"]


def test_unigram_tokens_query_round_trips_all_sample_documents(
    spark, sample_dir, sample_texts
):
    rows = queries.unigram_tokens(spark, sample_dir)["doc_id", "round_trip"].collect()
    assert dict(rows) == dict.fromkeys(sample_texts, True)
