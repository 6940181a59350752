"""Tests that token IDs match the SentencePiece library and that encoding round-trips losslessly."""

from __future__ import annotations

import os
import random
from functools import cache
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from starloom.llm.pieces import DEFAULT_MODEL, Tokenizer
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import create_df, stored_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def model() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()


@pytest.fixture(scope="module")
def tokenizer(spark) -> Tokenizer:
    return Tokenizer(spark)


def encoded(spark, tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    encoded_df = documents(spark, list(enumerate(texts))).select(
        "doc_id", tokenizer.encode("text")
    )
    return [ids for _, ids in collect_sorted_rows(encoded_df)]


def test_bpe_token_ids_match_sentencepiece(spark, tokenizer, model, data_root):
    rng = random.Random(1)
    texts = [row["text"] for row in stored_rows(data_root / "sf0.001", "documents")]
    texts += [
        "".join(rng.choices("aaeb  \n.=-é語😀", k=length)) for length in range(300)
    ]
    texts += [
        Path(random.__file__).read_text(),
        " " * 53,
        "<s></s><unk><0x41>",
        "=" * 500,
    ]
    assert encoded(spark, tokenizer, texts) == SentencePieceProcessor(
        model_proto=model
    ).encode(texts)


def test_unigram_model_returns_highest_scoring_segmentation(spark, model, tmp_path):
    # Later protobuf fields override earlier ones, so appending these bytes sets the model type to unigram.
    (tmp_path / "unigram.model").write_bytes(model + b"\x12\x02\x18\x01")
    reference = SentencePieceProcessor(model_file=str(tmp_path / "unigram.model"))
    texts = [
        "unbelievably antidisestablishmentarian",
        "thethethe inginging",
        "a😀b strengths",
    ]
    texts += [generate_text(random.Random(seed), 8) for seed in range(100)]
    actual = encoded(spark, Tokenizer(spark, str(tmp_path / "unigram.model")), texts)
    assert actual != SentencePieceProcessor(model_proto=model).encode(texts)
    assert reference.decode(actual) == texts

    scores = {
        reference.id_to_piece(token_id): reference.get_score(token_id)
        for token_id in range(len(reference))
    }

    @cache
    def compute_best_score(suffix: str) -> float:
        piece_lengths = [
            length for length in range(1, len(suffix) + 1) if suffix[:length] in scores
        ]
        return max(
            (
                scores[suffix[:length]] + compute_best_score(suffix[length:])
                for length in piece_lengths
            ),
            default=0,
        )

    assert [sum(map(reference.get_score, ids)) for ids in actual] == [
        compute_best_score(f" {text}".replace(" ", "▁")) for text in texts
    ]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, [(1, None)], [(1, "")], []])
def test_encode_decode_round_trip(spark, tokenizer, rows):
    docs = documents(spark, rows)
    decoded_df = docs.select("doc_id", tokenizer.decode(tokenizer.encode("text")))
    assert collect_sorted_rows(decoded_df) == collect_sorted_rows(
        docs, "doc_id", "text"
    )
    encoded_df = docs.select(
        tokenizer.encode("text").alias("ids"),
        tokenizer.encode_checked("text").alias("checked"),
    )
    assert encoded_df.where(
        "checked.round_trip AND checked.token_ids <=> ids"
    ).count() == len(rows)


def test_decode_skips_control_tokens_and_replaces_invalid_utf8(spark, tokenizer):
    ids_df = create_df(spark, "ids ARRAY<INT>", [([1, 264, None, 3 + 0xFF, 2],)])
    assert collect_sorted_rows(ids_df.select(tokenizer.decode("ids"))) == [("a�",)]


def test_rejects_model_that_removes_whitespace(spark, model, tmp_path):
    (tmp_path / "lossy.model").write_bytes(model + b"\x1a\x02\x20\x01")
    with pytest.raises(ValueError, match="no normalisation"):
        Tokenizer(spark, str(tmp_path / "lossy.model"))
