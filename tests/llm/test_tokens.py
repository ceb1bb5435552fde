"""Tests that word-by-word encoding produces the same token IDs as the underlying tokenizer."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from lowmark.llm import tokens
from lowmark.llm.tokens import WordEncoder, resolve_tokenizer_path
from tests.llm.support import EDGE_CASE_ROWS, texts

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000\u0301.,!#-'|aZ5éÉßİΣ語𠀀",
    *["  ", " ", " the", "'s", "'ll", "<|endoftext|>", "<|startoftext|>"],
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def pair(request) -> tuple[Tokenizer, WordEncoder]:
    tokenizer_json = resolve_tokenizer_path(request.param).read_text("utf-8")
    return Tokenizer.from_str(tokenizer_json), WordEncoder(tokenizer_json)


def assert_same_ids(
    tokenizer: Tokenizer, encoder: WordEncoder, values: list[str | None]
) -> None:
    actual = [
        np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts(*values))
    ]
    assert actual == [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in values
    ]


@settings(max_examples=600, deadline=None)
@given(
    values=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)
        | st.text()
        | st.none()
    )
)
def test_ids_match_tokenizer_for_arbitrary_text(pair, values):
    assert pair[1].by_word
    assert_same_ids(*pair, values)


def test_small_block_and_cache_sizes_do_not_change_ids(pair, monkeypatch):
    monkeypatch.setattr(tokens, "_BLOCK_BYTES", 20)
    monkeypatch.setattr(tokens, "_MEMORY_BYTES", 200)
    assert_same_ids(*pair, [text for _, text in EDGE_CASE_ROWS * 2])


def test_special_tokens_can_be_encoded_as_plain_text():
    tokenizer_json = resolve_tokenizer_path("byte_bpe_50k.json").read_text("utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    assert_same_ids(tokenizer, WordEncoder(tokenizer_json, True), ["a <|endoftext|> b"])


def test_falls_back_to_full_text_encoding_when_tokenizer_merges_across_words():
    tokenizer = Tokenizer(models.BPE({"a": 0, "Ġ": 1, "aĠ": 2}, [("a", "Ġ")]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=False
    )
    encoder = WordEncoder(tokenizer.to_str())
    assert not encoder.by_word
    assert_same_ids(tokenizer, encoder, ["a a a", None])
