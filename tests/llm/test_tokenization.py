"""Tests that encoding with cached fragments yields the same token IDs as encoding the full text."""

import json
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallyhouse.errors import ConfigurationError
from tallyhouse.functions.text import WHITESPACE
from tallyhouse.llm import tokenization
from tallyhouse.llm.tokenization import Encoder, Vocabulary
from tests.llm.brute_force import encode_text
from tests.llm.corpus import EDGE_CASE_TEXTS

TEXT_FRAGMENTS = [
    *WHITESPACE,
    *"    \n\n..,,aZéß×à9'!İΣ日\u0301\u0958\x1c\x00\u200b\U0001f600",
    *["'s", "'ll", "word", "<|endoftext|>", "<|startoftext|>"],
]


def encode(encoder, texts):
    chunks = encoder.encode(pa.array(texts, pa.string()))
    return [
        ids[start:end].tolist()
        for _, ids, offsets in chunks
        for start, end in zip(offsets, offsets[1:])
    ]


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_fragment_encoding_matches_full_text_when_cache_overflows(monkeypatch, file):
    monkeypatch.setattr(tokenization, "_CHUNK_BYTES", 5000)
    monkeypatch.setattr(tokenization, "_REMEMBERED_BYTES", 20_000)
    monkeypatch.setattr(tokenization, "_HASH_CELLS", 500)
    rng = random.Random(1)
    vocabulary = Vocabulary.load(file, 7)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30))) for _ in range(6000)
    ]
    texts += [text for _, text in EDGE_CASE_TEXTS] + [None, ""]
    texts += [f"{chr(code)}a b{chr(code)}C {chr(code) * 2}" for code in range(0x250)]
    assert vocabulary.cuts_safely
    assert encode(Encoder(vocabulary), texts) == [
        encode_text(file, text, 7) for text in texts
    ]


@pytest.mark.parametrize("text", [None, "", " ", "a"])
def test_encodes_null_empty_and_single_character_texts(text):
    encoder = Vocabulary.load("word_bpe_49k.json", 7).encoder()
    assert (
        encode(encoder, [text] * 2) == [encode_text("word_bpe_49k.json", text, 7)] * 2
    )


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    config = json.loads(Vocabulary.load("byte_bpe_50k.json", 0).definition)
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    vocabulary = Vocabulary.load("other.json", 70_000, folder=str(tmp_path))
    text = "One, two.\nThree"
    expected_ids = Tokenizer.from_str(vocabulary.definition).encode(text).ids
    assert not vocabulary.cuts_safely and vocabulary.id_type == "<u4"
    assert encode(Encoder(vocabulary), [text]) == [[*expected_ids, 70_000]]


def test_special_tokens_can_be_encoded_as_plain_text():
    vocabulary = Vocabulary.load("byte_bpe_50k.json", 0, special_as_text=True)
    assert 50256 not in encode(Encoder(vocabulary), ["a <|endoftext|>"])[0]


def test_unset_tokenizer_dir_raises_configuration_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ConfigurationError, match="TOKENIZER_DIR"):
        Vocabulary.load("byte_bpe_50k.json", 0)
