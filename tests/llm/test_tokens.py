from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.samples import reference_token_ids, make_random_text
from tillbook.llm import tokens
from tillbook.llm.jobs import archive_encoding, training_encoding
from tillbook.llm.tokens import Encoding

# Inputs that could make a chunk boundary unsafe: whitespace variants, contractions, combining marks and special tokens.
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85    　.,!?;:'aZ7éΣİ́日\U0001f600",
    *[
        "  ",
        " a",
        "'s",
        "'ll",
        "word",
        "<|endoftext|>",
        "<|startoftext|>",
        tokens.SEPARATOR,
    ],
]


def encode_texts(encoding: Encoding, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoding.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.mark.parametrize("make_encoding", [training_encoding, archive_encoding])
def test_chunked_encoding_matches_full_text_encoding(make_encoding):
    encoding = make_encoding()
    tokenizer = Tokenizer.from_file(encoding.path)

    @settings(deadline=None, database=None, max_examples=500)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(),
            min_size=1,
            max_size=5,
        )
    )
    def assert_matches_reference(texts):
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, encoding.end_id]
            for text in texts
        ]
        assert encode_texts(encoding, texts) == expected

    assert_matches_reference()


def test_encoding_is_correct_after_full_cache_resets(monkeypatch, tmp_path):
    Tokenizer.from_file(archive_encoding().path).save(
        path := str(tmp_path / "copy.json")
    )
    monkeypatch.setattr(tokens, "CACHED_IDS", 500)
    monkeypatch.setattr(tokens, "CACHE_BITS", 6)
    encoding = Encoding(path, 0)
    texts = [make_random_text(60, seed % 3) for seed in range(8)]
    assert [encode_texts(encoding, [text])[0] for text in texts] == reference_token_ids(
        encoding, texts
    )


def test_falls_back_to_full_text_when_tokenizer_does_not_support_chunking(tmp_path):
    tokenizer = Tokenizer.from_file(archive_encoding().path)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(path := str(tmp_path / "prefixed.json"))
    encoding = Encoding(path, end_id=70_000)
    texts = ["Well, this.\nAnd that", ""]
    assert encoding.dtype.itemsize == 4
    assert encode_texts(encoding, texts) == reference_token_ids(encoding, texts)
