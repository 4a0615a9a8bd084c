"""Test BPE encoding and decoding against the tokenizers library and a naive BPE implementation."""

import json
import random
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm.bpe import END_ID, END_OF_TEXT, Decoder, Encoder, Vocabulary
from quayside.llm.merge_list import sufficient_lookahead
from tests.support import create_df

TEXT_FRAGMENTS = [
    "a",
    "th",
    "l",
    " ",
    "  ",
    "\n",
    "\t",
    "'",
    "'s",
    "'re",
    "'ll",
    "!",
    "==",
    "1",
    "٣",
    "é",
]
TEXT_FRAGMENTS += [
    "漢",
    " ",
    " ",
    "\x1c",
    "\x85",
    "😀",
    "́",
    "<|endoftext|>",
    "<|",
    "\x00",
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join) | st.text(
    max_size=20
)


@pytest.fixture(scope="module")
def vocabulary(tokenizer_file):
    return Vocabulary.from_file(tokenizer_file)


def encode_with_reference(tokenizer, texts) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def merged(text: bytes, merges) -> list[bytes]:
    tokens = [bytes([value]) for value in text]
    while candidates := [
        (merges.index(pair), i)
        for i, pair in enumerate(zip(tokens, tokens[1:]))
        if pair in merges
    ]:
        _, i = min(candidates)
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return tokens


@settings(deadline=None)
@given(st.lists(TEXTS, max_size=20))
def test_token_ids_match_reference(vocabulary, tokenizer, texts):
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == encode_with_reference(tokenizer, texts)


def test_unicode_tokenization_matches_reference(vocabulary, tokenizer):
    characters = [
        chr(code) for code in range(0, 0x32400, 7) if not 0xD800 <= code < 0xE000
    ]
    texts = [f"a{char}'s 1{char}{char}!  {char}" for char in characters]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == encode_with_reference(
        tokenizer, texts
    )


@settings(deadline=None, max_examples=50)
@given(st.lists(TEXTS, max_size=3), st.integers(1, 9))
def test_encoding_is_independent_of_chunk_boundaries(
    vocabulary, tokenizer, texts, chunk_size
):
    stream = b"".join(text.encode() + END_OF_TEXT for text in texts)
    encoder = Encoder(vocabulary)
    ids = [
        id_
        for i in range(0, len(stream), chunk_size)
        for id_ in encoder.feed(stream[i : i + chunk_size])
    ]
    assert ids == [
        id_
        for text_ids in encode_with_reference(tokenizer, texts)
        for id_ in (*text_ids, END_ID)
    ]


@pytest.mark.parametrize("alphabet", ["a", " ", "=-", "0", "etaoinshr", "ÃÂ漢"])
def test_long_word_is_encoded_with_bounded_buffer(vocabulary, tokenizer, alphabet):
    word = "".join(random.Random(0).choices(alphabet, k=20_001))
    stream = word.encode()
    encoder = Encoder(vocabulary)
    ids = []
    for offset in range(0, len(stream), 173):
        ids += encoder.feed(stream[offset : offset + 173]).tolist()
        assert len(encoder.held_back) < 3 * vocabulary.merges.lookahead
    assert [ids + encoder.feed(END_OF_TEXT).tolist()[:-1]] == encode_with_reference(
        tokenizer, [word]
    )


@pytest.mark.parametrize("seed", range(8))
def test_tokens_before_lookahead_window_are_stable(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b"]
    merges = []
    while len(merges) < 4:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens:
            tokens.append(left + right)
            merges.append((left, right))
    lookahead = sufficient_lookahead(merges)
    for text in map(bytes, product(b"ab", repeat=10)):
        full_tokens = merged(text, merges)
        for prefix_len in range(lookahead + 1, len(text)):
            prefix_tokens = merged(text[:prefix_len], merges)
            num_stable = sum(
                end <= prefix_len - lookahead
                for end in accumulate(map(len, prefix_tokens))
            )
            assert prefix_tokens[:num_stable] == full_tokens[:num_stable]


def test_merge_chain_requires_lookahead_of_chain_length():
    chain = [(b"d", b"e"), (b"c", b"d"), (b"b", b"c"), (b"a", b"b")]
    assert merged(b"abcd", chain)[0] != merged(b"abcde", chain)[0]
    assert (sufficient_lookahead(chain), sufficient_lookahead(chain[::-1])) == (4, 1)
    with pytest.raises(ValueError, match="used before"):
        sufficient_lookahead([(b"ab", b"c"), (b"a", b"b")])


@settings(deadline=None)
@given(st.lists(st.integers(0, 260) | st.integers(0, 50_300), max_size=20))
def test_incremental_decoding_matches_reference_on_invalid_utf8(
    vocabulary, tokenizer, ids
):
    decoder = Decoder(vocabulary)
    text = "".join(decoder.feed(np.array([id_])) for id_ in ids) + decoder.finish()
    assert text == tokenizer.decode(ids, skip_special_tokens=False)


def test_edge_case_rows_round_trip_without_truncation(
    codec, tokenizer, odd_documents, no_documents
):
    encoded = odd_documents.select("text", codec.encode().alias("ids"))
    texts, ids, decoded = zip(*encoded.select("*", codec.decode("ids")).collect())
    assert list(decoded) == [text or "" for text in texts]
    assert list(ids) == encode_with_reference(tokenizer, decoded)
    assert no_documents.select(codec.encode()).isEmpty()


def test_decode_skips_null_and_unknown_ids(spark, codec):
    df = create_df(
        spark, "ids array<int>", [(None,), ([],), ([64, None, -5, 10**6, 65],)]
    )
    assert df.select(codec.decode("ids")).collect() == [("",), ("",), ("ab",)]


def test_rejects_unsupported_tokenizer(tokenizer_file, tmp_path):
    spec = json.loads(tokenizer_file.read_text()) | {"normalizer": {"type": "NFC"}}
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="normalizer"):
        Vocabulary.from_file(tmp_path / "other.json")
