"""Tests that chunked tokenization matches the sentencepiece package regardless of chunk boundaries."""

from functools import cache
from itertools import pairwise
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpus
from tests.support.frames import values
from trastienda.llm import lattice
from trastienda.llm.queries import load_tokenizer
from trastienda.llm.tokenizing import decode, encode, encode_and_verify
from trastienda.llm.vocabulary import Vocabulary

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "\n",
        "a",
        "<s> is text </s> <0x41>",
        "tab\tnul\0end\r\n",
        "👩‍🚀 ﬁ ǅ 𝔘",
    ),
    *("a" * 301, "=" * 97, " " * 70 + "x" + " " * 33, "这是一个没有空格的句子。" * 9),
    "Donaudampfschifffahrtsgesellschaftskapitän überquert die Straße 1234567 mal.",
    "    def encode(self, text):\n        return [ids[p] for p in text]  # ok\n",
]
FRAGMENTS = st.sampled_from(
    [*"aeinrst =-.é梦👩", "the", "tion", "ing", "    ", "====", "ababab"]
)


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


def split_into_chunks(vocabulary: Vocabulary, text: str, chunk_size: int) -> pa.Array:
    """Split normalised text into chunks aligned to token boundaries, so each can be encoded separately."""
    bounds = [*range(0, len(text), chunk_size), len(text)]
    matrices = [
        lattice.compute_transfer_matrix(vocabulary, text, *chunk)
        for chunk in pairwise(bounds)
    ]
    boundary_states = zip(bounds, lattice.decode_boundary_states(matrices), strict=True)
    split_points = [
        offset - lattice.get_candidate_states(vocabulary, text, offset)[state][0]
        for offset, state in boundary_states
    ]
    return pa.array([text[start:end] for start, end in pairwise(split_points)])


@settings(deadline=None, database=None, derandomize=True, max_examples=150)
@given(
    text=st.lists(FRAGMENTS, min_size=1, max_size=25).map("".join),
    size=st.integers(1, 20),
)
def test_bpe_encoding_matches_sentencepiece_for_any_chunk_size(tokenizer, text, size):
    chunks = split_into_chunks(
        tokenizer.vocabulary, tokenizer.library.normalize(text), size
    )
    assert tokenizer.trace(chunks).flatten().to_pylist() == tokenizer.library.encode(
        text
    )


def test_encoding_of_random_piece_sequences_matches_sentencepiece(tokenizer):
    rng, processor = Random(1), tokenizer.library
    texts = [
        processor.decode(rng.choices(range(3, id_limit), k=6))
        for id_limit in (999, 32_000) * 4000
    ]
    token_ids = tokenizer.trace(pa.array(tokenizer.normalize(pa.array(texts))))
    assert token_ids.to_pylist() == processor.encode(texts)


@pytest.mark.parametrize("size", [1, 3, 7, 100])
def test_unigram_viterbi_path_has_highest_score(size):
    rng = Random(size)
    pieces = "a b c ▁ ▁a ▁▁ ab ba bc aab abab bbbbb cab".split()
    scores = {piece: -rng.uniform(1, 6) for piece in pieces}
    vocabulary = Vocabulary(dict(enumerate(scores.items())), bpe=False)
    decoder = lattice.ViterbiDecoder(vocabulary)

    @cache
    def compute_best_score(text: str) -> float:
        matching_pieces = filter(text.startswith, pieces)
        candidate_scores = (
            scores[piece] + compute_best_score(text[len(piece) :])
            for piece in matching_pieces
        )
        return max(candidate_scores, default=0.0)

    for _ in range(20):
        text = "".join(rng.choices("aaabbbc▁", k=40))
        path = (
            decoder.best_paths(split_into_chunks(vocabulary, text, size))
            .flatten()
            .to_pylist()
        )
        assert "".join(pieces[token_id] for token_id in path) == text
        assert sum(scores[pieces[token_id]] for token_id in path) == pytest.approx(
            compute_best_score(text)
        )


@pytest.mark.parametrize("chunk_size, long_words", [(13, 50), (1 << 15, 60_000)])
def test_document_encoding_matches_sentencepiece_and_round_trips(
    spark, tokenizer, chunk_size, long_words
):
    texts = [*EDGE_CASE_TEXTS, corpus.random_sentence(Random(2), long_words)]

    encoded_df = encode(corpus.make_documents(spark, texts), tokenizer, chunk_size)

    assert values(decode(encoded_df, tokenizer), "doc_id", "token_ids", "text") == [
        (n, tokenizer.library.encode(text or ""), text or "")
        for n, text in enumerate(texts)
    ]


@pytest.mark.parametrize("chunk_size", [13, 1 << 15])
def test_verification_flags_texts_that_fail_round_trip(spark, tokenizer, chunk_size):
    text_with_marker = f"a word mark {lattice.WORD_MARKER} comes back as a space"
    texts = [*EDGE_CASE_TEXTS, text_with_marker]
    docs = corpus.with_conflicting_columns(corpus.make_documents(spark, texts))

    verified_df = encode_and_verify(docs, tokenizer, chunk_size)

    assert values(verified_df, "doc_id", "token_ids", "round_trip") == [
        (n, tokenizer.library.encode(text or ""), text != text_with_marker)
        for n, text in enumerate(texts)
    ]
    corpus.assert_extra_columns_preserved(verified_df, "token_ids")


def test_encodes_each_row_independently_with_null_and_duplicate_ids(spark, tokenizer):
    rows = [
        (None, "a longer text"),
        (1, "a longer text"),
        (1, "a longer text"),
        (1, "another one"),
    ]
    rows += [(1, "hi"), (1, "hi")]

    encoded_df = encode(
        corpus.with_conflicting_columns(corpus.documents(spark, *rows)),
        tokenizer,
        chunk_size=5,
    )

    expected = [(*row, tokenizer.library.encode(row[1])) for row in rows]
    assert values(encoded_df, "doc_id", "text", "token_ids") == expected
    corpus.assert_extra_columns_preserved(encoded_df, "token_ids")


def test_decoding_skips_special_tokens_and_invalid_ids(spark, tokenizer):
    hello_ids = tokenizer.library.encode("Hello")
    token_id_lists = [
        None,
        [],
        [1, *hello_ids, None, -1, 10**6, 2],
        [tokenizer.library.piece_to_id("<0xFF>")],
    ]
    tokens_df = spark.createDataFrame(
        list(enumerate(token_id_lists)), "n int, token_ids array<int>"
    )
    assert values(decode(tokens_df, tokenizer), "n", "text") == [
        *enumerate(["", "", "Hello", "�"])
    ]


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert decode(encode(corpus.documents(spark), tokenizer), tokenizer).collect() == []
    assert encode_and_verify(corpus.documents(spark), tokenizer).collect() == []
