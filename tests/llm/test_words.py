import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from intentloop.llm.parts import TextParts
from intentloop.llm.words import tokenize_alphanumeric, tokenize_whitespace

TEXTS = st.lists(
    st.none() | st.text("aAbé😀 \t\n\x0b\x00\x1c.", max_size=40), max_size=6
)


@settings(deadline=None)
@given(TEXTS)
def test_word_hashes_are_consistent_and_collision_free(texts):
    expected = [
        re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        for text in texts
    ]
    words = tokenize_whitespace(pa.array(["skipped", *texts], pa.string())[1:])
    assert (words.offsets[1:] - words.offsets[:-1]).tolist() == list(map(len, expected))
    pairs = set(zip(sum(expected, []), words.hashes.tolist()))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_long_word_hashes_depend_on_chunk_order():
    words = tokenize_whitespace(
        pa.array(["--------aaaaaaaabbbbbbbb --------bbbbbbbbaaaaaaaa"])
    )
    assert words.hashes[0] != words.hashes[1]


def test_alphanumeric_tokenizer_ignores_case_and_punctuation():
    punctuated, plain = (
        tokenize_alphanumeric(pa.array([t])) for t in ("«Où»—IT’s 4.0!", "où it s 4 0")
    )
    assert punctuated.hashes.tolist() == plain.hashes.tolist()


@settings(deadline=None)
@given(TEXTS, st.booleans())
def test_joined_parts_reconstruct_original_texts(texts, should_split):
    parts = TextParts(
        pa.array(texts, pa.string()), np.ones(256, int) if should_split else None
    )
    ids = parts.joined(
        parts.encoded(lambda segments: [list(segment.encode()) for segment in segments])
    )
    assert [bytes(token_ids).decode() for token_ids in ids.to_pylist()] == [
        text or "" for text in texts
    ]
