"""Word hashing against a plain regular expression."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tidewell.llm.words import hash_words, text_blocks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text: str | None) -> list[str]:
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text("aAbB1 .-éßИ\n　", max_size=12)), max_size=8), st.integers(1, 30))
def test_equal_words_have_equal_hashes(texts, block_bytes):
    seen = {}
    for block in text_blocks(pa.array(texts, pa.string()), block_bytes):
        words = hash_words(block)
        for i in range(block.rows):
            expected = plain_words(texts[block.first_row + i])
            hashes = words.hashes[words.first[i]:words.first[i + 1]].tolist()
            assert len(hashes) == len(expected)
            for word, value in zip(expected, hashes, strict=True):
                assert seen.setdefault(word, value) == value
    assert len(set(seen.values())) == len(seen)
