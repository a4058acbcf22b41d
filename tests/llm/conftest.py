"""Fixtures and odd rows shared by the corpus tests."""

from __future__ import annotations

import os

import pytest

# Made-up texts: null, empty, only white space, repeated, long, odd characters.
ODD_TEXTS = [None, "", " \t\n", "a", "one two three", "one two three", "Straße ÉTÉ ñandú", "x" * 3000,
             "line\r\nline\x0b\x0cend  ", "tab\tand no-break  space\x1cseparator \x1f!", "don't  stop!!!   now",
             "<|endoftext|> is text", "word " * 5000, "\U0001F600 emoji \U0001F600"]


@pytest.fixture(scope="session")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
