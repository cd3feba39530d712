"""Texts that the text-corpus tests share; all are made up."""

from __future__ import annotations

import os
import random
from pathlib import Path

# Python workers import the library from this checkout.
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [str(Path(__file__).resolve().parents[2]), os.environ.get("PYTHONPATH")]))

SCHEMA = "doc_id long, text string"
#: Texts that operators must survive: null, empty, blank, odd white space, one long word, many words.
ODD_TEXTS = [None, "", " \n\t ", "x", "é\x0bß\x0cñ", "　a\xa0b", "w" * 50_000, "long text " * 20_000, "\n\n\n", "😀 " * 30]


def make_words(seed: int, n: int, alphabet: str = "abcdefghij") -> list[str]:
    rnd = random.Random(seed)
    return ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(1, 6))) for _ in range(n)]


_ROWS = [(1000 + i, t) for i, t in enumerate(ODD_TEXTS)]
#: Every odd text, one of them under a repeated id, a repeated row, and rows without an id.
ODD_ROWS = [*_ROWS, _ROWS[3], (1003, "another text under a known id"), (None, "no id"), (None, None), (None, "no id")]
