"""Compression bands on texts made up for the tests."""

import base64
import random

import pyarrow as pa


def fits(*texts: bytes) -> list[bool]:
    from tessella.llm.quality import BANDS, _measure
    return _measure(pa.array([t.decode() for t in texts]), BANDS).field("in_band").to_pylist()


def words(size: int, vocabulary: int | None = None) -> bytes:
    """Random letters in words; with a vocabulary, frequent words come up as often as in prose."""
    rnd = random.Random(5)
    word = lambda: "".join(rnd.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(rnd.randint(2, 9)))
    known = [word() for _ in range(vocabulary or size)]
    picked = (known[int(len(known) ** rnd.random()) - 1] for _ in range(size)) if vocabulary else known
    return " ".join(picked).encode()[:size]


def test_incompressible_text_is_out_of_band():
    noise = base64.encodebytes(random.Random(5).randbytes(20_000))
    assert fits(*(noise[:size] for size in (1_100, 1_500, 4_096, 8_000, 20_000))) == [False] * 5
    assert fits(words(7_000), words(20_000)) == [False] * 2
    assert fits(*(words(size, 2_000) for size in (1_100, 1_500, 4_096, 8_000, 20_000))) == [True] * 5


def test_a_bad_stretch_at_the_end_is_measured():
    prose = words(8_192, 2_000)
    assert fits(prose, prose + b"=" * 4_095, prose[:4_075] + b"=" * 4_075, prose[:5_000]) == [True, False, False, True]
