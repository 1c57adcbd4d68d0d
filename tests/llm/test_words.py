"""Words of whole texts, their hashes, and very long texts."""

import random
import resource

import numpy as np
import pyarrow as pa

from reachplan.llm import text


def test_hashes_do_not_depend_on_place_or_slices(monkeypatch):
    draw = random.Random(1)
    words = [draw.choice("abcd") * draw.randrange(1, 40) for _ in range(5000)]
    column = pa.array([" ".join(words), None, " ".join(words[::-1])])
    [block] = text.word_blocks(column)
    whole = block.hashes()
    monkeypatch.setattr(text, "SLICE", 100)
    assert (block.hashes() == whole).all() and (whole[:5000] == whole[:4999:-1]).all()
    assert len(np.unique(whole)) == len(set(words))


def test_a_very_long_text_takes_little_memory():
    column = pa.array(["word and " * 6_000_000])
    [block] = text.word_blocks(column)
    before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
    assert len(np.unique(block.hashes())) == 2
    assert resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before < 400_000
