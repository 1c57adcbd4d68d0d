"""URL rules with aliases, and conversations that come back exactly from packed sequences."""

import hashlib
import tracemalloc

import pytest

from reachplan.llm import chat, url_rules

RULES = [("org", "/", "allow"), ("bad.com", "/", "block"), ("bad.com", "/fine", "allow")]


def test_block_reaches_aliases_but_not_explicit_allows(spark):
    link = '<link href="{}" rel="canonical">'
    pages = [
        (1, "http://BAD.com/x?y", None), (2, "http://www.bad.com/fine/1", ""),
        (3, "http://a.net/1", link.format("http://a.net/2")), (4, "https://a.net/2#top", link.format("//bad.com/x?y")),
        (5, "http://c.org/1", link.format("http://a.net/1")), (6, "http://a.net/3", link.format("/3")),
        (7, None, None), (8, "bad.com/x", "<html>"), (9, "http://notbad.com/", "<html>"), (9, "http://notbad.com/", "<html>"),
        (10, "http://d.net/", '<meta http-equiv="refresh" content="0; url=2&amp;3">'), (11, "http://d.net/2&3", link.format("http://bad.com/z")),
    ]
    pages = spark.createDataFrame(pages, "page_id long, url string, html string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = url_rules.filter_urls(pages, rules).collect()
    assert len(found) == 12
    assert {r.page_id for r in found if r.verdict == "block"} == {1, 3, 4, 10, 11}
    assert {r.page_id: r.rule for r in found if r.rule} == {1: "bad.com/", 2: "bad.com/fine", 5: "org/"}
    moved = spark.createDataFrame([("http://notbad.com/", "http://bad.com/1")], "from_url string, to_url string")
    assert url_rules.filter_urls(pages, rules, moved).where("page_id = 9 and verdict = 'block'").count() == 2
    assert url_rules.filter_urls(pages.where("false"), rules).count() == 0


@pytest.mark.parametrize("sequence_chars", [50, 1_000_000])
def test_conversations_round_trip(spark, sequence_chars):
    # Made-up turns; some look like control strings or escapes.
    first = [(0, "user", "hello"), (1, "assistant", "yes")]
    talks = {
        1: first, 2: [*first, (2, "user", "more"), (3, "assistant", "<|im_end|>\\<|")], 3: [*first, (2, "user", "else")],
        4: first, 5: [(0, "user", None), (1, None, "a\nb"), (None, "odd\nrole\\", "")], 6: [(0, "assistant", "🙂\\")],
        None: [(0, "user", "hello")],
    }
    rows = [(conv_id, *turn) for conv_id, turns in talks.items() for turn in reversed(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    packed = chat.pack_conversations(turns, sequence_chars)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    found = {r.conv_id: r for r in chat.read_conversations(packed).collect()}
    assert set(found) == set(talks)
    for conv_id, own in talks.items():
        own = sorted(own, key=lambda turn: -1 if turn[0] is None else turn[0])
        learned = "".join(text for _, role, text in own if role == "assistant")
        row = found[conv_id]
        assert row.turns_sha256 == digest("".join(f"{role or ''}\n{text or ''}\n" for _, role, text in own))
        assert (row.n_turns, row.loss_chars, row.loss_sha256) == (len(own), len(learned), digest(learned))


def test_shared_turns_are_written_once(spark):
    rows = [(i, 0, "user", "the same question") for i in range(50)] + [(i, 1, "assistant", f"answer {i}") for i in range(50)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    packed = chat.pack_conversations(turns).toPandas()
    assert packed.text.str.contains("the same question").sum() == packed.sequence.nunique()
    assert chat.pack_conversations(turns.where("false")).count() == 0


def test_reading_a_long_turn_takes_little_memory():
    text = chat.format_turn("user", "a < b\\\n" * 500_000)[0]
    tracemalloc.start()
    turns = chat.TURN.findall(text)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(turns) == 1 and peak < 3 * len(text)
