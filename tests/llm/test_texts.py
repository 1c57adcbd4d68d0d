"""Passages, leaks, languages, quality, language-model scores and mixing on small made-up texts."""

import math
from collections import Counter

import numpy as np
import pytest

from reachplan.llm import (
    decontamination,
    language,
    lm_scoring,
    mixing,
    quality,
    repeated_passages,
)

LETTERS = {"aa": "abcde", "bb": "vwxyz"}


def prose(seed: int, n: int, letters: str = "abcdefghij") -> list[str]:
    draw = np.random.default_rng(seed)
    return ["".join(draw.choice(list(letters), draw.integers(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts(spark):
    shared, other = prose(1, 60), prose(2, 300)
    rows = [
        (5, " ".join(prose(3, 40) + shared + prose(4, 30)), "s1"), (2, "  ".join(shared), "s1"),
        (7, "\n".join(other), None), (9, " ".join(other[:13]), "s2"), (8, None, "s2"), (1, "", "s3"),
        (9, " ".join(other[:13]), "s2"), (None, " ".join(shared[:20]), "s1"), (11, " ".join(other[:12]), "s3"),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def without_repeats(rows, window):
    first = {}
    number = lambda r: float("inf") if r.doc_id is None else r.doc_id
    runs = lambda words: [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
    for r in rows:
        for run in runs((r.text or "").split()):
            first[run] = min(first.get(run, number(r)), number(r))
    for r in rows:
        words = (r.text or "").split()
        gone = {i + k for i, run in enumerate(runs(words)) if first[run] < number(r) for k in range(window)}
        kept = [word for i, word in enumerate(words) if i not in gone]
        yield str(r.doc_id), len(words), len(gone), " ".join(kept)


@pytest.mark.parametrize("slot_chars", [200, 8_000_000])
def test_repeated_passages_go(texts, monkeypatch, slot_chars):
    monkeypatch.setattr(repeated_passages, "SLOT_CHARS", slot_chars)
    found = repeated_passages.remove_repeats(texts).collect()
    want = without_repeats(texts.collect(), repeated_passages.WINDOW)
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept_text) for r in found) == sorted(want)


def test_a_long_passage_is_sent_once():
    """A made-up line of 5,000 equal words: what is sent about its windows grows with it, not with its square."""
    passage = b" ".join([b"again"] * 5000)
    windows = {at: 7 for at in range(5000 - repeated_passages.WINDOW + 1)}
    rows = repeated_passages.named_once(passage, windows) + repeated_passages.named_once(b"other words", {3: 1})
    assert sum(len(text) for text, _, _ in rows) == len(passage) + len(b"other words")
    packed = repeated_passages.squeezed(*map(list, zip(*rows)))
    assert repeated_passages.known_windows([packed]) == {passage: list(windows.items()), b"other words": [(3, 1)]}


def test_passages_around_a_common_line_are_dealt_apart(spark, monkeypatch):
    line, copied = " ".join(prose(7, 15)), " ".join(prose(8, 20))
    rows = [(i - 20, " ".join(prose(100 + i, 30)) + f" {line} " + (copied if i % 9 == 0 else f"own{i} " * 5)) for i in range(60)]
    rows = spark.createDataFrame([*rows, (None, rows[3][1])], "doc_id long, text string")
    monkeypatch.setattr(repeated_passages, "MOST_PASSAGES", 5)
    monkeypatch.setattr(repeated_passages, "CELLS", 1 << 14)
    monkeypatch.setattr(repeated_passages, "SLOT_CHARS", 3000)
    crowded = repeated_passages.crowded_minimisers(rows.selectExpr("cast(text as binary) bytes"), 13)
    assert 0 < crowded.sum() < 20
    found = repeated_passages.remove_repeats(rows).collect()
    want = without_repeats(rows.collect(), repeated_passages.WINDOW)
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept_text) for r in found) == sorted(want)


def test_edited_benchmark_items_are_found(spark):
    items = [(i, " ".join(prose(100 + i, 20 + i))) for i in range(30)]
    benchmark = spark.createDataFrame([*items, (40, None), (41, ""), (None, "x y z")], "item_id long, text string")
    rows, draw = [], np.random.default_rng(0)
    for i, text in items:
        words = text.upper().split()
        for at in draw.choice(len(words), 2, replace=False):
            words[at] = "changed"
        rows.append((i, ", ".join(prose(200 + i, 50) + words + prose(300 + i, 50))))
        rows.append((100 + i, " ".join(prose(400 + i, 150))))
    docs = spark.createDataFrame([*rows, (500, None), (501, "")], "doc_id long, text string")
    found = decontamination.find_leaks(docs, benchmark).collect()
    assert all(r.doc_id == r.item_id and r.edits <= 2 for r in found) and len(found) >= 29
    assert decontamination.drop_leaks(docs, benchmark).count() == docs.count() - len(found)
    assert decontamination.find_leaks(docs, benchmark.where("false")).count() == 0


def test_item_inside_a_partly_quoted_longer_one_is_found(spark):
    passage = prose(900, 500)
    items = [(1, " ".join(passage)), (2, " ".join(passage[240:260]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame([(7, " ".join(passage[120:370]))], "doc_id long, text string")
    assert [tuple(r) for r in decontamination.find_leaks(docs, benchmark).collect()] == [(7, 2, 0)]


def test_edited_long_items_are_found_beside_short_ones():
    draw = np.random.default_rng(5)
    new = lambda n: draw.integers(1, 1 << 62, n).astype(np.uint64)
    short, long = [" ".join(prose(i, 4)) for i in range(400)], [" ".join(prose(1000 + i, 200)) for i in range(40)]
    index = decontamination.BenchmarkIndex.build(list(enumerate(short + long)))
    docs = []
    for i in range(400, 440):
        own = index.words[index.start[i] : index.start[i] + 200]
        words = np.r_[new(30), decontamination.edited(own, 36, draw), new(30)]
        docs.append((i, words))
    found = index.search(docs)
    assert sum(i in found[i] for i in range(400, 440)) >= 37


@pytest.mark.parametrize("width", [5, 12, 30, 80, 250, 700])
def test_recall_at_the_most_edits_for_each_length(width):
    draw = np.random.default_rng(width)
    new = lambda n: draw.integers(1, 1 << 62, n).astype(np.uint64)
    items = [" ".join(prose(1000 * width + i, width)) for i in range(60)]
    index = decontamination.BenchmarkIndex.build(list(enumerate(items)))
    docs, want = [], []
    for i in range(60):
        words = decontamination.edited(index.item(i), decontamination.allowed_edits(width), draw)
        docs.append((i, np.r_[new(40), words, new(40)]))
        want.append(decontamination.edit_distance(index.item(i), docs[-1][1]) <= decontamination.allowed_edits(width))
    found = index.search(docs)
    assert sum(i in found[i] for i in range(60)) >= 0.95 * sum(want)
    assert all(set(own) <= {doc} for doc, own in found.items())


def test_benchmark_in_many_blocks_gives_the_same(spark, monkeypatch):
    items = [(i, " ".join(prose(100 + i, 20))) for i in range(12)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame([(i, f"so {text} on") for i, text in items[:8]] + [(50, None)], "doc_id long, text string")
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 80)
    found = decontamination.find_leaks(docs, benchmark)
    assert sorted(map(tuple, found.collect())) == [(i, i, 0) for i in range(8)]
    assert [r.doc_id for r in decontamination.drop_leaks(docs, benchmark).collect()] == [50]


def test_edit_distance_to_a_part():
    item, text = np.array([1, 2, 3, 4], np.uint64), np.array([9, 1, 2, 8, 4, 9], np.uint64)
    assert decontamination.edit_distance(item, text) == 1


def test_best_path_equals_plain_viterbi():
    scores, penalty = np.random.default_rng(0).normal(size=(200, 3)) * 3, 5.0
    path = language.best_path(scores, np.array([0, 0, 200]), penalty)
    best = scores[0]
    for row in scores[1:]:
        best = np.maximum(best, best.max() - penalty) + row
    value = scores[np.arange(200), path].sum() - penalty * (np.diff(path) != 0).sum()
    assert value == pytest.approx(best.max())


def test_short_text_of_two_halves_is_split():
    scores = np.array([[2.0, -9.0, 0.0]] * 5 + [[-9.0, 2.0, 0.0]] * 5)
    assert language.best_path(scores, np.array([0, 10]), 12.0).tolist() == [0] * 5 + [1] * 5


def test_languages_and_mixed_texts(spark):
    rows = [(i, " ".join(prose(i, 50, LETTERS[lang])), lang) for i in range(20) for lang in LETTERS]
    model = language.fit_language_model(spark.createDataFrame(rows, "id int, text string, lang string"))
    halves = " ".join(prose(50, 40, LETTERS["aa"]) + prose(51, 60, LETTERS["bb"]))
    new = [(1, " ".join(prose(60, 9, LETTERS["aa"]))), (2, halves), (3, "12 — 34 %"), (4, None), (5, "")]
    found = language.identify_languages(spark.createDataFrame(new, "doc_id int, text string"), model).collect()
    assert [r.lang_pred for r in found] == ["aa", "bb", "und", "und", "und"]
    assert [tuple(s) for s in found[1].spans] == [(0, 40, "aa"), (40, 60, "bb")]


def test_rare_language_is_found_beside_a_large_one(spark):
    rows = [(" ".join(prose(i, 5000, LETTERS["aa"])), "aa") for i in range(20)]
    rows.append((" ".join(prose(30, 60, LETTERS["bb"])), "bb"))
    model = language.fit_language_model(spark.createDataFrame(rows, "text string, lang string"))
    new = spark.createDataFrame([(1, " ".join(prose(40, 50, LETTERS["bb"])))], "doc_id int, text string")
    assert [r.lang_pred for r in language.identify_languages(new, model).collect()] == ["bb"]


def test_texts_stay_when_no_language_is_known(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12", None), (3, None, None)], "doc_id int, text string, lang string")
    kept = language.keep_languages(docs, language.fit_language_model(docs)).collect()
    assert [r.doc_id for r in kept] == [1]


def test_mixed_and_foreign_texts_go(spark):
    rows = [(i, " ".join(prose(i, 50, LETTERS[lang])), lang) for i in range(20) for lang in LETTERS]
    model = language.fit_language_model(spark.createDataFrame(rows, "id int, text string, lang string"))
    part = lambda seed, lang, n=40: " ".join(prose(seed, n, LETTERS[lang]))
    new = [(1, part(70, "aa"), "x"), (2, part(71, "bb"), "y"), (3, part(72, "aa") + " " + part(73, "bb"), None), (4, None, None),
           (5, part(74, "aa", 80) + " " + part(75, "bb", 20), "z"), (6, "12 - 7", None)]
    docs = spark.createDataFrame(new, "doc_id int, text string, _found string")
    kept = lambda **how: sorted((r.doc_id, r._found) for r in language.keep_languages(docs, model, **how).collect())
    assert kept() == [(1, "x"), (2, "y"), (5, "z")]
    assert kept(languages=["aa"]) == [(1, "x"), (5, "z")] and kept(least_share=0.9) == [(1, "x"), (2, "y")]


def test_quality_is_learned(spark):
    good = [(i, " ".join(prose(i, 60)) + ".", 1) for i in range(150)]
    bad = [(i, " ".join(word + "!!" for word in prose(i, 60)), 0) for i in range(150, 300)]
    rows = spark.createDataFrame([*good, *bad, (900, None, None), (901, "", None)], "doc_id int, text string, quality int")
    labels = rows.where("doc_id % 2 = 0").select("doc_id", "quality")
    found = {r.doc_id: r.score for r in quality.score_quality(rows.select("doc_id", "text"), labels).collect()}
    assert all((found[i] > 0.7) == bool(label) for i, _, label in good + bad)
    assert 0 <= found[900] == found[901] <= 1
    none = quality.score_quality(rows.select("doc_id", "text"), labels.where("false")).collect()
    assert {r.score for r in none} == {0.5}


def test_target_like_texts_score_lower(spark):
    rows = [(i, " ".join(prose(i % 7, 80, LETTERS["aa" if i < 50 else "bb"]))) for i in range(100)]
    docs = spark.createDataFrame([*rows, (200, None), (201, "")], "doc_id long, text string")
    found = lm_scoring.score_texts(docs, docs.where("doc_id < 40").select("doc_id")).collect()
    score = {r.doc_id: r.score for r in found}
    assert max(score[i] for i in range(50)) < min(score[i] for i in range(50, 100))
    assert score[200] == score[201] == 0


def plain_losses(rows, target):
    """Both losses of each text from counts in dictionaries, made again for every text without it."""
    texts = {key: (text or "").lower().split() for key, text in rows}
    pairs_of = lambda words: zip(words, words[1:])
    count = lambda keys, of: Counter(gram for key in keys for gram in of(texts[key]))
    singles, whole = lambda words: words, {True: [k for k in texts if k in target], False: list(texts)}
    twice = [w for w, n in count(whole[True], singles).items() if n >= 2]
    size = {side: sum(len(texts[k]) for k in keys) for side, keys in whole.items()}
    for key, words in texts.items():
        means = []
        seen = count([k for k in whole[True] if k != key], singles)
        for side, keys in whole.items():
            scale = size[True] / size[side]
            single, pair = (count([k for k in keys if k != key], of) for of in (singles, pairs_of))
            other = sum(n for w, n in count(keys, singles).items() if w not in twice)
            loss, before = 0.0, None
            for word in words:
                known = seen[word] >= 2
                alone = ((single[word] if known else other) * scale + 1) / (size[True] + len(twice) + 1)
                history = single[before] * scale if before is not None and seen[before] >= 2 else 0
                both = min(pair[before, word] * scale, history) if known else 0
                loss, before = loss - math.log((both + 4 * alone) / (history + 4)), word
            means.append(loss / max(1, len(words)))
        yield key, len(words), *means


def test_losses_are_those_of_plain_models(spark):
    draw = np.random.default_rng(1)
    vocabulary = prose(1, 30)
    rows = [(i, " ".join(draw.choice(vocabulary, draw.integers(0, 40)))) for i in range(40)] + [(50, None), (51, "Once only")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = lm_scoring.score_texts(docs, docs.where("doc_id < 15").select("doc_id")).collect()
    want = {key: own for key, *own in plain_losses(rows, set(range(15)))}
    assert len(found) == len(want)
    for row in found:
        assert [row.n_words, row.target_loss, row.background_loss] == pytest.approx(want[row.doc_id])


def test_gibberish_is_far_from_the_target(spark):
    draw = np.random.default_rng(2)
    common, plain = prose(3, 400), prose(4, 400)
    text = lambda words: " ".join(draw.choice(words, 100))
    rows = [(i, text(common)) for i in range(60)] + [(i, text(common + plain)) for i in range(60, 180)]
    rows += [(i, " ".join(prose(1000 + i, 100, "abcdefghijklmnopqrstuvwxyz"))) for i in range(180, 190)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = lm_scoring.score_texts(docs, docs.where("doc_id < 50").select("doc_id")).orderBy("score").collect()
    assert {r.doc_id for r in found[-19:]} >= set(range(180, 190))
    assert {r.doc_id for r in found[:60]} == set(range(60))


def test_rare_pairs_count_in_a_corpus_with_millions_of_others(spark):
    word = "concat('w', pmod(xxhash64(id, i), 3000))"
    other = spark.range(1000, 1400).selectExpr(
        "id doc_id", f"concat_ws(' ', transform(sequence(1, 10000), i -> {word})) text"
    )
    words = [f"own{i}" for i in range(100)]
    rows = [(i, " ".join(words)) for i in range(3)] + [(3, " ".join(words[::-1]))]
    docs = other.union(spark.createDataFrame(rows, "doc_id long, text string"))
    found = lm_scoring.score_texts(docs, docs.select("doc_id")).where("doc_id < 4").collect()
    loss = {r.doc_id: r.target_loss for r in found}
    assert max(loss[i] for i in range(3)) < 2 and loss[3] > 12


def test_target_ids_too_many_to_send_give_the_same_scores(spark, monkeypatch):
    rows = [(i, " ".join(prose(i, 30))) for i in range(20)]
    docs = spark.createDataFrame([*rows, (3, "again"), (None, "no id")], "doc_id long, text string")
    target = docs.where("doc_id < 8 or doc_id is null").select("doc_id")
    sent = sorted(map(str, lm_scoring.score_texts(docs, target).collect()))
    monkeypatch.setattr(lm_scoring, "SENT_IDS", 0)
    assert sorted(map(str, lm_scoring.score_texts(docs, target).collect())) == sent


def test_mix_meets_targets(spark):
    rows = [(i, "word " * (1 + i % 17), f"s{i % 4}" if i % 4 else None) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix_sources(docs).toPandas()
    # s1, s2, s3 and null weigh 5, 2, 1 and 5; none is above its limit.
    total, sums = found["size"].sum(), found.groupby("target")["taken"].sum()
    assert {round(t / total * 13) for t in sums.index} == {5, 2, 1}
    assert (found["taken"] <= 3 * found["size"]).all()
    per_source = found.merge(docs.toPandas()[["doc_id", "source"]], on="doc_id").groupby("source", dropna=False)
    assert ((per_source["taken"].sum() - per_source["target"].first()).abs() <= 17).all()
    again = mixing.mix_sources(docs.repartition(5)).toPandas()
    assert sorted(zip(found.doc_id, found.copies)) == sorted(zip(again.doc_id, again.copies))
    assert mixing.mixed_documents(docs).count() == found.copies.sum()


def test_targets_stop_at_three_times_a_source(spark):
    rows = spark.createDataFrame([(1, "a " * 10, "a"), (2, "b " * 90, "b"), (3, None, "c")], "doc_id long, text string, source string")
    found = {r.doc_id: r.target for r in mixing.mix_sources(rows).collect()}
    assert found == {1: 30.0, 2: 70.0, 3: 0.0}


def test_odd_rows_and_empty_tables(texts):
    assert mixing.mix_sources(texts).count() == texts.count()
    none = texts.where("false")
    assert mixing.mix_sources(none).count() == repeated_passages.remove_repeats(none).count() == 0
