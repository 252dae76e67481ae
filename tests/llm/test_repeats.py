import hashlib
import random
import re
from collections import defaultdict

import pytest

from hourlake.llm.line_dedup import dedupe_lines, drop_repeated_lines
from hourlake.llm.substring_dedup import remove_repeats, repeats_report

from corpus import SCHEMA, documents


def removed_words(rows, window):
    """Brute force: every window against every earlier one."""
    seen, split = defaultdict(list), {}
    for doc_id, text, *_ in sorted(rows):
        split[doc_id] = words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        for i in range(len(words) - window + 1):
            seen[tuple(words[i:i + window])].append((doc_id, i))
    gone = defaultdict(set)
    for places in seen.values():
        for doc_id, i in sorted(places)[1:]:
            gone[doc_id] |= set(range(i, i + window))
    return {d: (len(w), len(gone[d]), " ".join(x for i, x in enumerate(w) if i not in gone[d])) for d, w in split.items()}


@pytest.mark.parametrize("window", [20, 7])
def test_removes_words_of_earlier_windows(spark, window):
    rows = documents(5)
    found = remove_repeats(spark.createDataFrame(rows, SCHEMA).repartition(6), window)
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars", "n_words", "n_removed", "kept_text"]
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found.collect()} == removed_words(rows, window)


def test_report_digests_kept_words_and_keeps_odd_rows(spark):
    text = " ".join(str(i) for i in range(30))
    rows = [(None, "a\x0bb\x0c c\xa0d"), (4, None), (4, None), (6, text), (6, text), (7, "x " + text)]
    found = sorted(repeats_report(spark.createDataFrame(rows, "doc_id long, text string")).collect(), key=str)
    assert [(r[0], r[1], r[2]) for r in found] == [(4, 0, 0), (4, 0, 0), (6, 30, 0), (6, 30, 0), (7, 31, 30), (None, 3, 0)]
    assert found[-1][3] == hashlib.sha256("a b c\xa0d".encode()).hexdigest()
    assert repeats_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_repeated_line_chunks_go_after_their_first_place(spark):
    rng = random.Random(2)
    line = lambda: " ".join(str(rng.randrange(10**6)) for _ in range(5))
    passage = [line() for _ in range(30)]
    rows = [(i, "\n".join([line() for _ in range(rng.randrange(6))] + passage + [line() for _ in range(3)])) for i in range(12)]
    rows += [(50, None), (51, ""), (52, "\n\n"), (53, "alone"), (None, "first\n\nsecond\n")]
    found = {r.doc_id: r for r in dedupe_lines(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()}
    assert found[0].n_removed == 0
    for i, text in rows:
        if text is None or not 0 < (i or 0) < 12:
            assert found[i].kept_text == text and found[i].n_removed == 0
            continue
        kept, lines = found[i].kept_text.split("\n"), text.split("\n")
        assert found[i].n_lines == len(lines) and len(kept) == len(lines) - found[i].n_removed
        assert found[i].n_removed >= 10
        assert [x for x in lines if x not in passage] == [x for x in kept if x not in passage]


def test_blank_lines_make_no_difference_between_passages(spark):
    # Made-up passage; one copy has extra line breaks.
    passage = [f"made-up line {i}" for i in range(9)]
    rows = [(i, "\n".join(passage)) for i in range(4)] + [(4, "\n\n" + "\n\n\n".join(passage) + "\nown end")]
    found = {r.doc_id: (r.n_removed, r.kept_text) for r in dedupe_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {0: (0, rows[0][1]), 1: (9, ""), 2: (9, ""), 3: (9, ""), 4: (9, "own end")}


@pytest.mark.parametrize("length", [2, 3, 5, 8])
def test_short_shared_passages_go_whole(spark, length):
    # Made-up lines; each passage stands in two documents amid other lines.
    passages = [[f"shared {p} {i}" for i in range(length)] for p in range(20)]
    rows = [(i, "\n".join([f"before {i}"] * (i % 2) + passages[i % 20] + [f"after {i}"])) for i in range(40)]
    found = {r.doc_id: r for r in dedupe_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[i].n_removed for i in range(40)] == [0] * 20 + [length] * 20
    assert all(found[i].kept_text == "\n".join([f"before {i}"] * (i % 2) + [f"after {i}"]) for i in range(20, 40))


def passages_gone(rows):
    """Brute force: lines of each document inside a pair of neighbours that stands earlier, without overlap."""
    first, out = {}, {}
    for doc_id, text in sorted(rows):
        lines = [x for x in text.split("\n") if x]
        gone = set()
        for i, pair in enumerate(zip(lines, lines[1:])):
            place = first.setdefault(pair, (doc_id, i))
            if place[0] != doc_id or place[1] + 2 <= i:
                gone |= {i, i + 1}
        out[doc_id] = [x for i, x in enumerate(lines) if i not in gone]
    return out


def test_removed_lines_stand_in_earlier_passages(spark):
    rng = random.Random(11)
    rows = [(i, "\n".join(rng.choice("abcdefghijklmnop") * rng.randrange(1, 3) for _ in range(rng.randrange(1, 30)))) for i in range(60)]
    rows += [(100, "A\nA\nA\nB"), (101, "\n".join("XXXXXX")), (102, "Q\n\nR\nS\nQ\nR")]
    found = dedupe_lines(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()
    assert {r.doc_id: [x for x in r.kept_text.split("\n") if x] for r in found} == passages_gone(rows)


def test_whole_copies_go_and_columns_stay(spark):
    text = "\n".join(f"made-up line {i}" for i in range(40))
    rows = [(1, text, 5), (2, text, 6), (3, "one line", None), (3, "one line", None)]
    kept = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, n_lines int"))
    assert kept.columns == ["doc_id", "text", "n_lines"]
    found = sorted(map(tuple, kept.collect()), key=str)
    assert found[0] == rows[0] and found[-2:] == rows[2:]
    assert all(len(r[1].split("\n")) < 40 for r in found[1:])
