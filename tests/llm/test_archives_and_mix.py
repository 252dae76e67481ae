import hashlib
import random

from pyspark.sql import functions as F

from hourlake.llm.source_mix import mix_sources, take_mix
from hourlake.llm.warc import archived_pages, read_records, write_archives


def test_archives_return_every_page(spark):
    same, small = "<p>é</p>" * 200, "<p>x</p>"
    pages = [(i, f"http://a/{i}", same) for i in (4, 9, 2)] + [(5, None, small), (6, "http://b\r\nX: y", small), (7, "u", None), (8, "", "\r\n\r\n" * 300),
             (11, "dup", "q" * 2000), (11, "dup", "q" * 2000), (None, "none", same), (12, "long", "z" * 3_000_000)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    found = sorted((tuple(r) for r in archived_pages(frame).collect()), key=str)
    expected = []
    for page_id, _, html in pages:
        data = (html or "").encode()
        revisit = html == same and page_id != 9
        expected.append((page_id, len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", 9 if revisit else None))
    assert found == sorted(expected, key=str)
    assert archived_pages(frame.limit(0)).count() == 0


def test_selected_records_and_index(spark):
    pages = spark.createDataFrame([(i, f"http://a/{i}", f"<p>{i}</p>") for i in range(300)], "page_id long, url string, html string")
    index = write_archives(pages)
    assert {"archive", "offset", "length", "url", "payload_digest"} <= set(index.columns)
    chosen = read_records(index.where(F.col("page_id") % 7 == 3)).collect()
    assert {(r.page_id, bytes(r.payload).decode()) for r in chosen} == {(i, f"<p>{i}</p>") for i in range(3, 300, 7)}


def expected_targets(sizes, weights=(5, 2, 1), share=1.5, most=2):
    """Share out the budget again and again until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, full = share * sum(sizes.values()), {}
    while True:
        open_ = [s for s in names if s not in full]
        part = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = [s for s in open_ if part[s] > most * sizes[s] + 1e-9]
        if not over:
            return full | part
        for s in over:
            full[s] = most * sizes[s]
            left -= full[s]


def test_mix_reaches_its_targets(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice(["big"] * 12 + ["é", "b", "a", "z", None]), " ".join("w" * rng.randrange(1, 60))) for i in range(14_000)]
    rows += [(20_000, "a", None), (20_001, "only empty", ""), (20_002, None, "\x0b \t")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(7)
    found = mix_sources(docs).collect()
    sizes = {}
    for _, source, text in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    targets, source_of, taken = expected_targets(sizes), {r[0]: r[1] for r in rows}, {}
    assert len(found) == len(rows)
    for r in found:
        source = source_of[r.doc_id]
        assert r.source_size == sizes[source] and abs(r.target - targets[source]) < 1e-6 * max(1, targets[source])
        assert r.taken in (0, r["size"], 2 * r["size"])
        taken[source] = taken.get(source, 0) + r.taken
    assert all(abs(taken[s] - targets[s]) <= 60 for s in sizes)
    assert sorted(found) == sorted(mix_sources(docs.repartition(3)).collect())


def test_taken_documents_keep_their_columns(spark):
    rows = [(1, "a", "one two three", 1), (1, "a", "one two three", 1), (None, None, "four five", 2), (3, "b", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, taken int")
    kept = take_mix(docs)
    assert kept.columns == [*docs.columns, "times"]
    assert {r.times for r in kept.collect()} <= {1, 2}
    assert take_mix(docs.limit(0)).count() == 0
