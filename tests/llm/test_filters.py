import hashlib
import random
import re

import numpy as np
import pytest

from hourlake.llm.decontaminate import contamination_report, drop_contaminated, find_benchmark_passages
from hourlake.llm.language_id import identify, keep_identified, train, train_on
from hourlake.llm.url_filter import judge_urls

from corpus import SCHEMA, documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def leaks(docs, items, length):
    out = {}
    for doc_id, text in docs:
        words, hit, found = split(text), set(), set()
        for item_id, item in items:
            own = split(item)
            size = min(length, len(own))
            grams = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
            at = [i for i in range(len(words) - size + 1) if grams and tuple(words[i:i + size]) in grams]
            hit |= {k for i in at for k in range(i, i + size)}
            found |= {str(item_id)} if at else set()
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out[doc_id] = (len(words), len(hit), len(found), digest, bool(hit))
    return out


@pytest.mark.parametrize("block_bytes", [8 << 20, 60])
def test_benchmark_passages(spark, block_bytes):
    rows = [(r[0], r[1]) for r in documents(3)]
    texts = [t for _, t in rows if t and 30 < len(t.split()) < 200]
    items = [(i, " ".join(t.split()[5:5 + n]).upper()) for i, (t, n) in enumerate(zip(texts, (3, 10, 17, 25, 12, 1)))]
    items += [(40, ""), (41, None), (42, "été, À la!"), (9, items[1][1]), (9, items[1][1])]
    docs, benchmark = spark.createDataFrame(rows, "doc_id long, text string").repartition(4), spark.createDataFrame(items, "item_id long, text string")
    expected = leaks(rows, items, 10)
    if block_bytes == 60:  # several passes add up to the same
        found = find_benchmark_passages(docs, benchmark, 10, block_bytes=block_bytes)
        assert {r.doc_id: (r.n_words, r.n_hit, len(r["items"])) for r in found.collect()} == {k: v[:3] for k, v in expected.items()}
    else:
        assert {r[0]: tuple(r[1:]) for r in contamination_report(docs, benchmark).collect()} == expected


def test_cutting_and_dropping_leaks(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    docs = spark.createDataFrame([(1, f"Before! {item.title()}; after.", "x"), (2, None, "y"), (3, "clean", None)], "doc_id long, text string, n_hit string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    cut = find_benchmark_passages(docs, benchmark, cut=True)
    assert [r.clean_text for r in cut.orderBy("doc_id").collect()] == ["Before! ; after.", None, "clean"]
    kept = drop_contaminated(docs, benchmark)
    assert sorted(map(tuple, kept.collect())) == [(2, None, "y"), (3, "clean", None)]
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 3


def made_up_language(rng, syllables, n):
    return " ".join("".join(rng.choice(syllables) for _ in range(rng.randrange(1, 4))) for _ in range(n))


def test_language_of_held_out_texts(spark):
    rng = random.Random(5)
    kinds = {"aa": ["ka", "to", "mi", "ra"], "bb": ["sch", "ung", "ei", "ch"], "cc": ["ão", "que", "ça", "em"]}
    rows = [(i, made_up_language(rng, kinds[lang], rng.randrange(3, 60)), lang) for i, lang in enumerate(sorted(kinds) * 60)]
    model = train_on(spark.createDataFrame(rows[:120], "doc_id long, text string, lang string"), rows=90, buckets=512)
    odd = [(900, None, None), (901, "", "aa"), (902, "12 $$ --", "aa"), (903, made_up_language(rng, kinds["bb"], 40_000), None)]
    docs = spark.createDataFrame(rows[120:] + odd, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in identify(docs, model).collect()}
    assert np.mean([found[i].lang_pred == lang for i, _, lang in rows[120:]]) > 0.97
    assert [(found[i].lang_pred, found[i].score, found[i].rejected) for i in (900, 901, 902)] == [("und", 0.0, True)] * 3
    assert found[903].lang_pred == "bb" and not found[903].rejected and 0 <= found[903].score <= 1
    kept = {r.doc_id for r in keep_identified(docs, model).collect()}
    assert kept >= {i for i, text, _ in rows[120:] if len(text.split()) > 5} and not kept & {900, 901, 902}


@pytest.mark.parametrize("learned", [["aa"], ["aa", "bb"], ["aa", "bb", "cc"]])
def test_rejects_languages_never_learned(spark, learned):
    rng = random.Random(6)
    kinds = {"aa": ["ka", "to", "mi", "ra"], "bb": ["sch", "ung", "ei", "ch"], "cc": ["ão", "que", "ça", "em"]}
    rows = [(i, made_up_language(rng, kinds[lang], rng.randrange(20, 60)), lang) for i, lang in enumerate(learned * 60)]
    model = train_on(spark.createDataFrame(rows, "doc_id long, text string, lang string"), buckets=512)
    other = [(1000 + i, made_up_language(rng, ["zul", "ngo", "kwe", "dli"], 40)) for i in range(30)]
    noise = [(2000 + i, made_up_language(rng, "abcdefghijklmnopqrstuvwxyz", 90)) for i in range(30)]
    docs = spark.createDataFrame([r[:2] for r in rows] + other + noise, "doc_id long, text string")
    rejected = {r.doc_id for r in identify(docs, model).collect() if r.rejected}
    assert rejected >= {i for i, _ in other + noise}
    assert len(rejected) - 60 <= 0.02 * len(rows)


def test_no_labelled_language(spark):
    docs = spark.createDataFrame([(1, "some text", None)], SCHEMA.rsplit(", source", 1)[0])
    assert train_on(docs) is None and train(np.zeros((0, 8)), []) is None
    assert [(r.lang_pred, r.rejected) for r in identify(docs, None).collect()] == [("und", True)]


def test_url_rules_and_model(spark):
    rules = [("allow", "org/"), ("block", "example.org/es/"), ("block", "spam.net/")]
    rows = [(1, "http://www.Example.ORG/es/1?q=/x"), (2, "https://example.org/en/"), (3, "http://org"), (4, None), (5, "no scheme/org/"),
            (6, "x://notexample.org/es/a#b?c"), (7, "http://a.org?u=http://spam.net/")]
    rows += [(100 + i, f"http://w{i}.org/page/{i}") for i in range(60)]
    rows += [(200 + i, f"http://s{i}.spam.net/buy-{i * 7919}-{i * 104729}?id={i * 7919}&ref={i}") for i in range(60)]
    rows += [(300 + i, f"http://t{i}.info/page/{i}") for i in range(9)] + [(400 + i, f"http://t{i}.info/buy-{i}77777-{i}123456?id={i}99&ref=3") for i in range(9)]
    found = {r.page_id: r for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}
    assert len(found) == len(rows)
    assert [(found[i].host, found[i].path, found[i].rule) for i in range(1, 8)] == [
        ("www.example.org", "/es/1", "example.org/es/"), ("example.org", "/en/", "org/"), ("org", "", None), ("", "", None), ("", "", None),
        ("notexample.org", "/es/a", "org/"), ("a.org", "", None)]
    assert found[1].verdict == "block" and found[2].verdict == "allow"
    assert all(found[300 + i].verdict == "allow" and found[400 + i].verdict == "block" for i in range(9))


def test_urls_without_both_labels(spark):
    pages = spark.createDataFrame([(1, "http://a.b/c", "x"), (2, None, None)], "page_id long, url string, rule string")
    assert {r.verdict for r in judge_urls(pages, []).collect()} == {"allow"}
    assert {r.verdict for r in judge_urls(pages, [("block", "b/")]).collect()} == {"block"}
    assert judge_urls(pages.limit(0), [("block", "b/")]).count() == 0


def test_language_training_stays_finite_on_texts_of_one_word():
    # Made-up shares: every text repeats one of three words.
    shares = np.zeros((300, 4096), dtype=np.float32)
    labels = ["abc"[i % 3] for i in range(300)]
    for i in range(300):
        shares[i, i % 3] = 1
    model = train(shares, labels)
    assert np.isfinite(model.weights).all()
    assert [model.languages[i] for i in (shares @ model.weights).argmax(axis=1)] == labels


def test_windows_of_a_large_benchmark_take_little_memory():
    import pickle

    from hourlake.llm.decontaminate import WindowSet

    rng = random.Random(8)
    texts = [" ".join(str(rng.randrange(10**5)) for _ in range(100)) for _ in range(3500)]  # about 2 MB
    windows = WindowSet(texts, [str(i) for i in range(len(texts))], 10)
    assert len(pickle.dumps(windows)) < 25 * sum(map(len, texts))
