"""Small made-up corpora with copies, near copies, shared passages and odd rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng: random.Random, n: int, vocabulary: int = 400) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def documents(seed: int = 1) -> list[tuple]:
    """(doc_id, text, lang, source, n_chars) rows, all made up for the tests."""
    rng = random.Random(seed)
    texts: list[str | None] = [None, "", "   \n\t ", "one", "two words", "Same Text here again", "same text  HERE again"]
    passage, base = words(rng, 45), words(rng, 120)
    for _ in range(25):
        texts.append(" ".join(words(rng, rng.randrange(1, 160))))
    for _ in range(12):  # near copies
        copy = list(base)
        for _ in range(rng.randrange(0, 5)):
            copy[rng.randrange(len(copy))] = f"x{rng.randrange(1000)}"
        texts.append(" ".join(copy))
    for _ in range(8):  # a shared passage amid other words
        texts.append(" ".join(words(rng, rng.randrange(0, 30)) + passage + words(rng, rng.randrange(0, 30))))
    texts += [" ".join(base)] * 5 + ["again and " * 60, "Été à la plage sous le soleil " * 9]
    texts.append(" ".join(words(rng, 30_000)))
    rng.shuffle(texts)
    return [(i * 3 + 1, t, rng.choice(["en", "fr", None]), rng.choice(["a", "b", None]), len(t or "")) for i, t in enumerate(texts)]
