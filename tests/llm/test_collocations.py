"""Phrases against a count of all phrases in plain Python."""

import random
import re
from collections import Counter, defaultdict

from kwtally.llm import collocations as module
from kwtally.llm.collocations import collocations


def all_phrases(rows, top, min_count):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            found = re.findall("[^ \t]+", piece)
            words[lang or "und"] += len(found)
            for size in range(1, 5):
                counts[lang or "und"].update(zip(*(found[i:] for i in range(size))))
    result = []
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= min_count}
        longer = Counter()
        for p, a in frequent.items():
            for size in range(2, len(p)):
                for at in range(len(p) - size + 1):
                    longer[p[at : at + size]] = max(longer[p[at : at + size]], a)
        kept = []
        for p, a in frequent.items():
            if 100 * longer[p] < 80 * a:
                score, k = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(result)


def made_up(seed, rows):
    draw = random.Random(seed)
    names = ["new york", "New York City", "rio de janeiro", "of the", "city of the", "à la carte", "ab\tab  ab ab"]
    for _ in range(rows):
        lang = draw.choice(["en", "en", "fr", None])
        parts = [draw.choice(names) if draw.random() < 0.4 else draw.choice("abcdefgh") for _ in range(draw.randrange(60))]
        yield lang, "".join(p + draw.choice([" ", " ", " ", " ", ". ", "\n", "\x1c "]) for p in parts)


def test_equals_counting_everything(spark, monkeypatch):
    monkeypatch.setattr(module, "BYTES_AT_ONCE", 2000)
    rows = [*made_up(1, 300), ("fr", None), ("es", ""), ("und", "X y " * 20_000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, rank int")
    for top, spare in ((2000, 2), (15, 2), (6, 1)):
        monkeypatch.setattr(module, "SPARE", spare)
        found = sorted(tuple(r) for r in collocations(docs, top, 10).collect())
        assert found == all_phrases(rows, top, 10)


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
