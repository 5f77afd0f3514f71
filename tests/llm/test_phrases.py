"""Phrase counts and scores against a plain Python count of every phrase."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from prodlytics.llm.phrases import collocations, pack_automaton, summed, unpack_automaton

SCHEMA = "text string, lang string, words string, n int"  # with names that the operator uses itself


def counted_phrases(docs, least, kept):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in docs:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for n in range(1, 5):
                counts[lang or "und"].update(zip(*(words[i:] for i in range(n))))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        longer = Counter()
        for p, a in candidates.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    longer[p[i:i + n]] = max(longer[p[i:i + n]], a)
        rows = []
        for p, a in candidates.items():
            if not 100 * longer[p] >= 80 * a:
                score, _, left, right = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, totals[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(rows)[:kept], 1)]
    return sorted(out)


def made_up_documents():
    rng = random.Random(3)
    usual = ["the", "The", "of", "naïve", "state", "new", "york", "city", "a.b", "x", "日本"]
    fixed = ["new york city hall", "once upon a time,", "Once Upon a Time", "the state of", "the the the the the"]
    docs = []
    for i in range(250):
        parts = [rng.choice(fixed) if rng.random() < 0.3 else rng.choice(usual) for _ in range(rng.randrange(60))]
        docs.append(("".join(p + rng.choice([" ", " ", " ", "\t", "  ", ". ", "\n", ";"]) for p in parts), rng.choice(["en", "en", "fr", None])))
    return docs + [("", "en"), (None, "fr"), (" . ,\n", "de"), ("rare words only", "es"), docs[0], docs[0]]


def test_phrases_match_a_plain_count(spark):
    docs = made_up_documents()
    frame = spark.createDataFrame([(*d, "x", 1) for d in docs], SCHEMA).repartition(5)
    for least, kept in ((10, 2000), (30, 7)):
        expected = counted_phrases(docs, least, kept)
        assert sorted(tuple(r) for r in collocations(spark, frame, least, kept).collect()) == expected
        assert {len(x[2].split()) for x in expected} == {2, 3, 4} or kept == 7


def test_no_documents(spark):
    assert collocations(spark, spark.createDataFrame([], SCHEMA)).count() == 0


def test_automata_keep_rows_and_sum_weights():
    rng = np.random.default_rng(2)
    for width in (2, 4):
        drawn = rng.integers(0, 4, (500, width)).astype(np.uint64)
        rows, weights = summed(drawn, np.ones(500, np.int64))
        assert Counter(map(tuple, drawn.tolist())) == dict(zip(map(tuple, rows.tolist()), weights.tolist()))
        again = unpack_automaton(pack_automaton(rows, weights), width)
        assert (again[0] == rows).all() and (again[1] == weights).all()
