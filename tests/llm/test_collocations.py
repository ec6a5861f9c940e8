"""Frequent phrases and collocations against plain counting, on made-up texts."""

import re
from collections import Counter, defaultdict

import numpy as np

from dimloom.llm.collocations import _candidate_filter, count_phrases, frequent_phrases, phrase_hashes, rank_collocations

TABLE = "phrase int, text string, lang string, key string"  # two columns named like the operator's own


def count(rows):
    counts = defaultdict(Counter)
    for _, text, language, _ in rows:
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            counts["und" if language is None else language].update(" ".join(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
            counts["und" if language is None else language][None] += len(words)
    return counts


def ranked(counts, support, best):
    rows = []
    for language, found in counts.items():
        many = {p: a for p, a in found.items() if p is not None and " " in p and a >= support}
        for phrase, a in many.items():
            if any(100 * b >= 100 * a and len(q) > len(phrase) and f" {phrase} " in f" {q} " for q, b in many.items()):
                continue
            words = phrase.split(" ")
            cuts = []
            for k in range(1, len(words)):
                l, r = found[" ".join(words[:k])], found[" ".join(words[k:])]
                cuts.append((1000 * a * found[None] // (l * r), k, l, r))
            score, _, l, r = min(cuts)
            rows.append((language, -score, -a, phrase.encode(), phrase, a, l, r, found[None], score))
    rows.sort()
    place = Counter()
    for row in rows:
        place[row[0]] += 1
        if place[row[0]] <= best:
            yield (row[0], place[row[0]], *row[4:])


def made_up_rows():
    rng = np.random.default_rng(5)
    words = np.array(["the", "The", "of", "Ärger", "ärger", "x\x00y", "new", "york", "a", "b", " ", "end.", "so,", "tab\tbed", "line\nfeed", "  ", "q!", *[f"w{i}" for i in range(300)]])
    weights = np.r_[np.full(17, 12.0), np.ones(300)]
    texts = [" ".join(rng.choice(words, rng.integers(0, 60), p=weights / weights.sum())) for _ in range(400)]
    texts = [t + " New York City hall" * (i % 3) for i, t in enumerate(texts)]
    languages = ["en", "en", "de", None, ""]
    rows = [(i, t, languages[i % 5], "x") for i, t in enumerate(texts)]
    return [*rows, *rows[:40], (1, None, "en", None), (2, "", None, None), (3, " . ", "none", None), (4, "a b " * 20_000, "en", None)]


def test_mined_phrases_equal_plain_counts(spark):
    rows = made_up_rows()
    counts = count(rows)
    table = spark.createDataFrame(rows, TABLE).repartition(7)
    for support, shard_words in ((5, 500), (20, 3000), (20, 10**6)):
        found = frequent_phrases(table, support=support, shard_words=shard_words)
        got = {(r["lang"], r["phrase"]): r["n"] for r in found.collect()}
        assert got == {(lang, p): n for lang, c in counts.items() for p, n in c.items() if p is None or n >= support}
    best = [tuple(r) for r in rank_collocations(found, 30).collect()]
    assert sorted(best) == sorted(ranked(counts, 20, 30)) and len(best) > 30


def test_what_tasks_send_grows_no_faster_than_the_texts(spark):
    rng = np.random.default_rng(8)
    texts = [("en", " ".join(f"w{i}" for i in rng.integers(0, 300, 100))) for _ in range(1000)]
    sent = []
    for rows in (texts[:200], texts):
        table = spark.createDataFrame(rows, "lang string, text string").coalesce(1)
        words = count_phrases(table, range(1, 2), None, 10**6).where("phrase IS NOT NULL").select("key")
        sent.append(phrase_hashes(table, range(2, 3), _candidate_filter(words), 10**6).count())
    assert 0 < sent[0] < sent[1] <= 5 * sent[0]


def test_no_texts(spark):
    assert rank_collocations(frequent_phrases(spark.createDataFrame([], TABLE))).collect() == []


def test_scores_stay_exact_beyond_64_bits(spark):
    a, l, r, n = 10**14 + 1, 10**14 + 7, 10**14 + 9, 10**15 + 3
    rows = [("en", None, n), ("en", "a", l), ("en", "b", r), ("en", "a b", a)]
    row = rank_collocations(spark.createDataFrame(rows, "lang string, phrase string, n bigint")).first()
    assert row["score"] == 1000 * a * n // (l * r)
