import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import frame, odd_documents
from vibralert.llm import spelling

LOWER = {c: c + 32 for c in range(65, 91)}


def expected(counts, ratio=5):
    """Every word with its variants, by trying all edits."""
    letters = sorted({c for word in counts for c in word})
    near, form = {}, {}
    for word in counts:
        edits = {word[:i] + word[i + 1 :] for i in range(len(word))}
        edits |= {word[:i] + c + word[i + gone :] for i in range(len(word) + 1) for c in letters for gone in (0, 1)}
        near[word] = [other for other in edits if other in counts and other != word]
        best = min(near[word], key=lambda other: (-counts[other], other), default=None)
        form[word] = best if best and counts[best] >= ratio * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    return {(word, form[word], root(word), n, len(near[word]), counts.get(form[word])) for word, n in counts.items()}


def test_words_keep_all_latin_letters(spark):
    rows = frame(spark).select("doc_id", spelling.words_in(F.col("text")).alias("words")).collect()
    texts = {doc_id: text or "" for doc_id, text, *_ in odd_documents()}
    assert {row.doc_id: row.words for row in rows} == {
        i: [run.translate(LOWER) for run in re.findall("[A-Za-zÀ-ÿ]+", text)] for i, text in texts.items()}


def test_variants_match_all_edits(spark):
    draw = random.Random(4)
    counts = Counter({"aabbaabb": 500, "aabaabb": 60, "abaabb": 7, "bbbbbb": 40, "bbbbbbb": 40, "éaaaaa": 9, "aaaaaa": 45, "b" * 5: 90, "seldom": 4})
    while len(counts) < 400:  # few letters, so words have many near ones, ties and equal letters in a row
        counts["".join(draw.choice("abé") for _ in range(draw.randrange(6, 10)))] += draw.choice([5, 6, 30, 200, 1100])
    rows = [(word, 1) for word, n in counts.items() for _ in range(n)] + [(None, 1)] * 9 + [("", 1)] * 9 + [("two\nlines", 1)] * 9
    found = spelling.spelling_variants(spark.createDataFrame(rows, "word string, place int").repartition(5))
    wanted = {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}
    assert Counter(map(tuple, found.collect())) == Counter(expected(wanted))


def test_long_words_take_no_more_room(spark, monkeypatch):
    monkeypatch.setattr(spelling, "SLICE", 100)
    long = "".join(random.Random(1).choices("ab", k=3000))
    counts = {long: 60, long[:700] + long[701:]: 10, long[:-1] + "x": 5, long[1:]: 5, "a" * 64: 5, "a" * 65: 50, "a" * 66: 5}
    rows = [(word,) for word, n in counts.items() for _ in range(n)]
    found = {row.word: row for row in spelling.spelling_variants(spark.createDataFrame(rows, "word string")).collect()}
    assert {len(text) for some, *_ in spelling.rotations(long) for text in some} == {spelling.LONGEST // 2 + 16}
    assert [found[word].form for word in counts] == [None, long, long, long, "a" * 65, None, "a" * 65]
    assert [found[word].n_near for word in counts] == [3, 1, 1, 1, 1, 2, 1]


def test_no_words_and_bad_ratio(spark):
    none = spark.createDataFrame([], "word string")
    assert spelling.spelling_variants(none).count() == 0
    with pytest.raises(ValueError):
        spelling.spelling_variants(none, ratio=1)
