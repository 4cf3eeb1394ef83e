"""Small tables for the corpus tests; all texts and credentials are made up."""

import random

WORDS = "the river runs past old mills and quiet towns where people keep small boats near wooden bridges every long summer day".split()


def passage(seed, length):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(60)) for _ in range(length))


def odd_documents():
    """Copies, near copies, shared lines, nulls, empty and very long texts."""
    texts = [None, "", "\n\n", "one", "a b c d", "A B  c\td", "Ünï😀 cödé " * 30, "x" * 5000, " ".join(["same"] * 400)]
    base = passage(1, 120)
    for i in range(12):
        words = base.split()
        words[i * 9] = f"changed{i}"
        texts.append(" ".join(words))
        texts.append(f"{passage(100 + i, 40)}\n  Shared NOTICE for all \n{passage(200 + i, 30)}")
    texts += [base, base, base.upper(), passage(9, 6000), f"{passage(7, 30)} {base[:300]}"]
    return [(i, text, [None, "en", "fr"][i % 3], ["a", "b", None, ""][i % 4]) for i, text in enumerate(texts)]


def frame(spark, rows=None):
    """The documents in several partitions, with an extra column whose name the operators use themselves."""
    rows = odd_documents() if rows is None else rows
    return spark.createDataFrame([(*row, 5) for row in rows], "doc_id long, text string, lang string, source string, size int").repartition(3)
