"""Small made-up texts and plain reference calculations for the corpus tests."""

import random
import re

WORD = re.compile("[^\x20\x09-\x0d]+")


def prose(seed, words, vocabulary=400):
    """Made-up prose: ``words`` random words in sentences and lines."""
    rng = random.Random(seed)
    out = []
    for _ in range(words):
        k = int(vocabulary * rng.random() ** 2)
        out.append(f"{'bcdfghklmnprstvz'[k % 16]}{'aeiou'[k // 16 % 5]}{'lmnrst'[k // 80 % 6]}{'aeiou'[k // 5 % 5]}"
                   + rng.choice([" ", " ", " ", " ", ". ", ".\n"]))
    return "".join(out).strip()


def frame(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(rows, schema)
