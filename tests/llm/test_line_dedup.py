import os
import random
import re
from itertools import combinations

from corpora import frame, prose
from pyspark.sql import functions as F
from tessera.llm import line_dedup
from tessera.llm.components import connected_groups


def plain(line):
    return " ".join(re.findall(r"[^\W_]+", line.lower()))


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        new = [i + 1]
        for j, y in enumerate(b):
            new.append(min(row[j] + (x != y), row[j + 1] + 1, new[-1] + 1))
        row = new
    return row[-1]


def long_line(seed, words=90):
    return prose(seed, words).replace("\n", " ")


def changed(line, at):
    words = line.split()
    words[at] = "qq"
    return " ".join(words)


def test_one_occurrence_of_each_group_stays(spark):
    base, rare = long_line(1), long_line(2)
    rows = [(5, f"{base}\n{rare}\n\n--"), (3, f"{long_line(3)}\n{base.upper()}!"), (7, f"{base}\n{base}"), (8, None), (9, ""), (10, "--\n--\n\n"),
            (11, "One, two"), (12, "one two!\nthree")] + [(100 + k, f"{base}\n{long_line(500 + k)}") for k in range(50)]
    got = {r.doc_id: (r.text, r.n_lines, r.n_removed_lines) for r in line_dedup.remove_repeated_lines(frame(spark, rows)).collect()}
    assert got[5] == (f"{rare}\n\n--", 4, 1) and got[3] == (rows[1][1], 2, 0) and got[7] == ("", 2, 2)
    assert got[8] == (None, 0, 0) and got[9] == ("", 1, 0) and got[10] == ("--\n--\n\n", 4, 0)
    assert got[11][0] == "One, two" and got[12][0] == "three"
    assert all(got[100 + k] == (long_line(500 + k), 2, 1) for k in range(50))


def test_edited_lines_are_found(spark):
    """Recall against plain edit distance: lines of 5 to 50 words with one word, or a tenth of them, replaced."""
    rng, pairs = random.Random(5), []
    vocabulary = long_line(900, 3000).split()
    for k in range(900):
        words = plain(long_line(2000 + k, rng.choice((5, 6, 8, 10, 15, 20, 30, 50)))).split()
        other = list(words)
        for at in rng.sample(range(len(words)), max(1, len(words) // 10 if k % 2 else 1)):
            other[at] = rng.choice(vocabulary).strip(".")
        a, b = " ".join(words), " ".join(other)
        if a != b and edit_distance(a, b) <= 0.2 * max(len(a), len(b)) + 1e-9:
            pairs.append((a, b))
    lines = frame(spark, [(2 * k + side, line) for k, pair in enumerate(pairs) for side, line in enumerate(pair)], "key long, line string")
    groups = {r.node: r.root for r in connected_groups(line_dedup.similar_lines(lines, 0.8), "a", "b").collect()}
    found = {len(pair[0].split()): [] for pair in pairs}
    for k, pair in enumerate(pairs):
        found[len(pair[0].split())].append(groups.get(2 * k, 2 * k) == groups.get(2 * k + 1, 2 * k + 1))
    assert len(pairs) > 700 and all(sum(hits) >= 0.9 * len(hits) for hits in found.values()), {n: sum(h) / len(h) for n, h in found.items()}


def test_similarity_equals_plain_edit_distance(spark):
    pairs = [("abcde", "abcdx"), ("abcde", "abcxy"), ("a", "b"), ("one two three", "one two four"), (long_line(1, 20), long_line(2, 20))]
    pairs += [(long_line(5, 30), changed(long_line(5, 30), k)) for k in range(5)]
    got = compared(spark, pairs)
    assert got == [edit_distance(a, b) <= 0.2 * max(len(a), len(b)) + 1e-9 for a, b in pairs]
    long = long_line(6, 5000)
    assert compared(spark, [(long, changed(long, 77)), (long, long_line(7, 5000)), (long, long[:100])]) == [True, False, False]


def compared(spark, pairs):
    rows = spark.createDataFrame([(k, *pair) for k, pair in enumerate(pairs)], "k int, line_a string, line_b string")
    return [r.same for r in rows.select("k", line_dedup.similar(0.8).alias("same")).orderBy("k").collect()]


def test_very_long_lines_are_compared_between_anchors(spark):
    line = plain(long_line(1, 20_000))
    edited = " ".join("qq" if at % 12 == 0 else word for at, word in enumerate(line.split()))
    pairs = spark.createDataFrame([(1, line, edited), (2, line, plain(long_line(2, 20_000)))], "pair int, line_a string, line_b string")
    assert {r.pair: r.found for r in pairs.select("pair", line_dedup.similar(0.8).alias("found")).collect()} == {1: True, 2: False}


def test_all_similar_lines_that_meet_are_connected(spark):
    families = [long_line(k, 40) for k in range(3)]
    texts = {n: plain(changed(changed(families[n % 3], n // 3), 39 - n // 6)) for n in range(30)}
    # The same words in another order: the same blocks, but lines of their own.
    texts |= {200 + n: " ".join(sorted(texts[n].split(), key=lambda word: word[::-1])) for n in range(8)}
    lines = frame(spark, list(texts.items()), "key long, line string")
    meetings = {}
    for r in line_dedup.line_meetings(lines).collect():
        meetings.setdefault(r.meeting, set()).add(r.key)
    root = {k: k for k in texts}
    for a, b in combinations(sorted(texts), 2):
        if root[a] != root[b] and any({a, b} <= keys for keys in meetings.values()):
            if edit_distance(texts[a], texts[b]) <= 0.2 * max(len(texts[a]), len(texts[b])) + 1e-9:
                low, high = sorted((root[a], root[b]))
                root = {k: low if r == high else r for k, r in root.items()}
    got = {r.node: r.root for r in connected_groups(line_dedup.similar_lines(lines, 0.8), "a", "b").collect()}
    assert {k: got.get(k, k) for k in texts} == root and len({root[n] for n in range(30)}) == 3


def test_repeated_ids_nulls_and_empty_tables(spark):
    rows = [(1, "a b\nc", 1, 2), (1, "a b\nc", 1, 2), (None, "a b", 3, 4), (2, "a b", 5, 6)]
    got = line_dedup.remove_repeated_lines(frame(spark, rows, "doc_id long, text string, id int, at int")).collect()
    assert sorted((r.doc_id or 0, r.text, r.id) for r in got) == [(0, "a b", 3), (1, "a b\nc", 1), (1, "a b\nc", 1), (2, "", 5)]
    assert line_dedup.remove_repeated_lines(frame(spark, [])).collect() == []


def test_no_line_of_the_tables_is_lost_altogether(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text").collect()
    got = {r.doc_id: r.text for r in line_dedup.run_line_dedup(spark, folder).collect()}
    left = [plain(line) for text in got.values() for line in text.split("\n") if plain(line)]
    before = [plain(line) for r in docs for line in r.text.split("\n") if plain(line)]
    assert len(left) == len(set(left)) and set(left) <= set(before)
    exact = len(before) - len(set(before))
    assert exact <= len(before) - len(left) < 2 * exact + 50


def test_long_stretches_without_anchors_are_compared(spark):
    line = " ".join("zyxw"[i % 4] * (2 + i % 5) for i in range(1500))
    pairs = spark.createDataFrame([(1, line, line[:3000] + "q" + line[3001:]), (2, line, "q" * len(line))], "id long, line_a string, line_b string")
    assert len(line) > 5000
    assert {r.id: r.similar for r in pairs.select("id", line_dedup.similar(0.8).alias("similar")).collect()} == {1: True, 2: False}


def test_a_passage_that_a_line_repeats_does_not_hide_a_single_edit(spark):
    passage, words = "a" + "z" * 22 + "e", "ate bone cat done " * 8
    line = f"{words[:18]}{passage} {words}{passage} dot"
    edited = line.replace("zz", "zq", 1)
    assert compared(spark, [(line, edited), (line, "bit " + edited), (line, line[::-1])]) == [True, True, False]


def test_edits_are_counted_exactly(spark):
    """Made-up texts of few letters, with spaces anywhere, up to a few edits apart."""
    rng, rows = random.Random(3), []
    for _ in range(3000):
        a = "".join(rng.choice("ab c") for _ in range(rng.randint(0, 14)))
        b = list(a)
        for _ in range(rng.randint(0, 5)):
            at = rng.randint(0, len(b))
            b[at:at + rng.randint(0, 1)] = rng.choice(["", "a", "c", " "])
        b, most = "".join(b), rng.randint(0, 6)
        rows.append((a, b, most, edit_distance(a, b) <= most))
    pairs = frame(spark, rows, "a string, b string, most int, within boolean")
    got = pairs.withColumn("got", line_dedup.within_edits(F.col("a"), F.col("b"), F.col("most"))).collect()
    assert {r.within for r in got} == {True, False} and len(got) == 3000
    assert [r for r in got if r.got != r.within] == []


def test_lines_are_compared_without_python_workers(spark, capsys):
    pairs = frame(spark, [("one two", "one too")], "line_a string, line_b string")
    pairs.where(line_dedup.similar(0.8)).explain()
    plan = capsys.readouterr().out
    assert "levenshtein" in plan and "Python" not in plan
