"""Documents that share passages, against all pairs compared by the textbook algorithm."""

import random
from itertools import combinations

import pytest

from soliloquy.operators.alignment import longest_alignments
from soliloquy.plans import versions

DUMP = "line_uid long, source_file string, subtitle_id long, text string"


def longest(a, b):
    """Length of the longest common subsequence, cell by cell."""
    above = [0] * (len(b) + 1)
    for x in a:
        row = [0]
        for at, y in enumerate(b):
            row.append(above[at] + 1 if x == y else max(above[at + 1], row[-1]))
        above = row
    return above[-1]


def films(seed):
    """Documents of three years with common passages, gaps, repeated lines and lines that all have."""
    draw = random.Random(seed)
    passages = [[f"frase {draw.randrange(40)} de la escena {p}" for _ in range(12)] for p in range(5)]
    documents = {}
    for year in ("2013", "2016", "2018"):
        for subtitle in range(8):
            lines = ["una línea que tienen todas"] * draw.randrange(4)
            for _ in range(draw.randrange(4)):
                lines += [x for x in draw.choice(passages) if draw.random() < 0.8]
                lines += [f"solo aquí se dice {draw.randrange(10**6)}"] * draw.randrange(3)
            lines += ["gracias por ver la serie"] * draw.randrange(3)
            documents[year, subtitle] = lines
    return documents


@pytest.mark.parametrize("seed, least", [(1, 3), (2, 6), (3, 1)])
def test_pairs_equal_brute_force(spark, tmp_path, seed, least):
    documents = films(seed)
    rows = [(at * 1000 + no, *key, text.encode()) for at, (key, lines) in enumerate(documents.items()) for no, text in enumerate(lines)]
    table = spark.createDataFrame(rows, "line_uid long, year string, subtitle_id long, text_key binary").repartition(5)
    text = {row[0]: row[3] for row in rows}
    found = {((r.year_a, r.subtitle_a), (r.year_b, r.subtitle_b)): r for r in versions.aligned_documents(table, str(tmp_path), least).collect()}
    want = {(a, b): longest(documents[a], documents[b]) for a, b in combinations(documents, 2) if a[0] < b[0]}
    want = {pair: n for pair, n in want.items() if n >= least}
    assert {pair: r.matched_lines for pair, r in found.items()} == want and len(want) > 10
    for (a, b), r in found.items():
        assert r.share == r.matched_lines / min(len(documents[a]), len(documents[b]))
        assert text[r.first_line_a] == text[r.first_line_b] and text[r.last_line_a] == text[r.last_line_b]
        # The reported ranges hold an alignment of the reported length.
        inside = [[text[i] for i in sorted(text) if lo <= i <= hi] for lo, hi in ((r.first_line_a, r.last_line_a), (r.first_line_b, r.last_line_b))]
        assert longest(*inside) == r.matched_lines


def test_noise_changes_no_alignment(spark, tmp_path):
    said = [f"esto es la frase número {n}" for n in range(12)]
    noisy = [x for n, line in enumerate(said) for x in (f"<i>{line.upper()}</i>", "", f"y una línea nueva {n}", "No.")]
    rows = [(n, "v2013/mono/es.txt.gz", 1, x) for n, x in enumerate(said)] + [(100 + n, "v2018-es.txt", 2, x) for n, x in enumerate(noisy)]
    rows += [(200 + n, "vNEW/mono/es.txt.gz", 3, x) for n, x in enumerate(said)] + [(300, "v2018-es.txt", 2, None)]
    lines = versions.compared_lines(spark.createDataFrame(rows + rows[:20], DUMP))
    (row,) = versions.aligned_documents(lines, f"{tmp_path}/a").collect()
    assert tuple(row) == ("2013", 1, "2018", 2, 12, 1.0, 0, 11, 100, 144)
    assert versions.aligned_documents(lines.limit(0), f"{tmp_path}/b").count() == 0


def test_no_line_is_matched_twice(spark):
    matches = spark.createDataFrame([("x", a, b) for a in range(3) for b in range(7)] + [("y", 5, 1), ("y", 6, 0)], "pair string, line_a long, line_b long")
    found = {r.pair: r.matched_lines for r in longest_alignments(matches, ["pair"]).collect()}
    assert found == {"x": 3, "y": 1}
