"""Turn extraction on random files against a plain Python splitter of the whole content."""

import random

import pytest

from soliloquy.operators import turns as T

# Letters, spaces, tabs, no-break spaces, CRs and hyphens: every case the splitter and the
# line-end normalization distinguish.
ALPHABET = ["a", "b", "é", " ", " ", "\t", "\u00a0", "-", "-", "\r"]
FILES = {"v2013/mono/es.txt.gz": "2013", "v2016-es.txt": "2016"}


def _random_lines(rng):
    lines = []
    for _ in range(rng.randint(1, 60)):
        kind = rng.random()
        if kind < 0.1:
            lines.append("")
        elif kind < 0.15:
            lines.append("-")
        else:
            lines.append("".join(rng.choice(ALPHABET) for _ in range(rng.randint(1, 25))))
    if rng.random() < 0.5:
        lines = [line + "\r" for line in lines]
    return lines


def _expected(lines, year, delimiter):
    content = "\n".join(lines).replace("\r\n", "\n").replace("\r", "\n")
    if delimiter.startswith("\n"):
        # A dash opening the first line starts a turn as well.
        content = "\n" + content
    out = []
    for i, chunk in enumerate(content.split(delimiter)):
        text = chunk.strip()
        if text:
            out.append((f"subs-es-{year}-line-{i}", text, i))
    return out


@pytest.mark.parametrize("seed,delimiter", [(1, "-"), (2, "-"), (3, "-"), (4, "\n-"), (5, "\n-")])
def test_random_files_match_plain_split(spark, seed, delimiter):
    rng = random.Random(seed)
    rows, want = [], []
    for name, year in FILES.items():
        lines = _random_lines(rng)
        # Sparse, increasing line keys; some rows land twice and the order is shuffled.
        uid = rng.randint(0, 1000)
        for text in lines:
            rows.append((name, uid, text))
            if rng.random() < 0.1:
                rows.append((name, uid, text))
            uid += rng.randint(1, 5)
        want += _expected(lines, year, delimiter)
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "source_file string, line_uid long, text string").repartition(4)
    got = T.extract_turns(df, delimiter=delimiter, blocks=3).select("document_ref", "content", "line_id").collect()
    assert sorted(tuple(r) for r in got) == sorted(want)
