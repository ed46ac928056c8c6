"""Late lines: the refreshed table equals a new extraction, and every old turn is found in it."""

import random

from soliloquy.operators import turns as T
from soliloquy.plans import late_lines


def landed(draw, file, n):
    bits = ["a", "b c", "-", "- ", " ", "", "x-y", "-->", "\r", "é"]
    return [(file, uid, "".join(draw.choices(bits, k=draw.randrange(5)))) for uid in range(n)]


def first_characters(rows):
    """For each chunk with text, the place (line, column) of its first character, by plain reading."""
    found, chunk, seen = {}, 0, False
    for _, uid, text in sorted(rows, key=lambda r: r[1]):
        for column, letter in enumerate(text):
            if letter == "-":
                chunk, seen = chunk + 1, False
            elif not letter.isspace() and not seen:
                found[chunk], seen = (uid, column), True
    return found


def test_refreshed_turns_equal_a_new_extraction(spark):
    draw = random.Random(4)
    rows = {f"v{year}-es.txt": landed(draw, f"v{year}-es.txt", 400) for year in (2013, 2016, 2018)}
    late = {(r[0], r[1]) for file in ("v2013-es.txt", "v2016-es.txt") for r in rows[file] if draw.random() < 0.1 or r[1] > 390}
    every = [r for file in rows.values() for r in file]
    frame = lambda some: spark.createDataFrame(some, "source_file string, line_uid long, text string").repartition(3)
    lines, seen = frame(every + every[:50]), frame([r for r in every if (r[0], r[1]) not in late])
    published = late_lines.publish(seen).cache()
    got = late_lines.refresh(published, lines, spark.createDataFrame(sorted(late), "source_file string, line_uid long")).collect()
    columns = ["document_ref", "content", "metadata", "line_id", "file_name", "first_line_uid", "first_piece"]
    want = late_lines.publish(lines).select(*columns).collect()
    assert sorted(tuple(r)[:7] for r in got) == sorted(tuple(r) for r in want)

    old = {r.document_ref: r for r in published.collect()}
    expected = {}
    for file, some in rows.items():
        year, now = file[1:5], {place: chunk for chunk, place in first_characters(some).items()}
        holders, chunk = {}, 0
        for _, uid, text in some:
            for column, letter in enumerate(text):
                chunk += letter == "-"
                holders[uid, column] = chunk
        for chunk, place in first_characters([r for r in some if (r[0], r[1]) not in late]).items():
            expected[f"subs-es-{year}-line-{holders[place]}"] = f"subs-es-{year}-line-{chunk}"
    assert {r.document_ref: r.old_ref for r in got if r.old_ref} == expected and set(expected.values()) == set(old)
    for r in got:
        change = "new" if not r.old_ref else "changed" if old[r.old_ref].content != r.content else "moved" if r.old_ref != r.document_ref else "same"
        assert r.change == change
    assert {r.change for r in got if r.metadata.year == "2018"} == {"same"} and len({r.change for r in got}) == 4


def test_extraction_from_a_stored_index(spark):
    rows = landed(random.Random(5), "v2013-es.txt", 60)
    lines = spark.createDataFrame(rows, "source_file string, line_uid long, text string")
    plain, stored = (T.extract_turns(lines, index=index).collect() for index in (None, T.index_lines(lines)))
    assert sorted(plain) == sorted(stored)
