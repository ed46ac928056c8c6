"""Reports that lead back to single dump lines: invalid bytes, and the sources of monologues."""

import os
import random
import tempfile

from soliloquy.plans import cleaning, dedup
from soliloquy.sources.dumps import DUMP_LINES_SCHEMA, invalid_lines, read_dump_files


def test_invalid_bytes_like_python(spark):
    rng = random.Random(3)
    # Made-up byte strings, deliberately corrupted.
    parts = [b"a", "ñ".encode(), "€".encode(), "😀".encode(), "�".encode(), b"\xf1", b"\xc0\x80", b"\xed\xa0\x80", b"\xf4\x90\x80\x80", b"\xe2\x82", b"\x80"]
    lines = [b"".join(rng.choices(parts, [9, 9, 9, 9, 9, 1, 1, 1, 1, 1, 1], k=rng.randrange(12))) for _ in range(2000)]
    lines += [b"x" * 200_000 + b"\xff", "ñ".encode() * 100_000]
    folder = tempfile.mkdtemp(prefix="bytes-")
    with open(f"{folder}/v2016-es.txt", "wb") as f:
        f.write(b"\n".join(lines))
    want = {}
    for at, line in enumerate(lines, 1):
        try:
            line.decode()
        except UnicodeDecodeError as error:
            want[at] = (at, error.start)
    found = invalid_lines(read_dump_files(spark, folder, check=False)).collect()
    assert {r.line_uid: (r.line_no, r.bad_byte) for r in found} == want and len(want) > 100


def test_monologue_across_subtitles(spark):
    root = tempfile.mkdtemp(prefix="lines-")
    texts = [(1, 1, "Hola"), (2, 2, ""), (3, 3, "Adiós - Sí"), (3, 3, "Adiós - Sí"), (4, 3, " -"), (5, 4, "No")]
    rows = [(uid, "v2016/mono/es.txt.gz", subtitle, text, None) for uid, subtitle, text in texts]
    spark.createDataFrame(rows, DUMP_LINES_SCHEMA).write.parquet(f"{root}/dump_lines.parquet")
    got = sorted(tuple(r) for r in cleaning.monologue_sources(spark, root, min_words=1).collect())
    assert got == [("subs-es-2016-line-0", 1, 3, 2, 2), ("subs-es-2016-line-1", 3, 3, 1, 1), ("subs-es-2016-line-2", 5, 5, 1, 1)]


def test_releases_without_files_give_an_empty_corpus(spark, data_root):
    out = tempfile.mkdtemp(prefix="no-files-")
    os.mkdir(f"{out}/dumps")
    assert dedup.curate(spark, os.path.join(data_root, "sf0.001"), f"{out}/run", dump_files=f"{out}/dumps", releases=2).count() == 0
