"""Secret scans over every version of every file, with a ledger of what has been scanned.

A version's text is known by its content hash.  The ledger, a Parquet table, has a row for each
hash and scan: which rules (each with a version) were applied, and what they found.  A scan only
reads texts for which some rule is new, so copies, unchanged versions and earlier runs cost
nothing.  Findings are then joined back to all paths that ever held the text.

A ledger row is complete in itself: a scan that ends half-way leaves rows that the next one uses.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soliloquy.llm.tables import Stages, sized, sliced
from soliloquy.plans.stages import table_exists


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose group ``group`` has at least ``least`` characters.  A changed
    rule takes a new ``version``, so that old texts are scanned again for it alone."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


#: Values given to a name, access keys and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]+", 24),
)
#: Secrets with a form of their own: private keys, tokens of code hosts and chats, signed web
#: tokens, and passwords in addresses.
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[^-]+-----END [A-Z ]*PRIVATE KEY-----"),
    Rule("host_token", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{20,})"),
    Rule("web_token", r"\beyJ[\w-]{10,}\.eyJ[\w-]{10,}\.[\w-]{10,}"),
    Rule("address", r"\b[a-z][a-z0-9+.-]{1,20}://[^\s/:@]{1,99}:([^\s/:@]{1,99})@", 6, 1),
)

#: Unseen texts up to which their list is sent to every executor; a row takes some 300 bytes.
_SENT = 300_000
_LEDGER = "blob binary, rules array<string>, rule array<string>, start array<long>, stop array<long>"


def _scan(rules: Sequence[Rule]):
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compiled = {rule.key: (re.compile(rule.pattern), rule) for rule in rules}
        for batch in sliced(batches):
            rows = []
            for blob, text, pending in zip(batch.blob, batch.text, batch.pending):
                found = [
                    (key, match.start(), match.end())
                    for key in pending for match in compiled[key][0].finditer(text)
                    if match.end(compiled[key][1].group) - match.start(compiled[key][1].group) >= compiled[key][1].least
                ]
                rows.append((blob, list(pending), *([row[k] for row in found] for k in range(3))))
            yield pd.DataFrame(rows, columns=["blob", "rules", "rule", "start", "stop"])

    return scan


def scan_versions(versions: DataFrame, ledger: str, rules: Sequence[Rule] = RULES, path: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Find secrets in every version of every file.

    ``versions`` has a row for each version, named by the columns ``path`` (for example a path and a
    commit), with its ``text``.  ``ledger`` is the folder of the ledger, which is created or added
    to.  Returns, for each row, the columns ``path`` and findings: array<struct<start, rank, kind,
    stop>> in code points, by start, then place of the rule in ``rules``.  A null text counts as
    empty.  Equal rows are scanned as often as they occur but give the same findings once.
    """
    spark, keys = versions.sparkSession, [rule.key for rule in rules]
    stages = Stages(spark, "secret-scan")
    text = F.coalesce("text", F.lit(""))
    addressed = versions.select(*path, F.unhex(F.sha2(text, 256)).alias("blob"), text.alias("text"))
    paths = stages.save(addressed.drop("text"), "paths")

    # One place to read each text from; a hot text is combined before the shuffle.
    places = paths.groupBy("blob").agg(F.min(F.struct(*path)).alias("place"))
    pending = F.array(*map(F.lit, keys))
    if table_exists(spark, ledger):
        applied = spark.read.schema(_LEDGER).parquet(ledger).groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("applied"))
        places = places.join(applied, "blob", "left")
        pending = F.array_except(pending, F.coalesce("applied", F.array().cast("array<string>")))
    unseen = stages.save(places.select(F.col("blob").alias("of"), "place", pending.alias("pending")).where(F.size("pending") > 0), "unseen")
    here = F.struct(*path).eqNullSafe(F.col("place")) & (F.col("blob") == F.col("of"))
    found = addressed.join(sized(unseen, _SENT), here).select("blob", "text", "pending").mapInPandas(_scan(rules), _LEDGER)
    found.write.mode("append").parquet(ledger)

    rank = F.array_position(F.array(*map(F.lit, keys)), F.col("hit.rule")).cast("int")
    hits = (
        spark.read.schema(_LEDGER).parquet(ledger).where(F.size("rule") > 0)
        .select("blob", F.explode(F.arrays_zip("rule", "start", "stop")).alias("hit"))
        .where(F.col("hit.rule").isin(keys))
        .select("blob", F.struct(F.col("hit.start").alias("start"), rank.alias("rank"), F.substring_index("hit.rule", "@", 1).alias("kind"), F.col("hit.stop").alias("stop")).alias("hit"))
    )
    by_text = stages.save(hits.groupBy("blob").agg(F.array_sort(F.collect_set("hit")).alias("findings")), "findings")
    none = F.array().cast(by_text.schema["findings"].dataType)
    return paths.join(sized(by_text), "blob", "left").select(*path, F.coalesce("findings", none).alias("findings"))


def finding_digests(found: DataFrame) -> DataFrame:
    """``doc_id`` with the number of findings of each base rule, a hash of these findings, and all
    findings as text (kind:start:end, comma-joined)."""
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    of_kind = lambda kind: F.size(F.filter("findings", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("findings", lambda s: s["kind"].isin([rule.kind for rule in BASE_RULES]))
    return found.select("doc_id", *[of_kind(rule.kind) for rule in BASE_RULES], F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("findings")).alias("spans"))
