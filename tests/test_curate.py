"""The end-to-end run: stage tables, named restarts, errors."""

import os
import tempfile

import pytest

from soliloquy.plans import dedup, tables
from soliloquy.plans.stages import write_table


def test_curate_writes_every_stage(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="curate-")
    final = dedup.curate(spark, root, f"{out}/run")
    for stage in ("turns", "language_model", "monologues", "duplicate_ids", "final"):
        assert os.path.isdir(f"{out}/run/{stage}")
    assert final.count() <= spark.read.parquet(f"{out}/run/monologues").count()


def test_curate_starts_from_a_named_table(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="curate-saved-")
    saved = write_table(tables.saved_turns(spark, root), f"{out}/saved")
    final = dedup.curate(spark, root, f"{out}/run", start_from="turns", saved_table=f"{out}/saved")
    assert not os.path.exists(f"{out}/run/turns")
    refs = {r.document_ref for r in saved.select("document_ref").collect()}
    assert {r.document_ref for r in final.select("document_ref").collect()} <= refs


def test_curate_needs_a_named_table_and_a_free_output(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    with pytest.raises(ValueError):
        dedup.curate(spark, root, tempfile.mkdtemp(), start_from="monologues")
    out = tempfile.mkdtemp(prefix="curate-twice-")
    dedup.curate(spark, root, f"{out}/run")
    # A second run into the same folder fails instead of trusting the old tables.
    with pytest.raises(Exception):
        dedup.curate(spark, root, f"{out}/run")
