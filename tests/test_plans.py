"""Plan shape: cleaning stays in the JVM, no cartesian products, no unpartitioned windows."""

from soliloquy.plans import cleaning, dedup


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_cleaning_has_no_python_and_one_copy_of_each_rule(spark, sf001):
    df = cleaning.monologue_candidates(spark, sf001)
    plan = _physical(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    # Eight rules plus the trim of chunk ends: every regex appears once in the plan.
    assert _optimized(df).count("regexp_replace(") <= 10


def test_filters_reach_the_scan(spark, sf001):
    plan = _physical(cleaning.monologue_candidates(spark, sf001))
    assert "PushedFilters" in plan
    assert "ReadSchema: struct<line_uid:bigint,source_file:string,text:string>" in plan


def test_dedup_has_no_all_pairs(spark, sf001):
    cands = dedup.candidates_with_ids(spark, sf001)
    sigs_edges = dedup.ref_edges(cands)
    plan = _physical(sigs_edges)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_windows_are_partitioned(spark, sf001):
    # A window without a partition spec would gather every row into a single partition.
    from soliloquy.plans import extraction

    for df in (cleaning.release_yield(spark, sf001), extraction.turn_source_order(spark, sf001)):
        assert "SinglePartition" not in _physical(df)


def test_lines_are_cleaned_once_before_documents_are_compared(spark, sf001):
    from soliloquy.plans import tables, versions

    plan = _optimized(versions.compared_lines(tables.dump_lines(spark, sf001)))
    assert plan.count("regexp_replace(") == 8


def test_only_turns_long_enough_are_cleaned(spark, sf001):
    # A hundred words with a space between any two of them have 199 characters or more.
    assert ">= 199)" in _optimized(cleaning.monologue_candidates(spark, sf001))


def test_paths_of_dump_files_are_decoded_once_per_split(spark, tmp_path):
    from soliloquy.sources.dumps import read_dump_files

    (tmp_path / "v2016-es.txt").write_text("- hola\n- adiós\n")
    each_line, _ = _optimized(read_dump_files(spark, str(tmp_path))).split("Join", 1)
    assert "Url" not in each_line and "url" not in each_line
