"""Removal-list audit on built rows: exact, near and missing refs, repeated entries."""

from soliloquy.plans.extraction import audit_drop_list


def test_audit_classifies_each_listed_ref(spark):
    turns = spark.createDataFrame(
        [("subs-es-2012-line-1",), ("subs-es-2012-line-2",), ("subs-es-2012-line-2",), ("subs-es-2012-line-7",)],
        "document_ref string",
    )
    listed = spark.createDataFrame(
        [
            ("subs-es-2012-line-1", "duplicate"),
            ("subs-es-2012-line-1", "quality"),
            ("subs-es-2012-line-1", "duplicate"),
            ("subs-es-2012-line-2 ", "takedown"),
            ("SUBS-ES-2012-LINE-7", "quality"),
            ("subs-es-2012-line-99", "takedown"),
        ],
        "document_ref string, reason string",
    )
    got = {r.document_ref: r for r in audit_drop_list(listed, turns).collect()}
    assert set(got) == {"subs-es-2012-line-1", "subs-es-2012-line-2 ", "SUBS-ES-2012-LINE-7", "subs-es-2012-line-99"}
    one = got["subs-es-2012-line-1"]
    assert (one.copies, one.reasons, one.status, one.near_ref) == (3, ["duplicate", "quality"], "matched", None)
    assert (got["subs-es-2012-line-2 "].status, got["subs-es-2012-line-2 "].near_ref) == (
        "near_match",
        "subs-es-2012-line-2",
    )
    assert got["SUBS-ES-2012-LINE-7"].near_ref == "subs-es-2012-line-7"
    assert (got["subs-es-2012-line-99"].status, got["subs-es-2012-line-99"].near_ref) == ("unmatched", None)
