"""Plan shape: where Python runs, how often the gate is evaluated, what reaches the scans."""

from __future__ import annotations

from conftest import data_dir
from corpusforge import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_repository_plan_has_no_python(spark):
    plan = plan_text(jobs.ingest_repo_tables(spark, data_dir("sf0.01")))
    assert "EvalPython" not in plan


def test_repository_gate_is_computed_once(spark):
    plan = plan_text(jobs.ingest_repo_tables(spark, data_dir("sf0.01")))
    assert plan.count("unbase64") == 1
    assert plan.count("\\S+") == 1


def test_catalog_plan_runs_python_once_after_the_extension_test(spark):
    df = jobs.ingest_catalog(spark, data_dir("sf0.01"))
    plan = plan_text(df)
    assert plan.count("ArrowEvalPython") == 1
    python_at = plan.index("ArrowEvalPython")
    # The extension test sits in the subtree that feeds the blob fetch.
    assert "sqlrpgle" in plan[python_at:]


def test_scans_are_pruned_and_filtered(spark):
    root = data_dir("sf0.01")
    plan = plan_text(jobs.filter_text_blobs(spark, root))
    assert "LessThan(size,2000000)" in plan
    assert "content" not in plan.split("ReadSchema:")[1].split("\n")[0]
    catalog_plan = plan_text(jobs.scan_catalog(spark, root))
    assert "In(language, [COBOL,REXX,RPGLE])" in catalog_plan
    assert "star_events_count" not in catalog_plan


def test_dedup_limits_rows_before_its_shuffle(spark):
    plan = plan_text(jobs.dedup_by_blob(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def _shuffles_carrying(df, names):
    """Shuffle exchanges of the planned query whose rows carry any of ``names``."""
    plan = df._jdf.queryExecution().executedPlan()
    root = plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    found, stack = [], [root]
    while stack:
        node = stack.pop()
        children = node.children()
        stack.extend(children.apply(i) for i in range(children.size()))
        if node.nodeName() == "Exchange" and "Broadcast" not in node.getClass().getSimpleName():
            output = node.output()
            cols = {output.apply(i).name() for i in range(output.size())}
            if cols & set(names):
                found.append(sorted(cols))
    return found


def test_text_crosses_the_network_once_at_scale(spark):
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    old = {k: spark.conf.get(k, None) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")
    try:
        root = data_dir("sf0.01")
        repo_df = jobs.ingest_repo_tables(spark, root)
        repo = _shuffles_carrying(repo_df, ("content", "text"))
        assert len(repo) == 1, repo
        # The partial top-1 still runs before the dedup shuffle, which protects a very common blob.
        assert "WindowGroupLimit" in plan_text(repo_df) and "Partial" in plan_text(repo_df)
        catalog = _shuffles_carrying(jobs.ingest_catalog(spark, root), ("payload", "content"))
        assert len(catalog) == 2, catalog
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
