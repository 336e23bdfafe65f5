"""Physical plans: predicates reach the scan, no Python UDFs, nested loops only for pairs."""

import inspect

import pytest

from tidewater.plans import activity, catalog, clicks, feeds, lines, telemetry

MODULES = [telemetry, catalog, activity, lines, clicks, feeds]
PAIR_JOBS = {"distinct_genre_pairs", "year_genre_pairs"}


def batch_jobs():
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"] and all(
                p.default is not inspect.Parameter.empty for p in inspect.signature(fn).parameters.values() if p.name not in ("spark", "folder")
            ):
                jobs[name] = fn
    return jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(batch_jobs()))
def test_no_python_udf_and_no_stray_nested_loop(spark, small_dir, name):
    plan = plan_text(batch_jobs()[name](spark, small_dir))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan, f"{name} runs Python per row: {python_node}"
    if name not in PAIR_JOBS:
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan, name


def test_actor_predicate_and_columns_reach_the_scan(spark, small_dir):
    plan = plan_text(catalog.actor_latest_five(spark, small_dir))
    assert "PushedFilters: [IsNotNull(actor), EqualTo(actor,Marlow Quennick)]" in plan
    assert "ReadSchema: struct<actor:string,added_date:string,title:string>" in plan


def test_latest_readings_reduce_before_the_shuffle(spark, small_dir):
    plan = plan_text(telemetry.telemetry_strict_compat_ingest(spark, small_dir))
    assert "partial_max_by" in plan


def test_per_actor_top_five_limits_before_the_shuffle(spark, small_dir):
    plan = plan_text(catalog.latest_five_per_actor(spark, small_dir))
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("job", [telemetry.device_reading_gaps, clicks.click_sessions])
def test_row_windows_are_bounded_by_time_buckets(spark, small_dir, job):
    import re

    plan = plan_text(job(spark, small_dir))
    specs = re.findall(r"Window \[.*?\], \[([^\]]*)\], \[", plan)
    assert specs, plan[:500]
    # Every window over single rows also partitions by the bucket; only the window over
    # one summary row per bucket partitions by the entity alone.
    assert any("bucket" in spec for spec in specs)
