"""Tests for imports too large to broadcast, simulated by lowering the broadcast threshold."""

from functools import partial

import pytest

from quayside import (
    ANY_IMPORT_ORDER,
    KEEP_HISTORY,
    LATEST_JOB,
    Warehouse,
    import_deliveries,
)
from quayside.jobs import JOBS
from quayside.operators.sizes import BROADCAST_LIMIT
from quayside.plans.scheduled import import_pending
from quayside.sources import scratch
from quayside.threads import run_concurrently
from tests.samples import POND_TABLE, read_quality_rows, make_report, store_rows
from tests.support import (
    assert_tables_equal,
    to_multiset,
    configured,
    run_reference_sql,
)


@pytest.fixture(autouse=True)
def as_if_bulk(spark):
    with configured(spark, {BROADCAST_LIMIT: "500"}):
        yield


@pytest.fixture
def stored(monkeypatch) -> list[str]:
    """Record the label of each intermediate result as it is materialized."""

    def new_folder_spy(spark, label):
        labels.append(label)
        return original_new_folder(spark, label)

    labels = []
    original_new_folder = scratch.new_folder
    monkeypatch.setattr(scratch, "new_folder", new_folder_spy)
    return labels


@pytest.fixture
def check_job(spark, dirty_dir, stored):
    """Provide a check that a job matches its reference SQL without materializing ``winners``."""

    def check(job_name: str) -> None:
        assert_tables_equal(
            JOBS[job_name](spark, dirty_dir).toArrow(),
            run_reference_sql(dirty_dir, job_name),
        )
        assert "rows" in stored and "winners" not in stored

    return check


@pytest.mark.parametrize("policy", [KEEP_HISTORY, LATEST_JOB])
def test_detects_single_changed_row_and_reimport_writes_nothing(
    scenario, warehouse, stored, policy
):
    sizes = {f"g{index}": 1 for index in range(200)}
    store_rows(warehouse, [(name, "job", 1) for name in sizes], policy=policy)
    sizes |= {"g7": 2, "new": 3}
    scenario.send("job", make_report(**sizes), completion_time="2025-01-01T00:00Z")
    intake = scenario.intake(policy=policy)
    import_deliveries(intake, warehouse)
    files_before = set(warehouse.table(POND_TABLE).inputFiles())
    import_deliveries(intake, warehouse)
    assert read_quality_rows(warehouse) == to_multiset(
        (name, "job", size) for name, size in sizes.items()
    )
    assert set(warehouse.table(POND_TABLE).inputFiles()) == files_before
    assert "winners" not in stored


def test_concurrent_imports_to_same_table_are_serialized_without_retries(
    spark, scenario, warehouse
):
    store_rows(warehouse, [("shared", "old", 0)])
    events = [
        scenario.send(f"job {n}", make_report(shared=n, **{f"own{n}": n}))
        for n in (1, 2)
    ]
    intakes = [scenario.intake(event, policy=ANY_IMPORT_ORDER) for event in events]
    import_tasks = (partial(import_deliveries, intake, warehouse) for intake in intakes)
    assert [result.attempts for result in run_concurrently(spark, *import_tasks)] == [
        1,
        1,
    ]
    expected = [("shared", "job 2", 2), ("own1", "job 1", 1), ("own2", "job 2", 2)]
    assert read_quality_rows(warehouse) == to_multiset(expected)


def test_result_history_does_not_materialize_intermediate_versions(check_job, stored):
    check_job("result_history")
    assert not {"writes", "versions"} & set(stored)


def test_resumes_interrupted_import_in_bulk(check_job):
    check_job("import_resume_after_stop")


def test_unchecked_import_writes_without_extra_shuffle(spark, dirty_dir, monkeypatch):
    def rebalance_spy(df, tables):
        rebalanced_columns.append(df.columns)
        return original_rebalance(df, tables)

    with configured(spark, {BROADCAST_LIMIT: str(1 << 26)}):
        expected = JOBS["import_unchecked_names"](spark, dirty_dir).toArrow()
    rebalanced_columns = []
    original_rebalance = Warehouse.in_even_files
    monkeypatch.setattr(Warehouse, "in_even_files", staticmethod(rebalance_spy))
    assert_tables_equal(
        JOBS["import_unchecked_names"](spark, dirty_dir).toArrow(), expected
    )
    assert not any(
        {"name", "_outcome"} <= set(columns) for columns in rebalanced_columns
    )


def test_materializes_deliveries_with_invalid_names_once(check_job, stored):
    check_job("import_with_quarantine")
    assert stored.count("badly-named") == 1


@pytest.fixture
def shuffled(spark, monkeypatch) -> list[float]:
    """Record the ratio of shuffled rows to written rows for each quality table write."""

    def publish_spy(warehouse, df, *args, **kwargs):
        if "genome_size" in df.columns:
            row_count = len(df.collect())
            shuffle_ratios.append(
                count_shuffled_rows(df._jdf.queryExecution().executedPlan()) / row_count
            )
        return original_publish(warehouse, df, *args, **kwargs)

    shuffle_ratios = []
    original_publish = Warehouse.publish
    monkeypatch.setattr(Warehouse, "publish", publish_spy)
    with configured(spark, {BROADCAST_LIMIT: "20000"}):
        yield shuffle_ratios


def count_shuffled_rows(plan) -> int:
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    shuffle_metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )
    return child_total + (
        shuffle_metric.get().value() if shuffle_metric.isDefined() else 0
    )


def test_large_batch_shuffles_only_rows_with_duplicate_names(
    scenario, warehouse, shuffled
):
    unchanged_rows = [(None, "old", 0), ("other", "old", 0), ("other", "old", 0)]
    store_rows(
        warehouse, [*unchanged_rows, *((f"g{n}", "old", 0) for n in (0, *range(100)))]
    )
    early_event = scenario.send(
        "early", make_report(**{f"g{n}": 1 for n in range(250)})
    )
    late_event = scenario.send("late", make_report(**{f"g{n}": 2 for n in range(200)}))
    for event in (late_event, early_event):
        import_deliveries(scenario.intake(event, policy=ANY_IMPORT_ORDER), warehouse)
    latest_rows = [
        (f"g{n}", "late", 2) if n < 200 else (f"g{n}", "early", 1)
        for n in (0, *range(250))
    ]
    assert read_quality_rows(warehouse) == to_multiset(unchanged_rows + latest_rows)
    assert len(shuffled) == 2 and max(shuffled) < 0.1


def test_large_scheduled_import_does_not_shuffle_data_rows(
    scenario, warehouse, shuffled
):
    """The only shuffled record is the bitmap of files to read."""
    store_rows(warehouse, [(f"g{n}", "old", 0) for n in range(100)])
    for size in (1, 2):
        scenario.send(f"job {size}", make_report(**{f"g{n}": size for n in range(200)}))
    import_pending(*scenario.inputs, warehouse)
    assert read_quality_rows(warehouse) == to_multiset(
        (f"g{n}", "job 2", 2) for n in range(200)
    )
    assert shuffled == [1 / 200]
