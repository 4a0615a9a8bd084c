"""Tests that compare sketches with exact counts and evaluate models on held-out data."""

import bisect
import math
import random
import statistics
from collections import Counter, defaultdict

import pytest

from quayside import QUALITY
from quayside.jobs import analyses
from quayside.models.gene_counts import GENE_COUNT_COL, PREDICTORS, with_gene_estimates
from quayside.models.suspects import BaselineProfile
from quayside.reports.sketches import find_frequent_values
from quayside.sources.frames import create_local_df
from tests import one_by_one
from tests.dirty_data import write_tables
from tests.samples import HEADER, SPECS, Scenario, line
from tests.support import to_multiset, create_df, records


@pytest.fixture(scope="module", params=["sample_dir", "dirty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def tables(folder):
    return one_by_one.read_tables(folder)


@pytest.fixture(scope="module")
def names_by_report(tables) -> dict[str, list[str]]:
    names = {}
    for path, (header, *rows) in one_by_one.read_reports(tables["file_lines"]).items():
        if header.count("Name") == 1:
            names[path] = [
                name for row in rows if (name := dict(zip(header, row)).get("Name"))
            ]
    return names


def test_approx_quantile_rank_error_is_within_one_percent(spark, folder, tables):
    values_by_column = defaultdict(list)
    for row in tables["genome_quality"]:
        for name in (field.name for field in QUALITY.measures):
            if row[name] is not None and math.isfinite(row[name]):
                bisect.insort(values_by_column[row["target_table"], name], row[name])
    result = analyses.approx_measure_quantiles(spark, folder).collect()
    assert Counter(tuple(row[:2]) for row in result) == dict.fromkeys(
        values_by_column, 5
    )
    for table, column, percentile, count, estimate in result:
        values = values_by_column[table, column]
        assert count == len(values) and estimate in values
        assert bisect.bisect_left(values, estimate) <= (percentile + 1) * count / 100
        assert bisect.bisect_right(values, estimate) >= (percentile - 1) * count / 100


def test_approx_distinct_count_is_within_five_percent(
    spark, folder, tables, names_by_report
):
    delivered_names = defaultdict(list)
    for event in tables["job_events"]:
        paths = {entry["file"] for entry in event["outputs"] or [] if entry}
        names = [name for path in paths for name in names_by_report.get(path, [])]
        if names and event["namespace_prefix"] is not None:
            for period in ("all", f"{event['delivered_at']:%Y-%m}"):
                delivered_names[event["namespace_prefix"], period] += names
    result = analyses.approx_distinct_genomes(spark, folder).collect()
    assert {
        (tenant, period): (count, estimate)
        for tenant, period, count, estimate in result
    } == {
        key: (len(names), pytest.approx(len(set(names)), rel=0.05))
        for key, names in delivered_names.items()
    }


def assert_frequent_items(result, exact_counts: Counter, min_support: float):
    total = exact_counts.total()
    estimates = {value: estimate for value, estimate, _ in result}
    assert {row.total_rows for row in result} == {total}
    assert {
        value for value, count in exact_counts.items() if count > min_support * total
    } <= set(estimates)
    for value, estimate in estimates.items():
        assert (
            abs(estimate - exact_counts[value])
            <= min_support * total / 2
            <= exact_counts[value]
        )


def test_finds_frequent_names(spark, folder, names_by_report):
    exact_counts = Counter(name for names in names_by_report.values() for name in names)
    assert_frequent_items(
        analyses.approx_frequent_names(spark, folder).collect(), exact_counts, 0.001
    )


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 65 = 1 THEN 'warm' ELSE string(id) END"
    df = spark.range(0, 200_000, 1, 4).selectExpr(f"{value_expr} AS value")
    exact_counts = Counter(df.toArrow().column(0).to_pylist())
    assert_frequent_items(
        find_frequent_values(df, "value", share=0.01).collect(), exact_counts, 0.01
    )


def median_relative_error(rows, predict) -> float:
    held_out = (row for row in rows if row["role"] == "test")
    return statistics.median(
        abs(predict(row) / row[GENE_COUNT_COL] - 1) for row in held_out
    )


def test_gene_model_outperforms_median_baseline_on_held_out_genomes(spark, sample_dir):
    rows = records(analyses.estimate_lost_gene_counts(spark, sample_dir))
    baseline = statistics.median(
        row[GENE_COUNT_COL] for row in rows if row["role"] == "train"
    )
    assert (
        median_relative_error(rows, lambda row: row["estimate"])
        < median_relative_error(rows, lambda _: baseline) / 4
    )


def test_genomes_with_valid_predictors_get_positive_finite_estimates(
    spark, folder, tables
):
    result_df = analyses.estimate_lost_gene_counts(spark, folder)
    assert result_df.where(
        "NOT (estimate > 0 AND estimate < double('inf')) <=> true"
    ).isEmpty()
    assert to_multiset(result_df.select("name", GENE_COUNT_COL)) == to_multiset(
        (row["name"], row[GENE_COUNT_COL])
        for row in tables["genome_quality"]
        if all(0 < (row[name] or 0) < math.inf for name in PREDICTORS)
    )


def test_gene_model_fits_synthetic_power_law_despite_outliers_and_ignores_test_rows(
    spark,
):
    rng = random.Random(2)
    rows, expected = [], {}
    for size in rng.sample(range(10**6, 10**7), 2000):
        density = rng.uniform(0.6, 1)
        length = rng.uniform(200, 400)
        expected[size] = 3 * size**0.8 * density**2 / length**0.5
        is_outlier = size % 5 == 0 or rng.random() < 0.15
        rows.append(
            (size, density, length, round(expected[size] * (1000 if is_outlier else 1)))
        )
    schema = f"genome_size int, coding_density double, average_gene_length double, {GENE_COUNT_COL} int"
    estimates_df = with_gene_estimates(create_df(spark, schema, rows)).select(
        "genome_size", "estimate"
    )
    assert dict(estimates_df.collect()) == pytest.approx(expected, rel=0.01)


def test_flags_swapped_values_in_held_out_rows_with_few_false_positives(
    spark, sample_dir
):
    rows = one_by_one.read_tables(sample_dir)["genome_quality"]
    model = BaselineProfile.fit(create_local_df(spark, rows[::2], QUALITY.table_schema))

    def get_flag_rate(col_a, col_b):
        swapped_rows = [
            row | {col_a: row[col_b], col_b: row[col_a]} for row in rows[1::2]
        ]
        scored_df = model.score(
            create_local_df(spark, swapped_rows, QUALITY.table_schema)
        )
        return scored_df.selectExpr("avg(int(suspect))").first()[0]

    assert get_flag_rate("name", "name") < 0.05
    assert get_flag_rate("completeness", "contamination") > 0.9
    assert get_flag_rate("genome_size", "contig_n50") > 0.9
    assert get_flag_rate("coding_density", "gc_content") > 0.9
    assert get_flag_rate("total_contigs", GENE_COUNT_COL) > 0.9


def test_flags_report_line_with_swapped_values_and_includes_evidence(
    spark, sample_dir, tmp_path
):
    def to_report_line(row):
        return line(
            row["name"],
            **{name: row[name.lower()] for name in QUALITY.columns.names[1:-1]},
        )

    tables = one_by_one.read_tables(sample_dir)
    complete_rows = [
        row
        for row in tables["genome_quality"]
        if all(row[f.name] for f in QUALITY.measures)
    ]
    median_row = sorted(complete_rows, key=lambda row: row["genome_size"])[
        len(complete_rows) // 2
    ]
    swap = {
        "completeness": median_row["contamination"],
        "contamination": median_row["completeness"],
    }
    scenario = Scenario(spark)
    lines = [
        to_report_line(median_row | {"name": "fine"}),
        to_report_line(median_row | swap | {"name": "swapped"}),
    ]
    scenario.resend(scenario.send("first", [HEADER, *lines]), job_id="last")
    tables |= {"job_events": scenario.log, "importer_specs": SPECS}
    tables |= {"stored_files": records(scenario.store.listing)}
    tables |= {"file_lines": records(scenario.store.lines)}

    scored_df = analyses.score_suspect_rows(spark, write_tables(tables, tmp_path))
    valid_row, swapped_row = scored_df.orderBy("line_no").collect()
    assert (valid_row.name, valid_row.job_id, valid_row.suspect) == (
        "fine",
        "last",
        False,
    )
    assert (
        swapped_row.suspect
        and swapped_row.score > valid_row.score
        and "completeness" in swapped_row.evidence
    )
