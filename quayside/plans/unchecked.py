"""Import with plain ``MERGE`` semantics, which allow null and duplicate keys into the table.

A delivery with a duplicate key succeeds only if that key is not yet in the target table, so its
outcome depends on earlier deliveries. Outcomes are resolved first, using only the conflicting keys.
All rows are then merged in a single pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull

from quayside.functions.text import quoted
from quayside.operators.cohorts import assign_cohorts
from quayside.operators.components import connected_components
from quayside.operators.joins import attach, distinct_keys, semi_join, anti_join
from quayside.operators.matching import Keys
from quayside.operators.merge import Merge
from quayside.operators.ordered import first_per_key, struct_of
from quayside.operators.sizes import broadcast_if_small
from quayside.plans.importing import reject_unusable_targets, deduplicate_rows
from quayside.plans.intake import FILE_READ_COL, FILE_SET_COL, ImportBatch
from quayside.plans.policies import ARRIVAL_ORDER
from quayside.plans.records import log_outcomes
from quayside.schemas import (
    ARRIVAL_COLS,
    JOB_ID_COL,
    TABLE_COL,
    get_arrival_metadata_fields,
)
from quayside.session import ship_library
from quayside.sources.scratch import materialize
from quayside.sources.warehouse import Warehouse


def import_unchecked(batch: ImportBatch, warehouse: Warehouse) -> None:
    """Upsert valid and ``bad_names`` deliveries as if each were merged in arrival order.

    A delivery in which multiple rows match one stored row changes nothing and is logged as
    ``ambiguous_match``. Rows with a null key are inserted again by every successful delivery.
    """
    importer = batch.importer
    if batch.policy != ARRIVAL_ORDER or not importer.update:
        raise ValueError(
            "Only an upsert in arrival order can be run without checking its keys"
        )
    lenient_batch = reject_unusable_targets(batch.excusing("bad_names"), warehouse)
    metadata_fields = get_arrival_metadata_fields(importer.table_schema)
    snapshot = warehouse.snapshot(
        importer.table_schema, lenient_batch.targets, metadata_fields
    )
    stored_df = snapshot.rows()

    # Only the first delivery of a file set with duplicate keys can succeed. Whatever its outcome,
    # the table then contains one of those keys, so all later deliveries of that file set fail.
    bad_names_df = batch.badly_named_rows().drop(JOB_ID_COL, *ARRIVAL_COLS)
    at_risk_df = materialize(
        semi_join(
            lenient_batch.sound(), bad_names_df.where("repeated"), [FILE_SET_COL]
        ),
        "risky",
    )
    attempts_df = first_per_key(
        at_risk_df.select(FILE_SET_COL, JOB_ID_COL, *ARRIVAL_COLS),
        [FILE_SET_COL],
        ARRIVAL_COLS,
    )
    attempt_rows_df = materialize(
        attach(bad_names_df, attempts_df, [FILE_SET_COL], "inner"), "risky-rows"
    )
    safe_batch = lenient_batch.failing(at_risk_df, "ambiguous_match")
    successful_ids_df = materialize(
        _find_successful_attempts(attempt_rows_df, safe_batch, stored_df),
        "successful-tries",
    )
    resolved_batch = lenient_batch.failing(
        anti_join(at_risk_df, successful_ids_df, ["delivery_id"]), "ambiguous_match"
    )

    has_key = isnotnull(quoted(importer.key))
    successful_rows_df = semi_join(attempt_rows_df, successful_ids_df, ["delivery_id"])
    file_reads_df = safe_batch.sound_readings().select(
        FILE_READ_COL, JOB_ID_COL, TABLE_COL
    )
    null_key_df = attach(
        batch.file_rows.where(~has_key), file_reads_df, [FILE_READ_COL], "inner"
    )
    # Duplicate keys are only inserted when new, so any non-duplicate row with that key arrived later.
    inserts_df = null_key_df.unionByName(
        successful_rows_df.where(~has_key | col("repeated"))[null_key_df.columns]
    )
    inserts_df = materialize(inserts_df, "inserted")
    upserts_df = safe_batch.sound_rows().unionByName(
        successful_rows_df.where("NOT repeated").drop("repeated")
    )
    merge = Merge(
        stored_df.union(importer.with_own_lineage(inserts_df).to(stored_df.schema)),
        deduplicate_rows(batch, upserts_df.where(has_key)),
        Keys([importer.key], unique_source=True),
        ARRIVAL_COLS,
    )
    apply_file_layout = (
        warehouse.in_few_files if lenient_batch.is_bulk else warehouse.in_even_files
    )
    warehouse.publish(
        apply_file_layout(merge.upserted(), lenient_batch.targets),
        lenient_batch.targets,
        snapshot,
    )
    log_outcomes(warehouse, resolved_batch.deliveries)


def _find_successful_attempts(
    attempt_rows_df: DataFrame, safe_batch: ImportBatch, stored_df: DataFrame
) -> DataFrame:
    """Return the ``delivery_id`` of each attempt whose duplicate keys are all new when it arrives.

    Most attempts conflict with a stored row or a delivery in ``safe_batch``, which joins detect.
    The rest depend only on each other. They are split into connected components that share no key,
    and each component is replayed in arrival order.
    """
    keys = [safe_batch.importer.key, TABLE_COL]
    attempt_keys_df = attempt_rows_df.select(
        *map(quoted, keys), *ARRIVAL_COLS, "repeated"
    )
    failed_df = _find_conflicting_attempts(
        attempt_keys_df.where("repeated"), safe_batch, stored_df
    )
    attempt_keys_df = materialize(
        anti_join(attempt_keys_df, failed_df, ["delivery_id"]).distinct(), "claims"
    )
    non_null_df = attempt_keys_df.where(isnotnull(quoted(keys[0])))
    conflicts_df = materialize(
        attach(
            non_null_df,
            assign_cohorts(non_null_df, keys, "delivery_id").where("places > 1"),
            keys,
            "inner",
        )
        .groupBy(*ARRIVAL_COLS, "cohort", "least")
        .agg(F.max("repeated").alias("repeated")),
        "contests",
    )
    candidate_ids_df = distinct_keys(attempt_keys_df, ["delivery_id"])
    if conflicts_df.where("repeated").isEmpty():
        return candidate_ids_df
    components_df = connected_components(
        conflicts_df.select("delivery_id", "least")
    ).toDF("least", "group")
    sorted_df = (
        attach(conflicts_df, components_df, ["least"])
        .withColumn("group", coalesce("group", "least"))
        .repartition("group")
        .sortWithinPartitions("group", *ARRIVAL_COLS)
        .select("group", "delivery_id", "repeated", "cohort.*")
    )
    ship_library(attempt_rows_df.sparkSession)
    return anti_join(
        candidate_ids_df,
        sorted_df.mapInArrow(_stream_failed_attempts, "delivery_id long"),
        ["delivery_id"],
    )


def _find_conflicting_attempts(
    duplicates_df: DataFrame, safe_batch: ImportBatch, stored_df: DataFrame
) -> DataFrame:
    """Return duplicates whose key is already stored or is in an earlier delivery that cannot fail."""
    keys = [safe_batch.importer.key, TABLE_COL]
    first_arrival = F.min(struct_of(ARRIVAL_COLS)).alias("since")
    # Duplicate keys are rare, so filter out all other keys before any shuffle.
    duplicate_keys_df = broadcast_if_small(distinct_keys(duplicates_df, keys[:1]))
    rows_df, stored_df = (
        attach(df, duplicate_keys_df, keys[:1], "left_semi")
        for df in (safe_batch.file_rows, stored_df)
    )
    file_reads_df = (
        safe_batch.sound_readings().groupBy(FILE_READ_COL, TABLE_COL).agg(first_arrival)
    )
    delivered_df = attach(rows_df, file_reads_df, [FILE_READ_COL], "inner")
    # A struct of nulls sorts before every delivery.
    min_arrival = expr("struct(NULL, NULL)").cast(delivered_df.schema["since"].dataType)
    quoted_keys = [quoted(name) for name in keys]
    arrivals_df = delivered_df.select(*quoted_keys, "since").union(
        stored_df.select(*quoted_keys, min_arrival)
    )
    earliest_df = (
        semi_join(arrivals_df, duplicates_df, keys)
        .groupBy(*quoted_keys)
        .agg(F.min("since").alias("since"))
    )
    return attach(duplicates_df, earliest_df, keys, "inner").where(
        col("since") < struct_of(ARRIVAL_COLS)
    )


def _stream_failed_attempts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the IDs of failed deliveries from conflict rows sorted by component and arrival.

    Rows are streamed, and written keys are tracked only as cohort IDs for the current component.
    """
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for _, component_rows in groupby(rows, itemgetter(0)):
        written_cohorts, failed_ids = set(), []
        for delivery_id, delivery_rows in groupby(component_rows, itemgetter(1)):
            duplicate_flags = {
                tuple(cohort): is_duplicate
                for _, _, is_duplicate, *cohort in delivery_rows
            }
            if any(
                is_duplicate and cohort in written_cohorts
                for cohort, is_duplicate in duplicate_flags.items()
            ):
                failed_ids.append(delivery_id)
            else:
                written_cohorts.update(duplicate_flags)
        yield pa.record_batch({"delivery_id": pa.array(failed_ids, pa.int64())})
