"""Incrementally refresh the sales summary table, one load at a time."""

from collections import ChainMap
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starmetrics.functions.sql import literal
from starmetrics.plans.definitions import extend_model
from starmetrics.plans.summaries import Summary
from starmetrics.retail.publishing import SALES_SUMMARY
from starmetrics.retail.star import ORDERS, SALES_ENRICHED, retail_tables
from starmetrics.scratch import materialize
from starmetrics.sources.deliveries import deliveries
from starmetrics.sources.merging import MergedTable
from starmetrics.sources.warehouse import Warehouse

# The ``loaded_at`` boundaries between consecutive loads.
LOAD_CUTOFFS = (datetime(2025, 7, 1), datetime(2025, 12, 1))


def sales_summary_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    target: Warehouse | None = None,
    cutoffs: Sequence[datetime] = LOAD_CUTOFFS,
) -> DataFrame:
    """Merge unprocessed orders into ``sales_summary_by_load``, one load at a time, and return the table.

    Each run reads only files added since the previous run, regardless of ``loaded_at``, and writes only their
    aggregates. If a previously processed file was modified or deleted, the summary is fully rebuilt.
    """
    target = target or Warehouse.scratch(spark)
    tables = retail_tables(spark, data_dir)
    load_id_sql = " + ".join(
        ["1", *(f"int(loaded_at >= {literal(cutoff)})" for cutoff in cutoffs)]
    )
    enriched_view = SALES_ENRICHED.widened(f"{load_id_sql} AS load")
    model = extend_model(
        SALES_SUMMARY.model, [{"name": "load"}], [{"name": "last_load", "max": "load"}]
    )
    summary = Summary(
        "sales_summary_by_load",
        model,
        (*SALES_SUMMARY.measures, "last_load"),
        SALES_SUMMARY.by,
    )

    def aggregate_by_load(orders_df: DataFrame) -> DataFrame:
        source_tables = {
            enriched_view.name: enriched_view.frame(
                ChainMap({ORDERS.name: orders_df}, tables)
            )
        }
        return replace(summary, by=(*summary.by, "load")).with_parts(source_tables)

    schema = aggregate_by_load(tables[ORDERS.name].where("FALSE")).drop("load").schema
    summary_table = MergedTable(
        target, summary.name, schema, summary.keys, summary.merging_sql()
    )
    for batch in deliveries(tables, ORDERS.name, summary_table.state):
        partials_df = materialize(aggregate_by_load(batch.rows))
        load_ids = sorted(
            load_id for (load_id,) in partials_df.select("load").distinct().collect()
        ) or [1]
        for load_id in load_ids:
            changes_df = partials_df.where(col("load") == load_id).drop("load")
            summary_table.merge(
                f"{batch.name}_load_{load_id}",
                changes_df,
                batch.is_whole and load_id == load_ids[0],
            )
    return summary_table.read()
