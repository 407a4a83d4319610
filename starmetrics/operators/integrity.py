"""Row count and referential integrity checks for a star schema."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starmetrics.functions.sql import literal, quoted
from starmetrics.operators.aggregates import Aggregate, aggregate, union_all

_IS_ORPHAN = "id IS NOT NULL AND in_lookup = 0"
_AUDIT_AGGREGATES = (
    Aggregate("fact_rows", "sum_of_counts", "in_fact"),
    Aggregate("null_rows", "sum_of_counts", "in_fact", "id IS NULL"),
    Aggregate("orphan_rows", "sum_of_counts", "in_fact", _IS_ORPHAN),
    Aggregate("orphan_keys", "count", "id", _IS_ORPHAN),
    Aggregate("repeated_keys", "count", "id", "in_lookup > 1"),
    Aggregate(
        "extra_rows",
        "sum_of_counts",
        "in_fact * (in_lookup - 1)",
        "id IS NOT NULL AND in_lookup > 1",
    ),
)


@dataclass(frozen=True)
class ForeignKey:
    """A many-to-one relationship: ``key`` in ``fact`` should match exactly one row of ``lookup``."""

    fact: str
    key: str
    lookup: str


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table, with its name in ``tbl`` and its row count in ``cnt``."""
    return union_all(
        df.selectExpr(f"{literal(name)} AS tbl", "count(*) AS cnt")
        for name, df in tables.items()
    )


def audit_foreign_keys(
    tables: Mapping[str, DataFrame],
    foreign_keys: Sequence[ForeignKey],
    key_type: str = "bigint",
) -> DataFrame:
    """Count the fact rows that a join would drop or duplicate, for each foreign key.

    No join is performed. The keys of all tables are unioned and counted with map-side partial
    aggregation, so a hot key shuffles only one row per task.
    """

    def select_keys(fk_index: int, table_name: str, in_fact: int) -> DataFrame:
        key_expr = f"CAST({quoted(foreign_keys[fk_index].key)} AS {key_type}) AS id"
        return tables[table_name].selectExpr(
            f"{fk_index} AS link", key_expr, f"{in_fact} AS in_fact"
        )

    key_dfs = [
        select_keys(fk_index, fk.fact, 1) for fk_index, fk in enumerate(foreign_keys)
    ]
    key_dfs += [
        select_keys(fk_index, fk.lookup, 0) for fk_index, fk in enumerate(foreign_keys)
    ]
    key_counts_df = (
        union_all(key_dfs)
        .groupBy("link", "id")
        .agg(expr("sum(in_fact) AS in_fact"), expr("sum(1 - in_fact) AS in_lookup"))
    )
    all_fks_df = key_counts_df.sparkSession.sql(
        f"SELECT explode(sequence(0, {len(foreign_keys) - 1})) AS link"
    )
    return aggregate(
        union_all([key_counts_df, all_fks_df]), ["link"], _AUDIT_AGGREGATES
    ).selectExpr(
        f"{literal([fk.fact for fk in foreign_keys])}[link] AS fact_table",
        f"{literal([fk.key for fk in foreign_keys])}[link] AS key_column",
        *[agg.name for agg in _AUDIT_AGGREGATES],
    )
