"""Build the healthcare star schema from claim submissions and publish governed views for SQL users."""

from pyspark.sql import DataFrame, SparkSession

from starmetrics.healthcare.billing import build_claims_fact
from starmetrics.healthcare.publishing import CLAIMS_SUMMARY
from starmetrics.healthcare.star import (
    CALENDAR,
    CLAIMS,
    CLAIMS_DETAIL,
    CLAIMS_MODEL,
    LOOKUP_KEYS,
    PATIENTS,
    PROCEDURES,
    RELATIONS,
    SUBMISSIONS,
    healthcare_tables,
)
from starmetrics.plans.definitions import extend_model
from starmetrics.plans.view import MetricView
from starmetrics.sources.tables import Tables, WarehouseTables
from starmetrics.sources.views import publish_view
from starmetrics.sources.warehouse import (
    PERIOD,
    TableBuildResult,
    Warehouse,
    with_quarter_partition,
)

MASKED_PATIENTS = "vw_patients"


def build_healthcare_star(tables: Tables, target: Warehouse) -> list[TableBuildResult]:
    """Write the calendar and four lookup dimensions and, once all exist, the claims fact partitioned by quarter.

    Patient data is stored unmasked, as in the source. SQL users read masked values through ``vw_patients``.
    """
    target.require_apart_from(tables.folder)
    dimensions = {"dim_dates": tables[CALENDAR.name]} | {
        name: tables.as_stored(name) for name in LOOKUP_KEYS
    }
    claims = build_claims_fact(tables[SUBMISSIONS.name], tables[PROCEDURES.name])
    build_results = target.build(
        dimensions, {CLAIMS.name: with_quarter_partition(claims, "claim_date")}
    )
    publish_view(WarehouseTables(target, RELATIONS), PATIENTS, target, MASKED_PATIENTS)
    return build_results


def healthcare_star_build(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Build the star schema in ``target``, overwriting any previous build, and return the claims fact table."""
    target = target or Warehouse.scratch(spark)
    build_healthcare_star(healthcare_tables(spark, data_dir), target)
    return target[CLAIMS.name].drop(PERIOD)


def healthcare_layer_deploy(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Build the star schema, publish its masked views, and return masked patients with their claim totals."""
    target = target or Warehouse.scratch(spark)
    build_healthcare_star(healthcare_tables(spark, data_dir), target)
    for view in CLAIMS_DETAIL, CLAIMS_SUMMARY:
        publish_view(WarehouseTables(target, RELATIONS), view, target)

    metric_view = MetricView(
        extend_model(CLAIMS_MODEL, [{"name": "patient_id"}]), target
    )
    patients = target[MASKED_PATIENTS].select(
        "patient_id", "patient_name", "ssn", "dob", "insurance_type"
    )
    patient_totals = metric_view.query(["claim_count", "total_billed"], ["patient_id"])
    return patients.join(patient_totals, "patient_id", "left").fillna(
        {"claim_count": 0}
    )
