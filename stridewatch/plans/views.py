"""Temporary SQL views over the decoded topics, for batch or streaming records.

Each view has one row per record; a malformed record produces a row of nulls.
"""

from pyspark.sql import DataFrame, SparkSession

from stridewatch import schemas
from stridewatch.catalog import query
from stridewatch.records.changes import parse_envelopes, first_member
from stridewatch.records.customers import with_customer_fields
from stridewatch.records.risks import risk_events
from stridewatch.sources.dataset import Dataset

# Existing SQL depends on these view names for envelopes, their first entry's customer, and risk events.
ENVELOPES_VIEW = "RedisSortedSet"
CUSTOMERS_VIEW = "CustomerRecords"
RISKS_VIEW = "CustomerRisk"


def register_change_views(change_records: DataFrame) -> None:
    """Register the envelopes and their customer records as temporary views."""
    parsed = parse_envelopes(change_records).select(*schemas.ENVELOPE.names)
    parsed.createOrReplaceTempView(ENVELOPES_VIEW)
    customers = with_customer_fields(parsed, first_member()).select(
        *schemas.CUSTOMER.names
    )
    customers.createOrReplaceTempView(CUSTOMERS_VIEW)


def register_risk_view(risk_records: DataFrame) -> None:
    """Register the risk events as a temporary view."""
    risk_events(risk_records).select(*schemas.RISK_EVENT.names).createOrReplaceTempView(
        RISKS_VIEW
    )


def run_sql(sql: str, risk_records: DataFrame, change_records: DataFrame) -> DataFrame:
    """Register the three views and run SQL against them. Streaming inputs give a streaming result."""
    register_change_views(change_records)
    register_risk_view(risk_records)
    return risk_records.sparkSession.sql(sql)


def _fill_counts_sql(view: str, fields: list[str]) -> str:
    counts = ", ".join(f"count(`{field}`) AS `{field}`" for field in fields)
    return f"""
        SELECT '{view}' AS view_name, field_name, row_count, filled_count
        FROM (SELECT count(*) AS row_count, {counts} FROM {view})
        UNPIVOT (filled_count FOR field_name IN ({", ".join(f"`{field}`" for field in fields)}))
    """


@query
def sql_over_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-null values in each field of each view."""
    dataset = Dataset(spark, data_dir)
    count_queries = [
        _fill_counts_sql(ENVELOPES_VIEW, schemas.ENVELOPE.names),
        _fill_counts_sql(CUSTOMERS_VIEW, schemas.CUSTOMER.names),
        _fill_counts_sql(RISKS_VIEW, schemas.RISK_EVENT.names),
    ]
    return run_sql(
        "UNION ALL".join(count_queries),
        dataset.risk_records(),
        dataset.change_records(),
    )
