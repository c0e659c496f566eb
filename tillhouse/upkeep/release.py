"""Release of manually corrected sales from quarantine into the silver transactions table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, isnull, lit, struct, when

from tillhouse.operators.joins import skew_safe_join, semi_join_keys
from tillhouse.operators.ranking import top_n_per_group
from tillhouse.plans import silver as rules
from tillhouse.schemas import BRONZE_SALE_SCHEMA, SALE_SCHEMA
from tillhouse.sources.lake import SilverLayer
from tillhouse.sources.scratch import materialize

CORRECTION_AUDIT_COLUMNS = ["mend_id", "mended_by", "mended_ts"]

_DELIVERY_KEY = ["transaction_id", "ingestion_ts"]
_CORRECTABLE_COLUMNS = SALE_SCHEMA.names[1:]


def release_corrected_rows(silver: SilverLayer, corrections_df: DataFrame) -> DataFrame:
    """Validate each quarantined row's latest correction and move the valid rows to the silver transactions table.

    Corrections are validated by the same rules as ingested rows. Returns every quarantined row as a `rejected`
    struct, with its `status`, the correction's audit columns and, if released, the cleaned `sale`.

    A release is recorded first and deleted from quarantine last, and every write is by key, so reruns and
    restarts are idempotent. A sale that a later delivery has already added to the table is left unchanged.
    """
    for table in (silver.quarantine, silver.transactions):
        table.recover()
    result_df = materialize(_validate_corrections(silver, corrections_df))
    released_df = result_df.filter(col("status") == "released")
    audit_df = released_df.select(
        *(f"rejected.{name}" for name in BRONZE_SALE_SCHEMA.names),
        *CORRECTION_AUDIT_COLUMNS,
    ).distinct()
    silver.releases.merge(audit_df, _DELIVERY_KEY)

    sales_df = materialize(rules.get_latest_versions(released_df.select("sale.*")))
    existing_ids_df = semi_join_keys(
        silver.transactions.read().select("transaction_id"),
        sales_df.select("transaction_id"),
    )
    silver.transactions.merge(
        materialize(sales_df.join(existing_ids_df, "transaction_id", "left_anti")),
        ["transaction_id"],
    )
    silver.quarantine.replace_keys(
        audit_df.select(_DELIVERY_KEY), silver.quarantine.read().limit(0)
    )
    return result_df


def _validate_corrections(silver: SilverLayer, corrections_df: DataFrame) -> DataFrame:
    latest_df = top_n_per_group(
        corrections_df.dropna(subset=_DELIVERY_KEY),
        _DELIVERY_KEY,
        [desc("mended_ts"), desc("mend_id")],
        1,
    )
    latest_df = latest_df.select(
        *_DELIVERY_KEY, *CORRECTION_AUDIT_COLUMNS, *_CORRECTABLE_COLUMNS
    )
    quarantined_df = (
        silver.quarantine.read()
        .select(struct(*BRONZE_SALE_SCHEMA.names).alias("rejected"), "*")
        .drop("rejection_reason")
    )
    validated_df = rules.with_rejection_reason(
        skew_safe_join(
            quarantined_df.drop(*_CORRECTABLE_COLUMNS), latest_df, _DELIVERY_KEY
        ),
        silver.stores.read(),
    )
    status = (
        when(isnull("mend_id"), "unmended")
        .when(col("rejection_reason") == rules.REASON_INVALID, "still_invalid")
        .otherwise(coalesce("rejection_reason", lit("released")))
    )
    sale = when(status == "released", struct(*silver.transactions.read().columns))
    enriched_df = rules.enrich_sales(validated_df, silver.products.read())
    return enriched_df.select(
        "rejected",
        status.alias("status"),
        *CORRECTION_AUDIT_COLUMNS,
        sale.alias("sale"),
    )
