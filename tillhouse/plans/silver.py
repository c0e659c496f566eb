"""Silver layer: deduplicate and validate the bronze data to one row per sale, product and store.

Deduplication runs before validation, so a void or an invalid correction removes the sale instead of
restoring an older version. Each latest version is routed to exactly one output: the quarantine if it fails
a validation rule, the orphaned sales if its store is unknown, and the clean sales otherwise.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, expr, isnull, lit, when

from tillhouse.functions.money import finite_or_null, net_amount
from tillhouse.functions.once import prevent_inlining
from tillhouse.functions.times import parse_sale_time, utc_date
from tillhouse.operators.joins import (
    fill_nulls_from,
    fits_broadcast,
    skew_safe_join,
    might_be_duplicate,
)
from tillhouse.operators.ranking import earliest_per_key, latest_per_key
from tillhouse.schemas import GUEST, RetailTables

Materializer = Callable[[DataFrame], DataFrame]

# `rejection_reason` values for quarantined and orphaned rows.
REASON_INVALID = "invalid_quantity_or_null_key"
REASON_UNKNOWN_STORE = "unknown_store"

# SQL predicates that mark a sales row as invalid, keyed by the rule name reported in the quarantine.
VALIDATION_RULES = {
    "null_id": "transaction_id IS NULL",
    "null_quantity": "quantity IS NULL",
    "non_positive_quantity": "quantity <= 0",
    "null_store": "store_id IS NULL",
    "null_product": "product_id IS NULL",
}


def is_invalid() -> Column:
    """Return a non-null boolean column that is true if a sales row fails any of `VALIDATION_RULES`."""
    return expr(" OR ".join(VALIDATION_RULES.values()))


def failed_rules() -> Column:
    """Return the comma-separated names of the validation rules that a sales row fails."""
    return concat_ws(
        ",",
        *(when(expr(predicate), name) for name, predicate in VALIDATION_RULES.items()),
    )


def get_current_products(products: DataFrame) -> DataFrame:
    """Return the latest record for each product."""
    return latest_per_key(products, ["product_id"], "ingestion_ts")


def get_current_stores(stores: DataFrame) -> DataFrame:
    """Return the latest record for each store."""
    return latest_per_key(stores, ["store_id"], "ingestion_ts")


def filter_null_id(transactions: DataFrame) -> DataFrame:
    """Return the rows with a null `transaction_id`, which cannot be matched to other versions of a sale."""
    return transactions.filter(col("transaction_id").isNull())


def filter_non_null_id(transactions: DataFrame) -> DataFrame:
    """Return the rows with a non-null `transaction_id`."""
    return transactions.filter(col("transaction_id").isNotNull())


def get_latest_versions(
    transactions: DataFrame, materialize: Materializer | None = None
) -> DataFrame:
    """Return the latest version of each sale.

    Most sales have no duplicates, so for large tables a scan of the IDs finds the possible duplicates and only
    those are shuffled and sorted. Pass `materialize` to persist the sort's deduplicated output when the result
    is read more than once.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        latest = latest_per_key(df, ["transaction_id"], "ingestion_ts")
        return materialize(latest) if materialize else latest

    versions = filter_non_null_id(transactions)
    if fits_broadcast(versions):
        return deduplicate(versions)
    is_possible_duplicate = might_be_duplicate(versions, "transaction_id")
    return deduplicate(versions.filter(is_possible_duplicate)).unionByName(
        versions.filter(~is_possible_duplicate)
    )


def get_first_versions(transactions: DataFrame) -> DataFrame:
    """Return one record per sale from its earliest load, before any correction or void."""
    return earliest_per_key(
        filter_non_null_id(transactions), ["transaction_id"], "ingestion_ts"
    )


def deduplicate_transactions(
    transactions: DataFrame, materialize: Materializer | None = None
) -> DataFrame:
    """Drop superseded records, keeping the latest version of each sale and all rows with a null ID.

    Rows with a null ID bypass the window, which would treat them all as duplicates of one sale.
    """
    return get_latest_versions(transactions, materialize).unionByName(
        filter_null_id(transactions)
    )


def get_invalid_rows(df: DataFrame) -> DataFrame:
    """Return the rows that fail validation, unmodified, with a `rejection_reason`."""
    return df.filter(is_invalid()).withColumn("rejection_reason", lit(REASON_INVALID))


def get_quarantined_rows(transactions: DataFrame) -> DataFrame:
    """Return the latest versions that fail validation, and all rows with a null ID."""
    return get_invalid_rows(deduplicate_transactions(transactions))


def get_orphaned_sales(versions: DataFrame, stores: DataFrame) -> DataFrame:
    """Return the valid versions with no match in `stores`, unmodified, with a `rejection_reason`."""
    orphans = skew_safe_join(
        versions.filter(~is_invalid()),
        stores.select("store_id"),
        "store_id",
        "left_anti",
    )
    return orphans.select(
        *versions.columns, lit(REASON_UNKNOWN_STORE).alias("rejection_reason")
    )


def get_accepted_sales(versions: DataFrame, stores: DataFrame) -> DataFrame:
    """Return the valid versions with a match in `stores`, unmodified. Duplicate stores do not duplicate sales."""
    valid_rows = versions.filter(~is_invalid())
    return skew_safe_join(
        valid_rows, stores.select("store_id"), "store_id", "left_semi"
    ).select(versions.columns)


def with_rejection_reason(df: DataFrame, stores: DataFrame) -> DataFrame:
    """Classify rows as invalid, orphaned or accepted in one pass. `rejection_reason` is null if accepted."""
    known_stores = stores.select("store_id").distinct().withColumn("listed", lit(True))
    reason = when(is_invalid(), REASON_INVALID).when(
        isnull("listed"), REASON_UNKNOWN_STORE
    )
    return skew_safe_join(df, known_stores, "store_id").select(
        *df.columns, reason.alias("rejection_reason")
    )


def with_charged_price(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Add `charged_price`: the sale's unit price, falling back to the catalogue price if null or non-finite.

    `products` must have one row per product.
    """
    price = {"charged_price": finite_or_null(col("unit_price"))}
    return fill_nulls_from(
        sales.withColumns(price),
        products.withColumns(price),
        key="product_id",
        column="charged_price",
    )


def with_time_columns(priced_sales: DataFrame) -> DataFrame:
    """Parse the timestamp, add the date, move `charged_price` into `unit_price` and fill in the guest customer ID."""
    sale_time = prevent_inlining(parse_sale_time(col("transaction_ts")))
    derived_cols = {
        "unit_price": col("charged_price"),
        "customer_id": coalesce("customer_id", lit(GUEST)),
        "transaction_date": utc_date("transaction_ts"),
    }
    return (
        priced_sales.withColumn("transaction_ts", sale_time)
        .withColumns(derived_cols)
        .drop("charged_price")
    )


def with_totals(timed: DataFrame) -> DataFrame:
    """Add gross and net amounts to the output of `with_time_columns`, keeping `transaction_date` last."""
    quantity = col("quantity")
    price = col("unit_price")
    amounts = {
        "gross_amount": quantity * price,
        "net_amount": net_amount(quantity, price, col("discount_pct")),
    }
    sales = timed.withColumns(amounts)
    return sales.select(*sales.drop("transaction_date").columns, "transaction_date")


def with_amounts(priced_sales: DataFrame) -> DataFrame:
    """Derive the amounts from `charged_price`, parse the timestamp, add the date and fill in the guest customer ID."""
    return with_totals(with_time_columns(priced_sales))


def enrich_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Backfill prices and add the derived columns, converting accepted sales to the clean table's schema."""
    return with_amounts(with_charged_price(sales, products))


def build_clean_sales(
    versions: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Filter `versions` to the accepted sales and enrich them. Extra input columns are passed through."""
    return enrich_sales(get_accepted_sales(versions, stores), products)


def drop_lineage_columns(bronze: RetailTables) -> RetailTables:
    """Drop the wide lineage columns to reduce shuffle size, for results that don't include them.

    They are the last tiebreakers in deduplication, so they only decide between otherwise identical rows.
    """
    return bronze._replace(
        transactions=bronze.transactions.drop("source_file", "ingestion_date")
    )


def build_silver_tables(bronze: RetailTables) -> RetailTables:
    """Build the three silver tables from the three bronze tables.

    If the catalogue is too large to broadcast, the price backfill reads the sales twice. It then runs before
    deduplication, so that only the scan is repeated and not the sort. Tied versions get the same price, so
    deduplication selects the same row.
    """
    products = get_current_products(bronze.products)
    stores = get_current_stores(bronze.stores)
    if fits_broadcast(products.select("product_id", "unit_price")):
        sales = build_clean_sales(
            get_latest_versions(bronze.transactions), products, bronze.stores
        )
    else:
        sales = with_amounts(
            get_accepted_sales(
                get_latest_versions(with_charged_price(bronze.transactions, products)),
                bronze.stores,
            )
        )
    return RetailTables(sales, products, stores)
