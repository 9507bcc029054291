"""Product-catalog jobs: category lookups (current and as of each event), joins and a day grid.

The current name of a category is that of its row with the greatest ``updated_ts``; among rows
tied there, the smallest name by code point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.relational import asof_lookup, latest_per_key, lookup_with_default
from tidepool.sources.tables import read_table

UNKNOWN = "Unknown Category"


def products(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "catalog_products")


def category_updates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "product_categories")


def current_categories(spark: SparkSession, folder: str) -> DataFrame:
    """One row per category_id with its current name (``category_name``)."""
    return latest_per_key(category_updates(spark, folder), ["category_id"], "updated_ts", "name",
                          out="category_name")


def product_category_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Every product with its category's current name, or 'Unknown Category'."""
    p = products(spark, folder).select("product_id", "category_id", "name")
    out = lookup_with_default(p, current_categories(spark, folder), "category_id",
                              "category_name", UNKNOWN)
    return out.select("product_id", "category_id", "name", "category_name")


def product_category_lookup_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Every product event with the category name in force at its event time.

    Later renames never revise an earlier product; a product before its category's first row (or
    with a null or unknown category) reads 'Unknown Category'.
    """
    p = products(spark, folder).select("product_id", "category_id", "event_ts")
    out = asof_lookup(p, category_updates(spark, folder), "category_id", "event_ts",
                      "updated_ts", "name", "category_name")
    return out.select("product_id", "category_id", "event_ts",
                      F.coalesce("category_name", F.lit(UNKNOWN)).alias("category_name"))


def _joined(spark: SparkSession, folder: str, how: str) -> DataFrame:
    p = products(spark, folder).select(
        "product_id", F.col("category_id").alias("product_category_id"),
        F.col("name").alias("product_name"))
    c = current_categories(spark, folder)
    return p.join(c, p["product_category_id"] == c["category_id"], how)


def products_join_inner(spark: SparkSession, folder: str) -> DataFrame:
    """Products with an existing category, with its current name."""
    j = _joined(spark, folder, "inner")
    return j.select("product_id", "category_id", "product_name", "category_name")


def products_join_outer(spark: SparkSession, folder: str, how: str = "full") -> DataFrame:
    """Products and current categories with 'left', 'right' or 'full' outer matching."""
    if how not in ("left", "right", "full"):
        raise ValueError(f"unknown join type {how!r}")
    j = _joined(spark, folder, how)
    return j.select("product_id", "product_category_id", "product_name", "category_id",
                    "category_name")


def products_without_category(spark: SparkSession, folder: str) -> DataFrame:
    """Products whose category_id is null or has no row in product_categories."""
    p = products(spark, folder).select("product_id", "category_id", "name")
    known = category_updates(spark, folder).select("category_id").distinct()
    return p.join(known, "category_id", "left_anti").select("product_id", "category_id", "name")


def category_day_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Every current category paired with every calendar day that has a product event.

    The day list is aggregated to a single row (bounded by the calendar span), attached to each
    category through a one-row broadcast and exploded, so no row-by-row cartesian join is planned.
    """
    days = products(spark, folder).agg(
        F.array_sort(F.collect_set(F.to_date("event_ts"))).alias("_days"))
    c = current_categories(spark, folder)
    return (c.crossJoin(F.broadcast(days))
            .select("category_id", F.explode("_days").alias("day"), "category_name"))


# ---- the same results stated in SQL (DuckDB dialect); the tests compare the jobs with them ----

_CURRENT = """cur AS (
  SELECT category_id, arg_min(name, (-epoch_us(updated_ts), name)) AS category_name
  FROM product_categories GROUP BY category_id
)"""

PRODUCT_CATEGORY_LOOKUP_SQL = f"""WITH {_CURRENT}
SELECT p.product_id, p.category_id, p.name, coalesce(cur.category_name, 'Unknown Category') AS category_name
FROM catalog_products p LEFT JOIN cur ON p.category_id = cur.category_id"""

PRODUCT_CATEGORY_LOOKUP_STREAM_SQL = """
SELECT p.product_id, p.category_id, p.event_ts,
       coalesce((SELECT arg_min(c.name, (-epoch_us(c.updated_ts), c.name)) FROM product_categories c
                 WHERE c.category_id = p.category_id AND c.updated_ts <= p.event_ts),
                'Unknown Category') AS category_name
FROM catalog_products p"""

PRODUCTS_JOIN_INNER_SQL = f"""WITH {_CURRENT}
SELECT p.product_id, cur.category_id, p.name AS product_name, cur.category_name
FROM catalog_products p JOIN cur ON p.category_id = cur.category_id"""

PRODUCTS_JOIN_OUTER_SQL = f"""WITH {_CURRENT}
SELECT p.product_id, p.category_id AS product_category_id, p.name AS product_name,
       cur.category_id, cur.category_name
FROM catalog_products p FULL OUTER JOIN cur ON p.category_id = cur.category_id"""

PRODUCTS_WITHOUT_CATEGORY_SQL = """
SELECT product_id, category_id, name FROM catalog_products
WHERE category_id IS NULL OR category_id NOT IN (SELECT category_id FROM product_categories)"""

CATEGORY_DAY_GRID_SQL = f"""WITH {_CURRENT}
SELECT cur.category_id, d.day, cur.category_name
FROM cur, (SELECT DISTINCT CAST(event_ts AS DATE) AS day FROM catalog_products) d"""
