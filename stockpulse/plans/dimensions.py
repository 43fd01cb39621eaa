"""Dimension tables built from the raw order export.

products, retailers, locations and customers are derived from the distinct
order lines; inventory pairs every product with every retailer. The
``load_dimensions`` bootstrap writes each of them once, guarded by the
per-module load flags.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse import schemas
from stockpulse.functions import address
from stockpulse.operators.dedup import distinct_lines, keep_last
from stockpulse.operators.keys import number_rows
from stockpulse.plans.lines import DISTINCT_LINES_SQL, clean_zip_sql, first_product_rows, state_region_sql
from stockpulse.session import checkpoint_root
from stockpulse.sources.tables import read_if_written

# Bootstrap order of the dimension modules (customers need locations,
# inventory needs products and retailers).
LOAD_ORDER = ["products", "locations", "customers", "retailers", "inventory"]

ADDRESS = ["city", "state", "zip_code", "country", "region"]
ADDRESS_SOURCE_COLUMNS = [
    "customer_city",
    "customer_state",
    "customer_zipcode",
    "customer_country",
    "order_city",
    "order_state",
    "order_zipcode",
    "order_country",
    "order_region",
]
CUSTOMER_COLUMNS = [
    "customer_id",
    "market",
    "customer_fname",
    "customer_lname",
    "customer_segment",
    "customer_city",
    "customer_state",
    "customer_zipcode",
    "customer_country",
]
PRODUCT_COLUMNS = ["product_card_id", "product_name", "category_name", "product_price"]
RETAILER_COLUMNS = ["customer_country", "customer_state", "customer_city"]
# Every export column a dimension reads, for one shared dedup of the export.
DIMENSION_COLUMNS = list(dict.fromkeys(PRODUCT_COLUMNS + ADDRESS_SOURCE_COLUMNS + CUSTOMER_COLUMNS + RETAILER_COLUMNS))


def _lines(order_lines: DataFrame, columns: list[str], deduped: bool) -> DataFrame:
    """The export once per line: as given when ``deduped`` (already the output
    of ``distinct_lines``), else deduplicated with only ``columns`` kept."""
    return order_lines if deduped else distinct_lines(order_lines, columns)


def dim_products(order_lines: DataFrame, deduped: bool = False) -> DataFrame:
    """One row per product id with the name, category and price of its first line."""
    first = first_product_rows(_lines(order_lines, PRODUCT_COLUMNS, deduped))
    return first.select("product_id", "product_name", "category", "product_price")


def dim_retailers(order_lines: DataFrame, deduped: bool = False) -> DataFrame:
    """One retailer per distinct customer address, numbered by first appearance.

    The company name is invented from the city and the id, so it is never
    null and differs between rows.
    """
    lines = _lines(order_lines, RETAILER_COLUMNS, deduped)
    triples = lines.groupBy("customer_country", "customer_state", "customer_city").agg(
        F.min("pos").alias("_first")
    )
    numbered = number_rows(triples, ["_first"], "retailer_id")
    return numbered.select(
        "retailer_id",
        F.format_string("%s Outfitters No. %d", F.col("customer_city"), F.col("retailer_id")).alias("retailer_name"),
        F.col("customer_country").alias("retailer_country"),
        F.col("customer_state").alias("retailer_state"),
        F.col("customer_city").alias("retailer_city"),
    )


def _addresses(lines: DataFrame) -> DataFrame:
    """Customer addresses (part 0) and order addresses (part 1) of each line."""
    customer = lines.select(
        F.col("customer_city").alias("city"),
        F.col("customer_state").alias("state"),
        address.clean_zip(F.col("customer_zipcode")).alias("zip_code"),
        F.col("customer_country").alias("country"),
        address.state_region(F.col("customer_state")).alias("region"),
        F.lit(0).alias("part"),
        "pos",
    )
    order = lines.select(
        F.col("order_city").alias("city"),
        F.col("order_state").alias("state"),
        address.clean_zip(F.col("order_zipcode")).alias("zip_code"),
        F.col("order_country").alias("country"),
        F.col("order_region").alias("region"),
        F.lit(1).alias("part"),
        "pos",
    )
    return customer.unionByName(order)


def dim_locations(order_lines: DataFrame, deduped: bool = False) -> DataFrame:
    """Distinct customer and order addresses, numbered by first appearance.

    The sequence is every line's customer address in ``pos`` order, then
    every line's order address in ``pos`` order. Grouping treats nulls as
    equal, as the distinct address does. The first appearance is the
    smallest customer position when the address occurs as a customer
    address, else its smallest order position; two plain ``min``s keep the
    aggregation a hash aggregation.
    """
    addresses = _addresses(_lines(order_lines, ADDRESS_SOURCE_COLUMNS, deduped))
    firsts = addresses.groupBy(*ADDRESS).agg(
        F.min(F.when(F.col("part") == 0, F.col("pos"))).alias("_cust"),
        F.min(F.when(F.col("part") == 1, F.col("pos"))).alias("_ord"),
    )
    ordered = firsts.select(
        *ADDRESS,
        F.when(F.col("_cust").isNotNull(), 0).otherwise(1).alias("_part"),
        F.coalesce("_cust", "_ord").alias("_first"),
    )
    numbered = number_rows(ordered, ["_part", "_first"], "location_id")
    return numbered.select("location_id", *ADDRESS)


def dim_customers(order_lines: DataFrame, locations: DataFrame | None = None, deduped: bool = False) -> DataFrame:
    """One row per customer with its latest line's details and address id.

    The address id is the smallest location id whose five address fields
    equal the customer's (nulls equal). ``locations`` defaults to
    ``dim_locations`` of the same export.
    """
    lines = _lines(order_lines, CUSTOMER_COLUMNS, deduped)
    if locations is None:
        locations = dim_locations(order_lines, deduped)
    latest = keep_last(
        lines.select(
            "customer_id",
            "pos",
            "market",
            F.col("customer_fname").alias("first_name"),
            F.col("customer_lname").alias("last_name"),
            F.col("customer_segment").alias("segment"),
            F.col("customer_city").alias("city"),
            F.col("customer_state").alias("state"),
            address.clean_zip(F.col("customer_zipcode")).alias("zip_code"),
            F.col("customer_country").alias("country"),
            address.state_region(F.col("customer_state")).alias("region"),
        ),
        ["customer_id"],
        "pos",
    )
    locs = locations.groupBy(*ADDRESS).agg(F.min("location_id").alias("location_id"))
    cond = [latest[c].eqNullSafe(locs[c]) for c in ADDRESS]
    joined = latest.join(locs, cond, "left")
    return joined.select(
        latest.customer_id, locs.location_id, latest.market, latest.first_name, latest.last_name, latest.segment
    )


def inventory_init(products: DataFrame, retailers: DataFrame, seed: int = 0) -> DataFrame:
    """A stock row for every (product, retailer) pair with random levels.

    Retailer ids are dense (1..n by construction of ``dim_retailers``), so
    each product row expands to ``sequence(1, n)`` with ``n`` from a scalar
    subquery: the pairs are generated in parallel per product without a join.
    Stock levels come from a hash of the pair and ``seed``, so a lost task
    recomputes the same values: on hand in [100, 9999], reorder level in
    [0, 9999].
    """
    n = retailers.select(F.max("retailer_id")).scalar()
    pairs = products.select("product_id", F.explode(F.sequence(F.lit(1).cast("long"), n)).alias("retailer_id"))
    pairs = pairs.join(retailers.select("retailer_id"), "retailer_id", "left_semi")
    h1 = F.xxhash64(F.lit(seed), F.lit("on_hand"), "product_id", "retailer_id")
    h2 = F.xxhash64(F.lit(seed), F.lit("reorder"), "product_id", "retailer_id")
    return pairs.select(
        "product_id",
        "retailer_id",
        (F.pmod(h1, F.lit(9900)) + 100).cast("int").alias("quantity_on_hand"),
        F.pmod(h2, F.lit(10000)).cast("int").alias("reorder_level"),
    )


def load_guard(load_marks: DataFrame, spark: SparkSession) -> DataFrame:
    """Dimension modules still to load, in bootstrap order."""
    order = spark.createDataFrame(list(enumerate(LOAD_ORDER, start=1)), "load_order int, module string")
    flags = load_marks.groupBy("module").agg(F.max(F.col("created").cast("int")).alias("_created"))
    pending = order.join(flags, "module", "left").where(F.coalesce(F.col("_created"), F.lit(0)) != 1)
    return pending.select("module", "load_order")


LOAD_GUARD_SQL = """
with modules(module, load_order) as (
  values ('products', 1), ('locations', 2), ('customers', 3), ('retailers', 4), ('inventory', 5)
)
select m.module, m.load_order
from modules m
where not exists (
  select 1 from load_marks l where l.module = m.module and l.created
)
"""


def load_dimensions(
    spark: SparkSession, order_lines: DataFrame, load_marks: DataFrame, target_dir: str, seed: int = 0
) -> DataFrame:
    """Bootstrap the five dimension tables under ``target_dir``, once each.

    A module whose load flag is true is skipped. Otherwise its table is
    written (products, locations, customers, retailers, inventory, in that
    order) and only then is its flag set, in ``target_dir/load_marks``.
    That flag table starts as a copy of ``load_marks`` and then wins over
    it, so a second run writes nothing. A module table is only (re)written
    while its flag is unset, which also replaces the remains of a run that
    failed before setting the flag. Returns ``module, created_before,
    rows_written``.

    The export is deduplicated once, with the columns of all four export
    dimensions, and checkpointed; each dimension is built from that copy, so
    the export is shuffled once however many modules are loaded.

    The flags, one row per module and update, are the only rows read to the
    driver.
    """
    marks_path = os.path.join(target_dir, "load_marks")
    stored = read_if_written(spark, marks_path)
    if stored is None:
        # First run on this target: start the flag table from the given flags.
        load_marks.select("module", "created").write.mode("append").parquet(marks_path)
        stored = spark.read.parquet(marks_path)
    # Flags only go from unset to set, and each set appends a row, so the
    # current flag of a module is the largest value written for it.
    current = stored.groupBy("module").agg(F.max(F.col("created").cast("int")).alias("created"))
    flags = {r["module"]: r["created"] == 1 for r in current.collect()}
    for m in LOAD_ORDER:
        flags.setdefault(m, False)

    def table(name: str) -> DataFrame | None:
        return read_if_written(spark, os.path.join(target_dir, name))

    shared: list[DataFrame] = []

    def export_lines() -> DataFrame:
        if not shared:
            checkpoint_root(spark)
            shared.append(distinct_lines(order_lines, DIMENSION_COLUMNS).checkpoint(eager=True))
        return shared[0]

    def build(name: str) -> DataFrame:
        if name in ("products", "locations", "retailers"):
            present = table(name) if flags[name] else None  # without its flag it may be incomplete
            if present is not None:
                return present
            make = {"products": dim_products, "locations": dim_locations, "retailers": dim_retailers}[name]
            return make(export_lines(), deduped=True)
        if name == "customers":
            return dim_customers(export_lines(), build("locations"), deduped=True)
        return inventory_init(build("products"), build("retailers"), seed)

    report = []
    for module in LOAD_ORDER:
        before = flags[module]
        written = 0
        if not before:
            path = os.path.join(target_dir, module)
            build(module).write.mode("overwrite").parquet(path)
            written = spark.read.parquet(path).count()
            flags[module] = True
            spark.createDataFrame([(module, True)], schemas.LOAD_MARKS).write.mode("append").parquet(marks_path)
        report.append((module, before, written))
    return spark.createDataFrame(report, "module string, created_before boolean, rows_written bigint")


# --- SQL statements of the same results (DuckDB dialect), used as test oracles.

DIM_PRODUCTS_SQL = f"""
select product_card_id as product_id, arg_min(product_name, pos) as product_name,
       arg_min(category_name, pos) as category, arg_min(product_price, pos) as product_price
from ({DISTINCT_LINES_SQL})
group by product_card_id
"""

DIM_RETAILER_KEYS_SQL = f"""
select row_number() over (order by min(pos)) as retailer_id,
       customer_country as retailer_country, customer_state as retailer_state, customer_city as retailer_city
from ({DISTINCT_LINES_SQL})
group by customer_country, customer_state, customer_city
"""

_ADDRESSES_SQL = f"""
select customer_city as city, customer_state as state, {clean_zip_sql("customer_zipcode")} as zip_code,
       customer_country as country, {state_region_sql("customer_state")} as region, 0 as part, pos
from ({DISTINCT_LINES_SQL})
union all
select order_city, order_state, {clean_zip_sql("order_zipcode")}, order_country, order_region, 1, pos
from ({DISTINCT_LINES_SQL})
"""

DIM_LOCATIONS_SQL = f"""
with seq as (select *, row_number() over (order by part, pos) as rn from ({_ADDRESSES_SQL})),
firsts as (select city, state, zip_code, country, region, min(rn) as first_rn from seq group by all)
select row_number() over (order by first_rn) as location_id, city, state, zip_code, country, region
from firsts
"""

DIM_CUSTOMERS_SQL = f"""
with latest as (
  select * from ({DISTINCT_LINES_SQL})
  qualify row_number() over (partition by customer_id order by pos desc) = 1
),
locs as ({DIM_LOCATIONS_SQL})
select c.customer_id,
       (select min(l.location_id) from locs l
         where l.city is not distinct from c.customer_city and l.state is not distinct from c.customer_state
           and l.zip_code is not distinct from {clean_zip_sql("c.customer_zipcode")}
           and l.country is not distinct from c.customer_country
           and l.region is not distinct from {state_region_sql("c.customer_state")}) as location_id,
       c.market, c.customer_fname as first_name, c.customer_lname as last_name, c.customer_segment as segment
from latest c
"""
