"""Price reconstruction at ingest and the staging discount columns.

At ingest a product's options are overlaid with its best prices, a missing
list price is back-computed from the option's rate or the product's
fallback rate (rounded half to even, as floating point), and the options
are nested, in source order, into the embedded price list.

In staging each stored option gets a discount flag, a reconstructed list
price, a discount amount and a discount rate, rounded half up with exact
integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curato.functions.columns import DISCOUNT_MARK
from curato.schemas import PRICE_ELEMENT


def fallback_discount(best: DataFrame, products: DataFrame | None = None) -> DataFrame:
    """Per run and product, the rate of the grade with the smallest first
    position among grades with a positive rate; 0 when there is none.

    `best` is the output of `read_best_prices`.  When `products` (run_id,
    exhibition_id) is given, every one of them gets a row, 0 by default.
    """
    positive = best.where(F.col("discount_rate") > 0)
    rates = positive.groupBy("run_id", "exhibition_id").agg(
        F.min_by("discount_rate", "first_pos").alias("fallback_rate")
    )
    if products is None:
        return rates
    return products.join(rates, ["run_id", "exhibition_id"], "left").select(
        "run_id", "exhibition_id", F.coalesce("fallback_rate", F.lit(0.0)).alias("fallback_rate")
    )


def _impute(sales: Column, rate: Column) -> Column:
    """sales / (1 - rate/100) rounded half to even; NULL for rates of 100 or more."""
    value = sales.cast("double") / (F.lit(1.0) - rate.cast("double") / F.lit(100.0))
    return F.when(rate < 100, F.rint(value).try_cast("int"))


def reconstruct_prices(items: DataFrame, best: DataFrame) -> DataFrame:
    """Overlay best prices on flattened options and back-compute list prices.

    `items` is `flatten_prices` output (extra columns are carried along);
    `best` is `read_best_prices` output of the same runs.
    """
    fallback = fallback_discount(best)
    b = best.select(
        "run_id",
        "exhibition_id",
        "price_grade",
        F.col("origin_price").alias("_b_origin"),
        F.col("discount_rate").alias("_b_rate"),
    )
    joined = items.join(b, ["run_id", "exhibition_id", "price_grade"], "left").join(
        fallback, ["run_id", "exhibition_id"], "left"
    )
    origin = F.coalesce(F.nullif(F.col("_b_origin"), F.lit(0)), F.col("item_origin_price"))
    rate = F.coalesce(F.nullif(F.col("_b_rate"), F.lit(0.0)), F.col("item_discount_rate"))
    f = F.coalesce(F.col("fallback_rate"), F.lit(0.0))
    sales = F.col("sales_price")
    needs = (origin == 0) & (sales > 0)
    new_origin = (
        F.when(needs & (rate > 0), _impute(sales, rate))
        .when(needs & (f > 0), _impute(sales, f))
        .otherwise(origin)
    )
    new_rate = F.when(needs & ~F.coalesce(rate > 0, F.lit(False)) & (f > 0), f).otherwise(rate)
    extra = [c for c in items.columns if c not in ("item_origin_price", "item_discount_rate")]
    return joined.select(
        *extra,
        new_origin.alias("origin_price"),
        new_rate.alias("discount_rate"),
    )


RECONSTRUCTED_COLUMNS = (
    "run_id",
    "exhibition_id",
    "grade_pos",
    "type_pos",
    "item_pos",
    "seat_grade_name",
    "price_type_name",
    "price_grade",
    "price_type_code",
    "sales_price",
    "origin_price",
    "discount_rate",
)


def collect_price_list(reconstructed: DataFrame) -> DataFrame:
    """Per run and product, the embedded price list in source order.

    Free options are included.  `reconstructed` must carry `element_name`
    (the item's grade name, NULL when missing).  A product's list is
    bounded by its own options, so the grouping never builds a large array.
    """
    element = F.struct(
        F.col("grade_pos"),
        F.col("type_pos"),
        F.col("item_pos"),
        F.col("element_name").alias("name"),
        F.col("sales_price").alias("price"),
        F.col("price_type_name").alias("type"),
        F.col("seat_grade_name").alias("seat_grade"),
        F.col("origin_price").cast("int").alias("origin_price"),
        F.col("discount_rate").try_cast(PRICE_ELEMENT["discount_rate"].dataType).alias("discount_rate"),
    )
    ordered = F.array_sort(F.collect_list(element))
    names = ("name", "price", "type", "seat_grade", "origin_price", "discount_rate")
    as_element = F.transform(ordered, lambda e: F.struct(*[e[n].alias(n) for n in names]))
    return reconstructed.groupBy("run_id", "exhibition_id").agg(as_element.alias("prices_raw"))


# ---------------------------------------------------------------- staging


def _not_discount(name: Column) -> Column:
    """Three-valued: the type name lacks the discount marker (NULL for NULL)."""
    return ~F.contains(name, F.lit(DISCOUNT_MARK))


def _rate_hundredths(rate: Column) -> Column:
    return (rate.cast("decimal(7,2)") * F.lit(100)).cast("decimal(38,0)")


def _half_up_div(num: Column, den: Column) -> Column:
    """round(num / den) half up for num >= 0, den > 0, exact."""
    a = F.lit(2) * num + den
    b = F.lit(2) * den
    return ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")


def is_discount(name) -> Column:
    name = F.col(name) if isinstance(name, str) else name
    return F.coalesce(F.contains(name, F.lit(DISCOUNT_MARK)), F.lit(False))


def origin_price_calc(name: Column, sales: Column, origin: Column, rate: Column) -> Column:
    s = sales.cast("decimal(38,0)")
    r = _rate_hundredths(rate)
    d = F.lit(10000) - r
    from_rate = F.when(d > 0, _half_up_div(F.lit(10000) * s, d).try_cast("int"))
    return (
        F.when(_not_discount(name), sales)
        .when(origin > 0, origin)
        .when(rate > 0, from_rate)
    )


def discount_amount(name: Column, sales: Column, origin: Column, rate: Column) -> Column:
    s = sales.cast("decimal(38,0)")
    r = _rate_hundredths(rate)
    d = F.lit(10000) - r
    from_rate = F.when(d > 0, _half_up_div(s * r, d).try_cast("int"))
    return (
        F.when(_not_discount(name), F.lit(0))
        .when((origin > 0) & (origin > sales), origin - sales)
        .when(rate > 0, from_rate)
    )


def discount_rate_calc(name: Column, sales: Column, origin: Column, rate: Column) -> Column:
    o = origin.cast("decimal(38,0)")
    s = sales.cast("decimal(38,0)")
    tenths = _half_up_div(F.lit(1000) * (o - s), o)
    return (
        F.when(_not_discount(name), F.lit(0).cast("decimal(5,2)"))
        .when(rate > 0, rate.cast("decimal(5,2)"))
        .when((origin > 0) & (origin > sales), (tenths / F.lit(10)).try_cast("decimal(5,2)"))
    )


def staging_price_columns(df: DataFrame) -> DataFrame:
    """Adds is_discount, origin_price_calc, discount_amount and discount_rate_calc."""
    name, sales = F.col("price_type_name"), F.col("sales_price")
    origin, rate = F.col("origin_price"), F.col("discount_rate")
    return df.select(
        "*",
        is_discount(name).alias("is_discount"),
        origin_price_calc(name, sales, origin, rate).alias("origin_price_calc"),
        discount_amount(name, sales, origin, rate).alias("discount_amount"),
        discount_rate_calc(name, sales, origin, rate).alias("discount_rate_calc"),
    )
