"""Promotion terms of a product, derived from its id by fixed rules.

The rules are checked in order and the first match wins. They give a product's
list terms, which an event without a promotion does not carry, so the columns
are added under a prefix instead of overwriting an event's own values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Deep discount: product and cart discounts together above this many percent.
DEEP_DISCOUNT_THRESHOLD = 25


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _divisible(pid: Column, d: int) -> Column:
    return pid % d == 0


def list_product_discount_pct(pid: Column | str) -> Column:
    """25 if the id is divisible by 7, else 20 if by 5, else 10 if by 3, else 0."""
    pid = _col(pid)
    return (
        F.when(_divisible(pid, 7), 25).when(_divisible(pid, 5), 20).when(_divisible(pid, 3), 10).otherwise(0)
    ).cast("int")


def list_margin_pct(pid: Column | str) -> Column:
    """30 if the id is divisible by 2, else 25 if by 5, else 15 if by 3, else 10."""
    pid = _col(pid)
    return (
        F.when(_divisible(pid, 2), 30).when(_divisible(pid, 5), 25).when(_divisible(pid, 3), 15).otherwise(10)
    ).cast("int")


def list_min_cart_discount_pct(pid: Column | str) -> Column:
    """10 if the id is divisible by 5, else 0."""
    pid = _col(pid)
    return F.when(_divisible(pid, 5), 10).otherwise(0).cast("int")


def list_max_retail_price(pid: Column | str) -> Column:
    """100 if the id is not divisible by 5, else 50 if not by 3, else 20 if not by 2, else 10."""
    pid = _col(pid)
    return (
        F.when(~_divisible(pid, 5), 100).when(~_divisible(pid, 3), 50).when(~_divisible(pid, 2), 20).otherwise(10)
    ).cast("int")


def promo_terms(pid: Column | str = "productId", prefix: str = "list_") -> list[Column]:
    """The four list terms of a product as named columns."""
    return [
        list_product_discount_pct(pid).alias(f"{prefix}productDiscountPct"),
        list_margin_pct(pid).alias(f"{prefix}marginPct"),
        list_min_cart_discount_pct(pid).alias(f"{prefix}minCartDiscountPct"),
        list_max_retail_price(pid).alias(f"{prefix}maxRetailPrice"),
    ]


def with_promo_terms(df: DataFrame, pid: str = "productId", prefix: str = "list_") -> DataFrame:
    """``df`` with the list terms of its product appended."""
    return df.select("*", *promo_terms(pid, prefix))


def product_terms(df: DataFrame, pid: str = "productId") -> DataFrame:
    """One row per distinct product of ``df`` with its list terms."""
    products = df.select(pid).distinct()
    return products.select(pid, *promo_terms(pid))


def deep_discount(product_pct: Column | str = "productDiscountPct", cart_pct: Column | str = "cartDiscountPct") -> Column:
    """Whether the two discounts add up to more than 25 percent."""
    return (_col(product_pct) + _col(cart_pct)) > DEEP_DISCOUNT_THRESHOLD


def with_deep_discount_flag(df: DataFrame) -> DataFrame:
    """``df`` with a boolean ``deepDiscount`` column."""
    return df.withColumn("deepDiscount", deep_discount())


def broken_rules(pid: Column | str = "productId") -> Column:
    """The promotion rules an event breaks, in a fixed order, as an array of names.

    ``margin``: the margin differs from the list margin; ``product_discount``:
    the product discount is neither 0 nor the list discount; ``cart_discount``:
    the cart discount is not 0 or 10 for ids divisible by 5, not 0 or 5 for
    others; ``price``: the price lies outside 1 to the list maximum.
    """
    pid = _col(pid)
    margin = F.col("marginPct") != list_margin_pct(pid)
    product = ~F.col("productDiscountPct").isin(0) & (F.col("productDiscountPct") != list_product_discount_pct(pid))
    allowed_cart = F.when(_divisible(pid, 5), F.array(F.lit(0), F.lit(10))).otherwise(F.array(F.lit(0), F.lit(5)))
    cart = ~F.array_contains(allowed_cart, F.col("cartDiscountPct"))
    price = (F.col("retailPrice") < 1) | (F.col("retailPrice") > list_max_retail_price(pid))
    flags = [
        F.when(margin, F.lit("margin")),
        F.when(product, F.lit("product_discount")),
        F.when(cart, F.lit("cart_discount")),
        F.when(price, F.lit("price")),
    ]
    return F.array_compact(F.array(*flags))


def promo_terms_mismatch(events: DataFrame) -> DataFrame:
    """Events that break at least one promotion rule, with the list ``broken``."""
    flagged = events.withColumn("broken", broken_rules())
    return flagged.where(F.size("broken") > 0)
