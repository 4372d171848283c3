"""Promotion terms and the deep-discount flag."""

from __future__ import annotations

from clickfunnel.functions import promo

TERMS = [
    (1000, 20, 30, 10, 50),
    (1001, 25, 10, 0, 100),
    (1002, 10, 30, 0, 100),
    (1003, 0, 10, 0, 100),
    (1005, 20, 25, 10, 20),
    (1011, 10, 15, 0, 100),
    (1050, 25, 30, 10, 10),
]


def test_terms(spark):
    df = spark.createDataFrame([(t[0],) for t in TERMS], "productId int")
    got = sorted(tuple(r) for r in promo.product_terms(df).collect())
    assert got == TERMS


def test_deep_discount(spark):
    df = spark.createDataFrame([(25, 0), (20, 5), (25, 5), (20, 10)], "productDiscountPct int, cartDiscountPct int")
    got = [r.deepDiscount for r in promo.with_deep_discount_flag(df).collect()]
    assert got == [False, False, True, True]


def test_broken_rules(spark):
    cols = "productId int, retailPrice int, productDiscountPct int, cartDiscountPct int, marginPct int"
    df = spark.createDataFrame(
        [
            (1001, 50, 25, 5, 10),   # within every rule
            (1001, 0, 20, 10, 30),   # breaks all four
            (1005, 21, 0, 5, 25),    # cart and price
        ],
        cols,
    )
    got = [r.broken for r in promo.promo_terms_mismatch(df).orderBy("retailPrice").collect()]
    assert got == [["margin", "product_discount", "cart_discount", "price"], ["cart_discount", "price"]]
