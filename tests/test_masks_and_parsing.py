"""Mask semantics and decimal-comma parsing on hand-picked values."""

import decimal
import re

import pytest
from pyspark.sql import functions as F

from ledgermart.functions.masks import FOOD_MASKS, VEHICLE_MASKS, is_food, is_vehicle, matches_any, matches_any_at_once
from ledgermart.functions.parsing import parse_amount, parse_rate

MASK_CASES = [
    ("оплата за молоко", False, True),
    ("за автомобиль форд", True, False),
    ("трансп. средство", True, False),
    ("сельхоз. продукция", False, True),
    ("свинина", True, True),
    ("юрист", False, True),
    ("Молоко", False, False),
    ("лизинг ford", False, False),
    ("автомобиль", False, False),
    ("киа", False, False),
    ("а/м", True, False),
    ("а\\м", False, False),
    ("реклама", True, False),
    ("смета", False, True),
    ("оплата\nтрансп\nсредства", True, False),
    (None, None, None),
]


def test_mask_lists_have_their_sizes():
    assert len(VEHICLE_MASKS) == 50 and len(FOOD_MASKS) == 62


def test_mask_cases(spark):
    df = spark.createDataFrame([(c,) for c, _, _ in MASK_CASES], "Comment string")
    got = df.select("Comment", is_vehicle(F.col("Comment")).alias("v"),
                    is_food(F.col("Comment")).alias("f")).collect()
    assert [(r.Comment, r.v, r.f) for r in got] == MASK_CASES


def test_all_masks_at_once(spark):
    df = spark.createDataFrame([(c,) for c, _, _ in MASK_CASES], "Comment string")

    def search(masks):
        return df.select("Comment", matches_any_at_once(F.col("Comment"), masks).alias("hit"))

    assert [r.hit for r in search(VEHICLE_MASKS).collect()] == [v for _, v, _ in MASK_CASES]
    assert [r.hit for r in search(FOOD_MASKS).collect()] == [f for _, _, f in MASK_CASES]
    other = search(["%мол_ко", "%форд%", "свин%"]).collect()
    assert {r.Comment for r in other if r.hit} == {"за автомобиль форд", "оплата за молоко", "свинина"}

    def plan(masks):
        return re.sub(r"#\d+", "", search(masks)._jdf.queryExecution().optimizedPlan().toString())

    assert len(plan(FOOD_MASKS)) == len(plan(FOOD_MASKS[:1]))


def test_a_comment_is_searched_once_for_all_masks_without_python(spark):
    df = spark.createDataFrame([(c,) for c in ("филе", "с/х\nпрод", "прод с/х", "a_b", "мол.ко", None)], "Comment string")
    masks = ["%с/х%прод%", "%фил%", "%филе%", "%мол.к%", "%a\\_b", "%x_y%"]
    hits = df.select(matches_any(F.col("Comment"), masks).alias("hit"))
    assert [r.hit for r in hits.collect()] == [True, True, False, True, True, None]
    plan = df.select(is_food(F.col("Comment")).alias("hit"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == 1 and "Contains" not in plan and "Python" not in plan


AMOUNTS = [
    ("1234,56", "1234.56"), ("500", "500.00"), ("0,004", "0.00"), (" 150,00 ", "150.00"),
    ("150.00", "150.00"), ("-500,00", "-500.00"), ("0,005", "0.01"), ("1 000,50", None),
    ("1.000,50", None), ("n/a", None), ("", None), (None, None), ("1e3", None),
    ("12345678901234567", None), ("1234567890123456", "1234567890123456.00"),
]


@pytest.mark.parametrize("text,want", AMOUNTS)
def test_parse_amount(spark, text, want):
    got = spark.createDataFrame([(text,)], "a string").select(parse_amount("a")).first()[0]
    assert got == (None if want is None else decimal.Decimal(want))


def test_parse_rate_keeps_six_places(spark):
    rows = spark.createDataFrame([("63.9000",), ("8,937012",), ("н/д",)], "r string")
    got = [r[0] for r in rows.select(parse_rate("r")).collect()]
    assert got == [decimal.Decimal("63.900000"), decimal.Decimal("8.937012"), None]


def test_mask_search_equals_like_on_random_comments(spark):
    """Random comments assembled from mask fragments and noise: each mask's
    substring search agrees with Spark's LIKE, NULL included."""
    import random

    from ledgermart.functions.masks import mask_matches

    rng = random.Random(20200102)
    fragments = [p for m in VEHICLE_MASKS + FOOD_MASKS for p in m.split("%") if p]
    noise = list("абвгдеёжзийклмнопрстуфхцчшщъыьэюяАМСТaeopcxyiк/ \n.,-\\0123456789")
    comments = [None]
    for _ in range(3000):
        parts = []
        for _ in range(rng.randint(0, 6)):
            if rng.random() < 0.5:
                frag = rng.choice(fragments)
                cut = rng.randint(0, len(frag))
                parts.append(frag if rng.random() < 0.6 else frag[:cut])
            else:
                parts.append("".join(rng.choice(noise) for _ in range(rng.randint(0, 5))))
        comments.append("".join(parts))
    df = spark.createDataFrame([(c,) for c in comments], "Comment string")
    c = F.col("Comment")
    masks = VEHICLE_MASKS + FOOD_MASKS
    checks = [(mask_matches(c, m).eqNullSafe(c.like(m))).alias(f"m{i}")
              for i, m in enumerate(masks)]
    row = df.select(*checks).agg(*[F.min(F.col(f"m{i}").cast("int")).alias(f"m{i}")
                                   for i in range(len(masks))]).first()
    assert all(v == 1 for v in row), [m for m, v in zip(masks, row) if v != 1]
