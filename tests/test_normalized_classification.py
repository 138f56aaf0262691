"""Normalised comment classification ignores case, blanks, Unicode form and
Latin look-alike letters, while the raw flags keep the exact-match rule."""

import unicodedata

from ledgermart.operators.text import classify_comments_normalized
from ledgermart import schemas

# Made-up payment comments for the test.
CASES = {
    "ОПЛАТА ЗА МОЛОКО": (False, True),
    "оплата  за молоко": (False, True),
    unicodedata.normalize("NFD", "поставка семечки, йогурт"): (False, True),
    "лизинг ford": (True, False),
    "Лизинг FORD focus": (True, False),
    "аренда офиса": (False, False),
}


def test_normalized_flags(spark):
    rows = [(1, 2, None, "1,00", "RUB", c, None) for c in CASES]
    df = spark.createDataFrame(rows, schemas.OPERATIONS_LOADED)
    got = {r.Comment: (r.vehicle, r.food) for r in classify_comments_normalized(df).collect()}
    assert got == CASES
    raw = {r.Comment: (r.vehicle_raw, r.food_raw) for r in classify_comments_normalized(df).collect()}
    assert raw["ОПЛАТА ЗА МОЛОКО"] == (False, False)
    assert raw["лизинг ford"] == (False, False)
