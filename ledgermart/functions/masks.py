"""Payment-comment masks that classify postings as vehicle or food payments.

A mask is a SQL LIKE pattern matched case-sensitively against the raw
comment as a substring test; '%' matches any text, line breaks included.
The lists are the established patterns, kept in their order,
quirks included: several vehicle masks mix Latin and Cyrillic look-alike
letters, the Kia and Mitsubishi masks are fused into one, two masks end in a
space, and 'ам', 'сх' and 'см' are what remains of masks whose backslash was
lost. They are data, so callers may pass their own lists.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Vehicle masks (50): a posting counts towards CarsAmt when it matches none.
VEHICLE_MASKS: tuple[str, ...] = (
    "%а/м%", "%ам%", "%автомобиль %", "%автомобили %", "%транспорт%", "%трансп%средс%",
    "%легков%", "%тягач%", "%вин%", "%vin%", "%viн:%", "%fоrd%", "%форд%", "%кiа%", "%кия%",
    "%киа%%мiтsuвisнi%",
    "%мицубиси%", "%нissан%", "%ниссан%", "%sсанiа%", "%вмw%", "%бмв%", "%аudi%", "%ауди%",
    "%jеер%", "%джип%",
    "%vоlvо%", "%вольво%", "%тоyота%", "%тойота%", "%тоиота%", "%нyuнdаi%", "%хендай%",
    "%rенаulт%", "%рено%",
    "%реugеот%", "%пежо%", "%lаdа%", "%лада%", "%dатsuн%", "%додж%", "%меrсеdеs%",
    "%мерседес%", "%vоlкswаgен%",
    "%фольксваген%", "%sкоdа%", "%шкода%", "%самосвал%", "%rover%", "%ровер%",
)

# Food masks (62): a posting counts towards FoodAmt when it matches any.
FOOD_MASKS: tuple[str, ...] = (
    "%сою%", "%соя%", "%зерно%", "%кукуруз%", "%масло%", "%молок%", "%молоч%", "%мясн%",
    "%мясо%", "%овощ%", "%подсолн%", "%пшениц%", "%рис%", "%с/х%прод%", "%с/х%товар%",
    "%сх%прод%", "%сх%товар%",
    "%сахар%", "%сельск%прод%", "%сельск%товар%", "%сельхоз%прод%", "%сельхоз%товар%",
    "%семен%", "%семечк%",
    "%сено%%", "%%соев%", "%фрукт%", "%яиц%", "%ячмен%", "%картоф%", "%томат%", "%говя%",
    "%свин%", "%курин%",
    "%куриц%", "%рыб%", "%алко%", "%чаи%", "%кофе%", "%чипс%", "%напит%", "%бакале%",
    "%конфет%", "%колбас%",
    "%морож%", "%с/м%", "%см%", "%консерв%", "%пищев%", "%питан%", "%сыр%", "%макарон%",
    "%лосос%", "%треск%",
    "%саир%", "%филе%", "%хек%", "%хлеб%", "%какао%", "%кондитер%", "%пиво%", "%ликер%",
)


def mask_matches(comment: Column, mask: str) -> Column:
    """One LIKE mask as substring tests.

    '%a%' is a plain substring test. '%a%b%' holds when b occurs after the end
    of the first occurrence of a (the earliest end leaves the most room), so
    each fragment is searched once from where the previous one ended; this is
    the LIKE result without the backtracking regex LIKE compiles to. Masks
    with '_' or a backslash keep the LIKE operator itself."""
    if "_" in mask or "\\" in mask:
        return comment.like(mask)
    parts = [p for p in mask.split("%") if p]
    if not parts:
        return comment.like(mask)
    inner = not (mask.startswith("%") and mask.endswith("%"))
    if inner:
        return comment.like(mask)
    if len(parts) == 1:
        return comment.contains(parts[0])
    # position just past the previous fragment; 0 once one is missing, and
    # locate from position 0 finds nothing, so a miss carries through
    after = F.lit(1)
    for part in parts:
        pos = _locate_from(part, comment, after)
        after = F.when(pos > 0, pos + F.lit(len(part))).otherwise(F.lit(0))
    return F.when(comment.isNotNull(), after > 0)


def _locate_from(part: str, comment: Column, start: Column) -> Column:
    """1-based position of `part` in comment at or after `start`, 0 if absent."""
    return F.call_function("locate", F.lit(part), comment, start)


def _is_plain(mask: str) -> bool:
    """Whether the mask only asks for pieces of text in order, anywhere in the comment."""
    return bool(mask.strip("%")) and mask[0] == mask[-1] == "%" and not {"_", "\\"} & set(mask)


def _shared_pattern(texts: Sequence[Sequence[str]]) -> str:
    """A regular expression for any of the texts, each a sequence of single patterns, in
    which texts that begin alike share their beginning."""
    if not all(texts):
        return ""
    by_first: dict[str, list[Sequence[str]]] = {}
    for text in texts:
        by_first.setdefault(text[0], []).append(text[1:])
    return "(?:" + "|".join(first + _shared_pattern(rest) for first, rest in by_first.items()) + ")"


def matches_any(comment: Column, masks: Sequence[str]) -> Column:
    """TRUE when the comment matches at least one mask, NULL for a NULL comment.

    Plain masks are looked for together, in one pass over the comment."""
    if not masks:
        return F.when(comment.isNotNull(), F.lit(False))
    plain = [[p for p in m.split("%") if p] for m in masks if _is_plain(m)]
    tests = [mask_matches(comment, m) for m in masks if not _is_plain(m)]
    if plain:
        letters = [[*map(re.escape, first), *(x for p in rest for x in (".*", *map(re.escape, p)))]
                   for first, *rest in plain]
        tests.append(comment.rlike("(?s)" + _shared_pattern(letters)))
    return reduce(lambda acc, t: acc | t, tests)


def matches_any_at_once(comment: Column, masks: Sequence[str]) -> Column:
    """The same as `matches_any`, by a Python worker: Arrow looks for all masks in one pass
    over the text, so the time hardly grows with their number. It compares bytes, which finds
    the same as comparing letters."""
    plain = [m for m in masks if _is_plain(m)]
    if not plain:
        return matches_any(comment, masks)
    pattern = "(?s)" + "|".join(".*".join(re.escape(p) for p in m.split("%") if p) for m in plain)

    @F.arrow_udf("boolean")
    def found(comments: pa.Array) -> pa.Array:
        return pc.match_substring_regex(comments.cast(pa.binary()), pattern)

    others = [m for m in masks if m not in plain]
    return found(comment) | matches_any(comment, others) if others else found(comment)


def matches_none(comment: Column, masks: Sequence[str]) -> Column:
    """TRUE when a non-NULL comment matches no mask; NULL for a NULL comment."""
    return ~matches_any(comment, masks)


def is_vehicle(comment: Column, masks: Sequence[str] = VEHICLE_MASKS) -> Column:
    return matches_any(comment, masks)


def is_food(comment: Column, masks: Sequence[str] = FOOD_MASKS) -> Column:
    return matches_any(comment, masks)
