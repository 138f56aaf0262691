"""Comment-level views of the ledger: mask filters, word frequencies and
normalised classification."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermart.functions.masks import FOOD_MASKS, VEHICLE_MASKS, matches_any
from ledgermart.functions.normalize import nfc_lower, normalized_comment, normalized_mask, words
from ledgermart.session import ship_package


def comments_matching(operations: DataFrame, masks: Sequence[str], match: bool) -> DataFrame:
    """Distinct non-NULL comments matching any mask (match=True) or none
    (match=False), with the number of postings carrying each.

    Postings are counted per comment first (partial aggregation), so the mask
    test runs once per distinct comment rather than once per posting."""
    per_comment = (operations.where(F.col("Comment").isNotNull())
                   .groupBy("Comment").agg(F.count(F.lit(1)).alias("postings")))
    hit = matches_any(F.col("Comment"), masks)
    return per_comment.where(hit if match else ~hit)


def vehicle_free_comments(operations: DataFrame, masks: Sequence[str] = VEHICLE_MASKS) -> DataFrame:
    return comments_matching(operations, masks, match=False)


def food_comments(operations: DataFrame, masks: Sequence[str] = FOOD_MASKS) -> DataFrame:
    return comments_matching(operations, masks, match=True)


def heavy_words(operations: DataFrame, share: float = 0.01) -> DataFrame:
    """Words found in more than `share` of the non-NULL comments, with the
    number of postings containing each.

    Comments are NFC-normalised and lower-cased, split into letter runs and
    de-duplicated per posting; word counts combine map-side, so only one row
    per word and task crosses the shuffle. The counts are exact, which is
    within any error an approximate sketch would be allowed."""
    ship_package(operations.sparkSession)
    comments = operations.where(F.col("Comment").isNotNull())
    # a comment is normalised once, however many postings carry it
    texts = comments.groupBy("Comment").agg(F.count(F.lit(1)).alias("_rows")).select(
        nfc_lower(F.col("Comment")).alias("_text"), "_rows")
    per_word = (texts.select(F.explode(words(F.col("_text"))).alias("word"), "_rows")
                .groupBy("word").agg(F.sum("_rows").alias("rows")))
    total = comments.select(F.count(F.lit(1))).scalar()
    return per_word.where(F.col("rows") > total * F.lit(share)).select("word", "rows")


def classify_comments_normalized(operations: DataFrame,
                                 vehicle_masks: Sequence[str] = VEHICLE_MASKS,
                                 food_masks: Sequence[str] = FOOD_MASKS) -> DataFrame:
    """Per distinct comment: the raw mask flags and flags after normalisation
    (case, blanks, Unicode form and Latin look-alike letters ignored)."""
    ship_package(operations.sparkSession)
    per_comment = (operations.where(F.col("Comment").isNotNull())
                   .groupBy("Comment").agg(F.count(F.lit(1)).alias("postings")))
    norm = per_comment.withColumn("normalized", normalized_comment(F.col("Comment")))
    v_norm = tuple(dict.fromkeys(normalized_mask(m) for m in vehicle_masks))
    f_norm = tuple(dict.fromkeys(normalized_mask(m) for m in food_masks))
    return norm.select(
        "Comment", "normalized", "postings",
        matches_any(F.col("Comment"), vehicle_masks).alias("vehicle_raw"),
        matches_any(F.col("normalized"), v_norm).alias("vehicle"),
        matches_any(F.col("Comment"), food_masks).alias("food_raw"),
        matches_any(F.col("normalized"), f_norm).alias("food"))
