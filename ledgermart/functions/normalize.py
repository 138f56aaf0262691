"""Comment text normalisation that Spark has no built-in for.

Unicode NFC needs Python's unicodedata; it runs as an Arrow-batched pandas
UDF, one call per batch of comments, and everything else stays in the JVM.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Latin letters that look like Cyrillic ones in payment comments, mapped to
# the Cyrillic letter they imitate (lower case, applied after case folding).
LATIN_LOOKALIKES = {
    "a": "а", "b": "в", "c": "с", "e": "е", "h": "н", "i": "і", "k": "к", "m": "м",
    "o": "о", "p": "р", "t": "т", "u": "и", "x": "х", "y": "у",
}


@F.pandas_udf(T.StringType())
def nfc_lower(texts: pd.Series) -> pd.Series:
    """Unicode NFC, then lower case; NULL stays NULL."""
    return texts.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).lower(),
                     na_action="ignore")


@F.pandas_udf(T.StringType())
def nfkc_casefold(texts: pd.Series) -> pd.Series:
    """Compatibility form (NFKC) with full case folding; NULL stays NULL."""
    return texts.map(lambda s: None if s is None else unicodedata.normalize("NFKC", s).casefold(),
                     na_action="ignore")


def normalized_comment(comment: Column) -> Column:
    """Comment with case, Unicode form, blanks and Latin look-alikes made not
    to matter: NFKC + casefold, look-alike Latin letters mapped to Cyrillic,
    any run of blanks (non-breaking spaces and line breaks included) turned
    into one space, and the ends trimmed."""
    folded = nfkc_casefold(comment)
    latin = "".join(LATIN_LOOKALIKES)
    cyrillic = "".join(LATIN_LOOKALIKES.values())
    mapped = F.translate(folded, latin, cyrillic)
    return F.trim(F.regexp_replace(mapped, r"[\s   ]+", " "))


def normalized_mask(mask: str) -> str:
    """A mask brought to the same form as normalized comments. Blanks at the ends of
    its fragments go, as they do at the ends of a comment."""
    folded = unicodedata.normalize("NFKC", mask).casefold()
    folded = "%".join(" ".join(part.split()) for part in folded.split("%"))
    return folded.translate(str.maketrans(LATIN_LOOKALIKES))


def words(text: Column) -> Column:
    """Distinct maximal runs of letters (any script)."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0))
