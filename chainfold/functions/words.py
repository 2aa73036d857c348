"""Arrow-batched conversion of 256-bit ABI words to exact decimal text.

Spark's ``conv`` stops at 64 bits and its decimals at 38 digits, while an
unsigned ABI word can hold 78 digits. This is the one Python step of the index:
a vectorised helper that turns every word of a log into decimal text in a
single Arrow batch call, so each row crosses the JVM boundary once.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _word_to_decimal(word: str | None) -> str | None:
    if word is None or word == "":
        return None
    try:
        return str(int(word, 16))
    except ValueError:
        return None


@F.pandas_udf(T.ArrayType(T.StringType()))
def words_to_decimal(words: pd.Series) -> pd.Series:
    """Map an array of 64-digit hex words to their unsigned decimal text."""
    return words.map(lambda ws: None if ws is None else [_word_to_decimal(w) for w in ws])


# Else a filter on decoded values converts all words a second time, with Python workers of its own.
words_to_decimal = words_to_decimal.asNondeterministic()
