"""ASCII-only case conversion.

Spark's built-in case functions build Unicode tables on first use in an executor, which can stall
its tasks for a minute. Text that is known to be ASCII does not need them.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    octet_length,
    substr,
    translate,
    when,
)


def lower_ascii(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def upper_ascii(text: Column) -> Column:
    return translate(text, ascii_lowercase, ascii_uppercase)


def capitalised(word: Column) -> Column:
    return concat(upper_ascii(left(word, lit(1))), substr(word, lit(2)))


def lower(text: Column) -> Column:
    """Lowercase text like Spark's ``lower``, falling back to it only for non-ASCII text."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower_ascii(text)).otherwise(F.lower(text))
