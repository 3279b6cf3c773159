"""Test the ASCII case conversion functions against hand-computed results."""

from pyspark.sql.functions import col

from placetally.llm.casing import capitalised, lower, lower_ascii, upper_ascii
from tests.support import collect_sorted_rows


def test_only_unicode_lower_converts_non_ascii_letters(table):
    texts = ["", "aZ_09", "Éé Aa", "word"]
    converters = (lower_ascii, upper_ascii, capitalised, lower)
    df = table(list(enumerate([None, *texts])), "number int, text string")
    actual = collect_sorted_rows(
        df.select("number", *(convert(col("text")) for convert in converters))
    )
    assert [row[1:] for row in actual] == [
        (None, None, None, None),
        ("", "", "", ""),
        ("az_09", "AZ_09", "AZ_09", "az_09"),
        ("Éé aa", "Éé AA", "Éé Aa", "éé aa"),
        ("word", "WORD", "Word", "word"),
    ]
