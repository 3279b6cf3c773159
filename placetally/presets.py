"""Built-in lookup tables for registers that do not provide their own."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from placetally.sources.lists import AddressRule, NameFix, inline_table
from placetally.sources.schemas import SCHEMAS


@dataclass(frozen=True)
class Preset:
    """A province's place hierarchy, name fixes and address rules."""

    subdistricts: Mapping[str, Sequence[str]]
    name_fixes: Sequence[NameFix]
    address_rules: Sequence[AddressRule]

    def tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        """Return the three lookups as DataFrames to pass to ``Register.with_tables``."""
        pairs = [
            (district, name)
            for district, names in self.subdistricts.items()
            for name in names
        ]
        rows = {
            "place_hierarchy": [
                (row_id, *pair) for row_id, pair in enumerate(pairs, start=1)
            ],
            "name_fixes": self.name_fixes,
            "address_rules": self.address_rules,
        }
        return {name: inline_table(spark, rows[name], SCHEMAS[name]) for name in rows}


WESTERN_CAPE = Preset(
    # The province's six health districts and their 32 subdistricts.
    subdistricts={
        "Cape Town": (
            "Eastern",
            "Khayelitsha",
            "Klipfontein",
            "Mitchells Plain",
            "Northern",
            "Southern",
            "Tygerberg",
            "Western",
        ),
        "Cape Winelands": (
            "Breede Valley",
            "Drakenstein",
            "Langeberg",
            "Stellenbosch",
            "Witzenberg",
        ),
        "Central Karoo": ("Beaufort West", "Laingsburg", "Prince Albert"),
        "Garden Route": (
            "Bitou",
            "George",
            "Hessequa",
            "Kannaland",
            "Knysna",
            "Mossel Bay",
            "Oudtshoorn",
        ),
        "Overberg": ("Cape Agulhas", "Overstrand", "Swellendam", "Theewaterskloof"),
        "West Coast": (
            "Bergrivier",
            "Cederberg",
            "Matzikama",
            "Saldanha Bay",
            "Swartland",
        ),
    },
    # Municipal titles and former names that the geocoder and the postal map use for these places.
    name_fixes=(
        NameFix(1, "district", "rename", "Cape Town Metro", "Cape Town"),
        NameFix(
            2,
            "district",
            "rename",
            "City of Cape Town Metropolitan Municipality",
            "Cape Town",
        ),
        NameFix(3, "district", "remove", "District Municipality"),
        NameFix(4, "district", "rename", "Eden", "Garden Route"),
        NameFix(5, "subdistrict", "remove", "cape town "),
        NameFix(6, "subdistrict", "remove", "Health sub-District"),
        NameFix(7, "subdistrict", "remove", "Local Municipality"),
        NameFix(8, "subdistrict", "remove", "Municipality"),
        NameFix(
            9,
            "subdistrict",
            "rename",
            "Browns Farm, Cross Roads, Philippi, Nyanga and Guguletu",
            "Mitchells Plain",
        ),
    ),
    # Suburb names and subdistrict tags as entered by clerks, including misspellings.
    address_rules=(
        AddressRule(1, [3], ["(kli)"], "Cape Town", "Klipfontein"),
        AddressRule(2, [3], ["phillipi (sou)"], "Cape Town", "Mitchells Plain"),
        AddressRule(3, [3], ["cape town (sou)"], "Cape Town", "Southern"),
        AddressRule(
            4, [3], ["PHILLIPI (MIT)"], "Cape Town", "Mitchells Plain", overwrites=True
        ),
        AddressRule(5, [3], ["Khayelitsha", "(kha)"], "Cape Town", "Khayelitsha"),
        AddressRule(6, [3], ["GREENPOINT"], "Cape Town", "Western"),
        AddressRule(7, [3, 4], ["CLANWILLIAM"], "West Coast", "Cederberg"),
        AddressRule(8, [1, 2, 3], ["philippi"], "Cape Town", "Mitchells Plain"),
        AddressRule(9, [3], ["(tyg)"], "Cape Town", "Tygerberg"),
        AddressRule(10, [3], ["PARLIAMENT"], "Cape Town", "Northern"),
        AddressRule(11, [3], ["CAMPS BAY"], "Cape Town", "Eastern"),
        AddressRule(12, [3], ["PAROW (NOR)"], "Cape Town", "Northern"),
        AddressRule(13, [3], ["(wes)"], "Cape Town", "Western"),
    ),
)

PRESETS = {"western-cape": WESTERN_CAPE}
