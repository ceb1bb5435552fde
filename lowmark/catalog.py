"""Catalog of tracked level columns and the goods type each is ordered under."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lowmark.schemas import LEVEL_COLUMNS


@dataclass(frozen=True)
class Catalog:
    """Mapping of tracked level columns to goods types.

    A catalog has at most 36 entries, one per level column, so operators compile it into expressions
    instead of joining with it. This also lets Spark prune the untracked columns.
    """

    supplies: Mapping[str, str]

    def __post_init__(self) -> None:
        if not self.supplies:
            raise ValueError("A catalog must track at least one supply")
        if unknown_columns := sorted(set(self.supplies) - set(LEVEL_COLUMNS)):
            raise ValueError(f"Not level columns: {unknown_columns}")
        if len(set(self.goods_types)) != len(self.supplies):
            raise ValueError("Each tracked column needs a goods type of its own")

    @classmethod
    def from_table(cls, df: DataFrame) -> Catalog:
        """Load a catalog from a DataFrame with ``level_column`` and ``goods_type`` columns."""
        rows = df.select("level_column", "goods_type").take(len(LEVEL_COLUMNS) + 1)
        supplies = dict(sorted(rows))
        if len(supplies) != len(rows):
            raise ValueError("The catalog names a level column twice")
        return cls(supplies)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the catalog as a DataFrame with the schema ``from_table`` expects."""
        entries = list(self.supplies.items())
        return spark.createDataFrame(entries, "level_column string, goods_type string")

    @property
    def columns(self) -> list[str]:
        """The tracked level columns."""
        return list(self.supplies)

    @property
    def goods_types(self) -> list[str]:
        """The goods types, in the order of ``columns``."""
        return list(self.supplies.values())

    @property
    def untracked_columns(self) -> list[str]:
        """The level columns that are stored but raise no alerts."""
        return [column for column in LEVEL_COLUMNS if column not in self.supplies]

    def array(self, template: str) -> Column:
        """Build an array in catalog order from a SQL template; ``{cell}`` is the column name."""
        return F.expr(
            f"array({', '.join(template.format(cell=name) for name in self.supplies)})"
        )


# Labels used in the delivery lists. They are join keys, so do not correct the misspelled one.
DEFAULT_CATALOG = Catalog(
    {
        "black_level": "黑",
        "cyan_level": "藍",
        "magenta_level": "紅",
        "yellow_level": "黃",
        "black_drum_level": "黑鼓",
        "cyan_drum_level": "藍鼓",
        "magenta_drum_level": "紅鼓",
        "yellow_drum_level": "黃鼓",
        "drum_kit_level": "drum kit",
        "transfer_kit_level": "transfer kit",
        "fuser_kit_level": "fuser kit",
        "cleaning_kit_level": "clean kit",
        "maintenance_combo_kit_level": "maintainace combo kit",
        "document_feeder_kit_level": "document feeder kit",
        "roller_level": "roller",
    }
)
