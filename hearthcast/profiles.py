"""Dataset profiles and feature name mappings for the house and district price models."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from hearthcast.functions.numbers import all_finite


@dataclass(frozen=True)
class DatasetProfile:
    """A feature table and the message format for its rows.

    ``columns`` maps each wire field to its table column, in model input order. Models always name their
    inputs by wire field, so a saved model can score requests without extra configuration.
    """

    store: str
    table: str
    key: str
    label: str
    columns: dict[str, str]

    @property
    def wire_fields(self) -> list[str]:
        return list(self.columns)

    @property
    def features(self) -> list[str]:
        return list(self.columns.values())

    def as_wire_fields(self) -> list[Column]:
        """Return the feature columns cast to double and aliased to their wire field names."""
        return [
            col(column).cast("double").alias(wire_field)
            for wire_field, column in self.columns.items()
        ]

    def as_features(self) -> list[Column]:
        """Return the decoded wire fields aliased to their table column names."""
        return [
            col(wire_field).alias(column) for wire_field, column in self.columns.items()
        ]

    def scorable(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose features are all finite."""
        return df.filter(all_finite(self.features))

    def usable(self, df: DataFrame) -> DataFrame:
        """Filter to rows with finite features and label, as required for training and evaluation."""
        return df.filter(all_finite([*self.features, self.label]))


# Maps house request wire fields to table columns. Prices are in dollars.
HOUSE = DatasetProfile(
    store="house",
    table="houses",
    key="house_id",
    label="house_price",
    columns={
        "f_4012": "square_footage",
        "f_3": "num_bedrooms",
        "f_12": "num_bathrooms",
        "f_2016": "year_built",
        "f_2_09809241489216": "lot_size",
        "f_15": "garage_size",
        "f_5": "neighborhood_quality",
    },
)

# Maps house wire fields to their names in the dashboard feed.
FEED_NAMES = {
    "f_4012": "square_footage",
    "f_3": "bedrooms",
    "f_12": "bathrooms",
    "f_2016": "year_built",
    "f_2_09809241489216": "lot_size",
    "f_15": "garage",
    "f_5": "neighborhood",
}

# Maps district request wire fields to table columns. Prices are in units of $100,000.
DISTRICT = DatasetProfile(
    store="district",
    table="districts",
    key="district_id",
    label="target",
    columns={
        "MedInc": "med_inc",
        "HouseAge": "house_age",
        "AveRooms": "ave_rooms",
        "AveBedrms": "ave_bedrms",
        "Population": "population",
        "AveOccup": "ave_occup",
        "Latitude": "latitude",
        "Longitude": "longitude",
    },
)

# The only district features that may be negative.
SIGNED_FEATURES = ("latitude", "longitude")

# Conversion factors from district price units to dollars and to thousands of dollars.
DOLLARS_PER_UNIT = 100_000
THOUSANDS_PER_UNIT = 100
