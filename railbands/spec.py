"""Column roles and constants of a price-band job.

Operators take column names as arguments; the jobs in ``plans`` take a :class:`TripSpec`.  ``TRIPS`` is
the preset for the ticket quote tables.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class TripSpec:
    key: str = "id"
    price: str = "price"
    duration: str = "duration"
    fare: str = "fare"
    # The only fare kept in the working set, compared exactly (case and spaces matter).
    fare_value: str = "Flexible"
    # Columns that must be non-NULL for a quote to be valid.
    required: tuple[str, ...] = ("vehicle_class", "price", "fare")
    # Raw columns that no stage reads.
    unused: tuple[str, ...] = ("company", "seats", "insert_date", "meta", "id")
    # The trip columns of the cleaned sample, in output order.
    trip_columns: tuple[str, ...] = (
        "origin", "destination", "departure", "arrival", "duration",
        "vehicle_type", "vehicle_class", "price",
    )
    categorical: tuple[str, ...] = ("origin", "destination", "vehicle_type", "vehicle_class")
    time_columns: tuple[str, ...] = ("departure", "arrival")
    time_format: str = "yyyy-MM-dd HH:mm:ss"
    price_bands: int = 15
    duration_buckets: int = 10
    # A price cut equal to an earlier one is raised by this step, cascading.
    nudge_step: float = 0.0001
    sample_fraction: float = 0.05
    sample_seed: int = 1
    split_seed: int = 7
    # Train shares of the two splits: 75/25 for naive Bayes and the logistic models, 70/30 for trees.
    linear_train_share: float = 0.75
    tree_train_share: float = 0.70
    label: str = "label"
    bucket_column: str = "duration_buckets"

    @property
    def id_columns(self) -> tuple[str, ...]:
        return tuple(f"{c}_id" for c in self.categorical)

    @property
    def feature_columns(self) -> tuple[str, ...]:
        """Integer feature columns in the order their one-hot blocks are concatenated."""
        return (*self.id_columns, self.bucket_column)

    @property
    def code_columns(self) -> tuple[str, ...]:
        """The six integer codes that the correlation job compares."""
        return (*self.id_columns, self.label, self.bucket_column)


TRIPS = TripSpec()
