"""Ensembles of networks that are trained on the same dataset and must be used together."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, least, lit, when

from staycast.models.model import Model, apply_networks
from staycast.operators.scaling import FeatureRanges


@dataclass(frozen=True)
class Ensemble(ABC):
    """Base class for ensembles of named networks. Each network's raw output is read from the column with its name."""

    parts: Mapping[str, Model]

    @abstractmethod
    def standardised(self) -> dict[str, Column]:
        """Return prediction expressions in standardised units, keyed by output column name."""

    @property
    def ranges(self) -> FeatureRanges:
        """The input features and their scaling ranges."""
        return self._any_part.ranges

    @property
    def window_length(self) -> int:
        """The number of rows per input window."""
        return self._any_part.window_length

    def hours(self) -> list[Column]:
        """Return the prediction columns converted to hours, including ``predicted_hours``."""
        return [
            self._any_part.label_scale.to_hours(value).alias(name)
            for name, value in self.standardised().items()
        ]

    def score(self, windows: DataFrame) -> DataFrame:
        """Replace each row's input window ``x`` with its predictions in hours."""
        return (
            apply_networks(windows, self.parts)
            .select("*", *self.hours())
            .drop(*self.parts)
        )

    @property
    def _any_part(self) -> Model:
        return next(iter(self.parts.values()))


@dataclass(frozen=True)
class RoutedModel(Ensemble):
    """An ensemble whose 'router' selects the 'long' or 'ordinary' regressor, or a single regressor with no router."""

    def routed_long(self) -> Column:
        """Return a boolean column that is true for windows routed to the long-stay regressor."""
        return (
            col("router") > 0 if "router" in self.parts else lit("long" in self.parts)
        )

    def standardised(self) -> dict[str, Column]:
        if "router" not in self.parts:
            return {"predicted_hours": col(*self.parts)}
        return {
            "predicted_hours": when(self.routed_long(), col("long")).otherwise(
                col("ordinary")
            )
        }


@dataclass(frozen=True)
class IntervalModel(Ensemble):
    """A prediction interval model with 'low', 'median' and 'high' networks. ``margin`` widens both bounds."""

    margin: float

    def standardised(self) -> dict[str, Column]:
        return {
            "lower_hours": least(col("low") - self.margin, "median"),
            "predicted_hours": col("median"),
            "upper_hours": greatest(col("high") + self.margin, "median"),
        }


ENSEMBLES = {cls.__name__: cls for cls in (RoutedModel, IntervalModel)}
