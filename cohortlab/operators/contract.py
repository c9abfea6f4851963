"""Feature contracts: the columns a fitted model expects, saved next to the model."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ContractError(ValueError):
    """A feature table does not satisfy a model's feature contract."""


@dataclass
class FeatureContract:
    """Ordered feature columns, which are categorical, defaults for missing ones, and
    what to do with extra columns ('drop' or 'reject').  Metadata and target
    columns are always removed before the check.  ``encoded`` names the categorical
    columns that the model's pipeline turns into mean labels, as learnt in training."""

    columns: list[str]
    categorical: list[str] = field(default_factory=list)
    defaults: dict = field(default_factory=dict)
    extra: str = "drop"
    exclude: list[str] = field(default_factory=list)
    encoded: list[str] = field(default_factory=list)

    def apply(self, df: DataFrame, keep=()) -> DataFrame:
        """Conform ``df``: contract columns in order, after the passed-through ``keep`` columns."""
        keep = list(keep)
        present = [c for c in df.columns if c not in self.exclude and c not in keep]
        missing = [c for c in self.columns if c not in present]
        no_default = [c for c in missing if c not in self.defaults]
        if no_default:
            raise ContractError(f"missing feature columns without default: {no_default}")
        extras = [c for c in present if c not in self.columns]
        if extras and self.extra == "reject":
            raise ContractError(f"unexpected feature columns: {extras}")
        if self.extra not in ("drop", "reject"):
            raise ContractError(f"unknown extra-column policy {self.extra!r}")
        out = []
        for c in self.columns:
            col = F.col(c) if c in present else F.lit(self.defaults[c])
            if c in self.categorical:
                col = col.cast("string")
            out.append(col.alias(c))
        return df.select(*keep, *out)

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> "FeatureContract":
        return cls(**json.loads(text))
