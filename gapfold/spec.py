"""Column roles and feature definitions of a modelling table.

Every table is keyed by a unique ``id`` column. All other names come from a :class:`TableSpec`.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from gapfold.errors import SettingsError

RAW = "raw"
MISSINGNESS = "missingness"

# Pattern tables have up to 2**fields rows and are broadcast, so the number of fields must stay small.
MAX_PATTERN_FIELDS = 12


def digest(value: object) -> str:
    """Return a stable SHA-256 hash of a settings object, used to detect changed definitions."""
    return hashlib.sha256(
        json.dumps(value, sort_keys=True, default=repr).encode()
    ).hexdigest()


@dataclass(frozen=True)
class Formula:
    """SQL arithmetic over raw numeric columns; null if any input is missing."""

    sql: str


@dataclass(frozen=True)
class Ratio:
    """Quotient of two SQL expressions; null if the denominator is near zero."""

    numerator: str
    denominator: str


@dataclass(frozen=True)
class LogCount:
    """ln(1 + x) of a raw numeric column."""

    column: str


@dataclass(frozen=True)
class Interaction:
    """Two null-filled categorical columns concatenated with an underscore."""

    first: str
    second: str


Derivation = Formula | Ratio | LogCount | Interaction


@dataclass(frozen=True)
class TableSpec:
    """A table's columns and the features derived from them.

    ``core`` lists the numeric fields whose missing values degrade a model most, and ``leading`` the most
    important of those. ``derived`` maps each feature group to its features, in output order.
    """

    label: str
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    core: tuple[str, ...]
    leading: tuple[str, ...]
    derived: Mapping[str, Mapping[str, Derivation]] = field(default_factory=dict)
    min_denominator: float = 1e-12

    def __post_init__(self) -> None:
        if not set(self.leading) <= set(self.core) <= set(self.numeric):
            raise SettingsError(
                "leading fields must be core fields, and core fields numeric"
            )
        names = ["id", self.label, *self.features()]
        if len(set(names)) < len(names) or not all(
            name.isascii() and name.isidentifier() for name in names
        ):
            raise SettingsError(
                "id, label and feature names must be distinct, plain identifiers"
            )

    @property
    def raw(self) -> tuple[str, ...]:
        return self.numeric + self.categorical

    @property
    def flags(self) -> dict[str, str]:
        """Mapping from each raw column to the name of its missing-value indicator."""
        return {name: f"{name}_is_missing" for name in self.raw}

    @property
    def text_features(self) -> tuple[str, ...]:
        """Names of all categorical features, raw or derived."""
        interactions = [
            name
            for group in self.derived.values()
            for name, derivation in group.items()
            if isinstance(derivation, Interaction)
        ]
        return (*self.categorical, "missing_pattern", *interactions)

    def schema(self, labelled: bool) -> str:
        """Return the raw table's DDL schema, with or without the label column."""
        columns = ["id bigint"]
        columns += [f"{name} double" for name in self.numeric]
        columns += [f"{name} string" for name in self.categorical]
        if labelled:
            columns.append(f"{self.label} int")
        return ", ".join(columns)

    def groups(
        self, group_names: Iterable[str] | None = None
    ) -> dict[str, tuple[str, ...]]:
        """Return the requested feature groups (all by default) in canonical order. Raw is always included."""
        all_groups = {
            RAW: self.raw,
            MISSINGNESS: (
                *self.flags.values(),
                "missing_count",
                "missing_ratio",
                "missing_pattern",
            ),
            **{
                group: tuple(derivations) for group, derivations in self.derived.items()
            },
        }
        selected = set(all_groups if group_names is None else group_names)
        if not selected:
            raise SettingsError("name at least one feature group")
        if unknown := selected - set(all_groups):
            raise SettingsError(f"unknown feature groups: {sorted(unknown)}")
        return {
            group: names
            for group, names in all_groups.items()
            if group in selected | {RAW}
        }

    def features(
        self, groups: Iterable[str] | None = None, exclude: Iterable[str] = ()
    ) -> list[str]:
        """Return the feature names of the given groups in canonical order, omitting those in ``exclude``."""
        names = [
            name
            for group_features in self.groups(groups).values()
            for name in group_features
        ]
        excluded = set(exclude)
        if unknown := excluded - set(names):
            raise SettingsError(f"cannot exclude unknown features: {sorted(unknown)}")
        if excluded == set(names):
            raise SettingsError("the selection holds no features")
        return [name for name in names if name not in excluded]

    def require_raw(self, columns: Iterable[str]) -> None:
        """Reject non-raw encoder inputs, which could leak a masked value or the label."""
        if invalid_columns := [name for name in columns if name not in self.raw]:
            raise SettingsError(
                f"only raw features may be encoder inputs, not {invalid_columns}"
            )
