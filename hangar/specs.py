"""Small declarative specs that configure the generic operators."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class DimensionSpec:
    """A surrogate-keyed dimension: ``sk`` numbered by ascending ``key``."""

    name: str
    key: tuple[str, ...]
    sk: str
    columns: tuple[str, ...]  # output columns after the surrogate key, as stored


@dataclass(frozen=True)
class Scd2Spec:
    """A Type 2 dimension: ``tracked`` columns open a new version when they change."""

    key: str
    sk: str
    tracked: tuple[str, ...]
    carried: tuple[str, ...]          # taken from the feed with a tracked change, ignored alone
    kept: tuple[str, ...]             # kept from the previous version (e.g. signup date)
    new_member_defaults: tuple[str, ...] = ()  # kept columns set to the run date for new members
    current: str = "is_current"
    valid_from: str = "effective_from"
    valid_to: str = "effective_to"

    @property
    def columns(self) -> list[str]:
        return [self.sk, self.key, *self.carried, *self.tracked, *self.kept, self.current, self.valid_from,
                self.valid_to]


@dataclass(frozen=True)
class Contract:
    """A data contract for one landed feed."""

    name: str
    owner: str
    version: int
    schema: T.StructType                       # declared, typed columns
    required: tuple[str, ...]                  # may not be null
    max_lengths: dict = field(default_factory=dict)   # column -> characters after trailing spaces
    allowed: dict = field(default_factory=dict)       # column -> allowed values, exact text
    on_time_seconds: int = 3 * 3600            # delivery promise, after midnight of the batch day
    notify_seconds: int = 6 * 3600             # lateness limit before consumers are notified
    time_zone: str = "UTC"

    def with_version(self, version: int, schema: T.StructType, allowed: dict) -> "Contract":
        return Contract(self.name, self.owner, version, schema, self.required, dict(self.max_lengths),
                        allowed, self.on_time_seconds, self.notify_seconds, self.time_zone)
