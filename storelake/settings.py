"""Deployment settings and their TOML loader."""

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from pathlib import Path

from storelake.functions.retail import PRODUCT_CATEGORIES
from storelake.sources.device_files import DeviceFiles
from storelake.sources.feeds import Feed
from storelake.sources.warehouse import WarehouseTable


@dataclass(frozen=True)
class BusinessRules:
    """Business rules for categories, tiers and scores.

    A store is assigned the first tier whose cutoff is at or above its percent rank, or else the
    last tier. Its score is weighted normalised sales minus weighted normalised anomalies.
    """

    categories: Mapping[str, str] = field(default_factory=PRODUCT_CATEGORIES.copy)
    tier_cuts: Sequence[float] = (0.2, 0.8)
    tier_labels: Sequence[str] = ("High", "Medium", "Low")
    sales_weight: float = 0.8
    anomaly_weight: float = 0.2

    def __post_init__(self) -> None:
        if len(self.tier_labels) != len(self.tier_cuts) + 1:
            raise ValueError("there must be one more tier label than there are cuts")
        if list(self.tier_cuts) != sorted(self.tier_cuts):
            raise ValueError("tier cuts must rise")


DEFAULT_RULES = BusinessRules()


@dataclass(frozen=True)
class LakeSettings:
    """Storage and naming settings for the lake's tables.

    ``schemas`` and ``tables`` map default layer and table names to their overrides.
    ``partition_by_period`` partitions the fact, gold and streaming tables by day or month, so an
    update rewrites only the affected partitions. ``target_file_bytes`` is the target file size for
    compaction. ``keep_loads_from`` is the retention cutoff: earlier bronze loads may be expired.
    """

    root: str
    catalog: str | None = None
    schemas: Mapping[str, str] = field(default_factory=dict)
    tables: Mapping[str, str] = field(default_factory=dict)
    file_format: str = "parquet"
    partition_by_period: bool = True
    target_file_bytes: int = 128 * 1024 * 1024
    keep_loads_from: date | None = None


@dataclass(frozen=True)
class Sources:
    """The three sources of the bronze layer. The warehouse source may also be a file export."""

    device_files: DeviceFiles
    sales_messages: Feed
    warehouse: WarehouseTable | Feed


@dataclass(frozen=True)
class Settings:
    """Top-level job configuration.

    ``sources`` is optional for jobs that do not ingest data. ``spark`` holds session settings.
    """

    lake: LakeSettings
    sources: Sources | None = None
    rules: BusinessRules = DEFAULT_RULES
    spark: Mapping[str, str] = field(default_factory=dict, repr=False)


def load_settings(path: str | Path) -> Settings:
    """Load a TOML file whose sections and keys map to the fields of ``Settings``."""
    config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    builders = {
        "lake": LakeSettings,
        "sources": _parse_sources,
        "rules": BusinessRules,
        "spark": dict,
    }
    if unknown := config.keys() - builders.keys():
        raise ValueError(f"{path}: unknown sections {sorted(unknown)}")
    try:
        return Settings(
            **{name: builders[name](**section) for name, section in config.items()}
        )
    except TypeError as error:
        raise ValueError(f"{path}: {error}") from error


def _parse_sources(
    device_files: dict, sales_messages: dict, warehouse: dict
) -> Sources:
    warehouse_cls = WarehouseTable if "url" in warehouse else Feed
    return Sources(
        DeviceFiles(**device_files), Feed(**sales_messages), warehouse_cls(**warehouse)
    )
