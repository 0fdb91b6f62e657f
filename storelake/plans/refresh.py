"""Refresh the layers in order. Each layer reads the stored tables of the previous one."""

from collections.abc import Collection

from storelake.lake import CHANGED_DAYS_TABLE, LAYERS, Lake
from storelake.plans.bronze import build_bronze
from storelake.plans.gold import build_gold
from storelake.plans.incremental import update_layers, update_silver
from storelake.plans.silver import build_silver
from storelake.quality.restatements import restate_gold
from storelake.settings import Sources
from storelake.tables.table import Table


def refresh(
    lake: Lake, sources: Sources | None, layers: Collection[str] = LAYERS
) -> None:
    """Rebuild all twelve tables, or those in the selected layers. Only bronze needs ``sources``.

    A run interrupted at any point can be restarted and produces the same rows.
    """
    if unknown := set(layers) - set(LAYERS):
        raise ValueError(f"unknown layers {sorted(unknown)}")
    if "bronze" in layers:
        if sources is None:
            raise ValueError("the bronze layer needs sources")
        build_bronze(lake, sources)
    if "silver" in layers:
        build_silver(lake)
    if "gold" in layers:
        build_gold(lake)


def refresh_incremental(
    lake: Lake, sources: Sources | None, restatements: Table | None = None
) -> None:
    """Ingest new data from ``sources``, if given, and merge it into all silver and gold tables.

    Changed gold rows are written to ``restatements``. The first call after a full refresh rebuilds
    everything and reports no restatements.
    """
    if sources is not None:
        if not sources.device_files.watch:
            raise ValueError(
                "catching up needs device files that are watched, not reloaded"
            )
        build_bronze(lake, sources)
    if restatements and lake.silver(CHANGED_DAYS_TABLE).recover().exists():
        update_silver(lake)
        restatements.overwrite(restate_gold(lake))
    else:
        update_layers(lake)
