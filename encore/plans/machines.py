"""Machine dimension job and the entry points of its steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators import activity
from encore.operators import machines as m
from encore.plans.common import DEFAULT_REPORT_DATE, output_root, sub, tables
from encore.sinks.tables import ServingTarget, overwrite_table, publish_serving_table, read_serving_table

MACHINE_TABLES = ("mac_devices", "mac_locations", "mac_admin", "geo_names", "mac_stores", "store_info")


def write_machine_dimension(
    devices, loc, admin, geo, bridge, stores, snapshot_date: str, out_root: str,
    serving: ServingTarget | None = None, distinct_spine: bool = False,
) -> DataFrame:
    """Builds the dated machine dimension, replaces its table and its serving copy.

    The table is written once and the serving copy is published from the
    written files, so the join graph runs once for both sinks.
    """
    dim = m.machine_dimension(devices, loc, admin, geo, bridge, stores, distinct_spine=distinct_spine)
    written = overwrite_table(dim, sub(out_root, f"machine_dimension_{snapshot_date}"))
    target = serving or ServingTarget("path", sub(out_root, f"serving_machine_dimension_{snapshot_date}"))
    return publish_serving_table(written, target)


def run_machine_dimension(spark: SparkSession, data_dir: str, snapshot_date: str = "20240430") -> DataFrame:
    frames = tables(spark, data_dir, *MACHINE_TABLES)
    return write_machine_dimension(*frames, snapshot_date, output_root(spark, "machine_dimension"))


def run_machine_dimension_serving(spark: SparkSession, data_dir: str, snapshot_date: str = "20240430") -> DataFrame:
    """Publishes the machine dimension to its dated table and its serving table, twice, and reads the serving table.

    The second run replaces both tables of the first.
    """
    frames = tables(spark, data_dir, *MACHINE_TABLES)
    root = output_root(spark, "machine_dimension_serving")
    target = ServingTarget("path", sub(root, "serving_machines"))
    for _ in range(2):
        write_machine_dimension(*frames, snapshot_date, root, target)
    return read_serving_table(spark, target.location)


def run_machine_dimension_distinct_spine(spark: SparkSession, data_dir: str, snapshot_date: str = "20240430") -> DataFrame:
    frames = tables(spark, data_dir, *MACHINE_TABLES)
    out = write_machine_dimension(
        *frames, snapshot_date, output_root(spark, "machine_dimension_distinct_spine"), distinct_spine=True
    )
    return out.select("MID", "MAC_NM", "PRDCT_NM", "STORE_NM", "PRVC", "CTY", "BUS_MODE")


def run_route_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.route_locations(tables(spark, data_dir, "mac_locations")[0])


def run_infer_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.infer_provinces(tables(spark, data_dir, "mac_locations")[0])


def run_infer_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.infer_cities(tables(spark, data_dir, "mac_locations")[0])


def run_union_repaired_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.union_repaired_locations(tables(spark, data_dir, "mac_locations")[0])


def run_normalize_machine_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.normalize_machine_times(tables(spark, data_dir, "mac_admin")[0])


def run_union_machine_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    devices, admin = tables(spark, data_dir, "mac_devices", "mac_admin")
    return m.union_machine_spine(devices, admin)


def run_join_machine_device_location(spark: SparkSession, data_dir: str) -> DataFrame:
    devices, admin, loc = tables(spark, data_dir, "mac_devices", "mac_admin", "mac_locations")
    return m.join_machine_device_location(m.union_machine_spine(devices, admin), devices, loc)


def run_join_machine_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    devices, admin, geo = tables(spark, data_dir, "mac_devices", "mac_admin", "geo_names")
    return m.join_machine_geography(m.union_machine_spine(devices, admin), admin, geo)


def run_join_machine_store(spark: SparkSession, data_dir: str) -> DataFrame:
    devices, admin, bridge, stores = tables(spark, data_dir, "mac_devices", "mac_admin", "mac_stores", "store_info")
    return m.join_machine_store(m.union_machine_spine(devices, admin), bridge, stores)


def run_classify_business_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.classify_business_mode(tables(spark, data_dir, "mac_admin")[0])


def run_reconcile_machine_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    devices, admin, loc, geo = tables(spark, data_dir, "mac_devices", "mac_admin", "mac_locations", "geo_names")
    spine = m.union_machine_spine(devices, admin)
    device = m.join_machine_device_location(spine, devices, loc)
    return m.reconcile_machine_attributes(device, m.join_machine_geography(spine, admin, geo))


def run_kiosk_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    plays, dev, admin, loc = tables(spark, data_dir, "plays", "mac_devices", "mac_admin", "mac_locations")
    return m.kiosk_usage(plays, dev, admin, loc, DEFAULT_REPORT_DATE)


def run_kiosk_busy_periods(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    return activity.kiosk_busy_periods(tables(spark, data_dir, "plays")[0], gap_minutes)


def run_kiosk_play_forecast(spark: SparkSession, data_dir: str, report_date: str = "2024-04-23") -> DataFrame:
    """The week after ``report_date``; by default the last week of the play data, so forecasts can be held against it."""
    return activity.kiosk_play_forecast(tables(spark, data_dir, "plays")[0], report_date)
