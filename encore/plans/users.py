"""User jobs: the user dimension and its serving export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import users
from encore.operators.activity import active_users_by_day
from encore.plans.common import output_root, sub, tables
from encore.sinks.tables import ServingTarget, overwrite_table, publish_serving_table


def write_user_dimension(signups: DataFrame, logins: DataFrame, out_root: str) -> DataFrame:
    """Builds the user dimension and replaces its table whole."""
    return overwrite_table(users.user_dimension(signups, logins), sub(out_root, "user_dimension"))


def publish_active_users(dimension: DataFrame, target: ServingTarget) -> DataFrame:
    """Replaces the serving table of active users with the readable export."""
    return publish_serving_table(users.active_user_export(dimension), target)


def run_conform_user_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    (signups,) = tables(spark, data_dir, "user_signups")
    return users.conform_user_channel(signups)


def run_split_registration_time(spark: SparkSession, data_dir: str) -> DataFrame:
    (signups,) = tables(spark, data_dir, "user_signups")
    reg_dt, reg_tm = users.split_registration_time(F.col("reg_tm"))
    return signups.select("uid", "channel", reg_dt.alias("REG_DT"), reg_tm.alias("REG_TM"))


def run_union_user_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    (signups,) = tables(spark, data_dir, "user_signups")
    return users.conform_user_channel(signups)


def run_distinct_login_users(spark: SparkSession, data_dir: str) -> DataFrame:
    (logins,) = tables(spark, data_dir, "user_logins")
    return users.distinct_login_users(logins)


def run_join_active_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    signups, logins = tables(spark, data_dir, "user_signups", "user_logins")
    return users.join_active_user_profiles(users.distinct_login_users(logins), users.conform_user_channel(signups))


def run_decode_user_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    (signups,) = tables(spark, data_dir, "user_signups")
    return users.decode_user_codes(users.conform_user_channel(signups))


def run_user_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    signups, logins = tables(spark, data_dir, "user_signups", "user_logins")
    return write_user_dimension(signups, logins, output_root(spark, "user_dimension"))


def run_active_user_export(spark: SparkSession, data_dir: str) -> DataFrame:
    signups, logins = tables(spark, data_dir, "user_signups", "user_logins")
    root = output_root(spark, "active_user_export")
    dim = write_user_dimension(signups, logins, root)
    return publish_active_users(dim, ServingTarget("path", sub(root, "serving_active_users")))


def run_serving_table_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the active-user export twice to one serving table; the second replaces the first."""
    signups, logins = tables(spark, data_dir, "user_signups", "user_logins")
    root = output_root(spark, "serving_table_publish")
    export = users.active_user_export(users.user_dimension(signups, logins))
    target = ServingTarget("path", sub(root, "serving_active_users"))
    publish_serving_table(export, target)
    return publish_serving_table(export, target)


def run_login_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.login_retention(tables(spark, data_dir, "user_logins")[0])


def run_active_users_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return active_users_by_day(*tables(spark, data_dir, "plays", "user_logins"))
