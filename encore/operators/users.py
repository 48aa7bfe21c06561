"""User operators: conform sign-up channels, keep users who logged in, decode codes.

All four sign-up channels share the 17-column user layout. Channel rows may
arrive in one table with a ``channel`` column or as four tables; either way
the mapping is a single projection with per-channel defaults.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.times import event_day

USER_COLUMNS = [
    "UID", "REG_MID", "REG_CHNL", "REF_UID", "GDR", "BIRTHDAY", "MSISDN", "LOC_ID", "LOG_MDE", "REG_DT",
    "REG_TM", "USR_EXP", "SCORE", "user_level", "USR_TYPE", "IS_CERT", "IS_STDNT",
]
USER_TYPES = {
    "UID": "bigint", "REG_MID": "bigint", "REG_CHNL": "string", "REF_UID": "string", "GDR": "string",
    "BIRTHDAY": "string", "MSISDN": "string", "LOC_ID": "bigint", "LOG_MDE": "int", "REG_DT": "string",
    "REG_TM": "string", "USR_EXP": "int", "SCORE": "int", "user_level": "int", "USR_TYPE": "string",
    "IS_CERT": "string", "IS_STDNT": "string",
}

# Sign-up channel names and their registration-channel codes.
CHANNEL_CODES = {"wechat": "1", "alipay": "2", "qq": "3", "app": "4"}
# Readable labels of the registration-channel codes; anything else is 未知 (unknown).
CHANNEL_LABELS = {"1": "微信", "2": "支付宝", "3": "QQ", "4": "APP"}
UNKNOWN_CHANNEL = "未知"
# Readable labels of the gender codes; anything else is 不明 (not stated).
GENDER_LABELS = {"1": "男", "2": "女"}
UNKNOWN_GENDER = "不明"
# User type of channels that carry none.
DEFAULT_USER_TYPE = "2"


def split_registration_time(reg_tm: Column) -> tuple[Column, Column]:
    """14-character stamp -> (characters 1-8, characters 9-14); NULL stays NULL."""
    return F.substring(reg_tm, 1, 8), F.substring(reg_tm, 9, 6)


def _code_map(column: Column, mapping: dict[str, str], default: Column) -> Column:
    expr = None
    for key, value in mapping.items():
        expr = (F.when(column == key, F.lit(value)) if expr is None else expr.when(column == key, F.lit(value)))
    return expr.otherwise(default)


def conform_user_channel(signups: DataFrame) -> DataFrame:
    """Maps every sign-up row to the common 17-column layout by its channel."""
    channel = F.col("channel")
    is_app = channel == "app"
    is_alipay = channel == "alipay"
    reg_dt, reg_tm = split_registration_time(F.col("reg_tm"))
    exprs = {
        "UID": F.col("uid"),
        "REG_MID": F.col("reg_mid"),
        "REG_CHNL": _code_map(channel, CHANNEL_CODES, F.lit(None).cast("string")),
        "REF_UID": F.col("ref_id"),
        "GDR": F.col("gdr"),
        "BIRTHDAY": F.col("birthday"),
        "MSISDN": F.col("msisdn"),
        "LOC_ID": F.col("loc_id"),
        "LOG_MDE": F.when(~is_app, F.col("log_mde")),
        "REG_DT": reg_dt,
        "REG_TM": reg_tm,
        "USR_EXP": F.col("usr_exp"),
        "SCORE": F.when(is_app, F.lit(0)).otherwise(F.col("score")),
        "user_level": F.col("level"),
        "USR_TYPE": F.when(is_alipay, F.coalesce(F.col("user_type"), F.lit(DEFAULT_USER_TYPE))).otherwise(
            F.lit(DEFAULT_USER_TYPE)
        ),
        "IS_CERT": F.when(is_alipay, F.col("is_certified")),
        "IS_STDNT": F.when(is_alipay, F.col("is_student_certified")),
    }
    return signups.select(*[exprs[c].cast(USER_TYPES[c]).alias(c) for c in USER_COLUMNS])


def union_user_channels(*conformed: DataFrame) -> DataFrame:
    """Bag union of conformed channel tables (duplicates kept)."""
    return reduce(lambda a, b: a.unionByName(b), conformed)


def distinct_login_users(logins: DataFrame) -> DataFrame:
    """Distinct uids that logged in at least once, whatever the date or machine."""
    return logins.select("uid").distinct()


def join_active_user_profiles(login_users: DataFrame, users: DataFrame) -> DataFrame:
    """Logged-in uids left-joined to sign-up profiles (a uid in two channels gives two rows)."""
    joined = login_users.join(users, login_users["uid"] == users["UID"], "left")
    return joined.select(login_users["uid"].alias("UID"), *[users[c] for c in USER_COLUMNS if c != "UID"])


def user_dimension(signups: DataFrame, logins: DataFrame) -> DataFrame:
    """The 17-column dimension of users who logged in."""
    return join_active_user_profiles(distinct_login_users(logins), conform_user_channel(signups))


def channel_label(code: Column) -> Column:
    return _code_map(code, CHANNEL_LABELS, F.lit(UNKNOWN_CHANNEL))


def gender_label(code: Column) -> Column:
    return _code_map(code, GENDER_LABELS, F.lit(UNKNOWN_GENDER))


def decode_user_codes(users: DataFrame) -> DataFrame:
    return users.select(
        F.col("UID").alias("uid"), channel_label(F.col("REG_CHNL")).alias("reg_chnl"), gender_label(F.col("GDR")).alias("gdr")
    )


def active_user_export(users: DataFrame) -> DataFrame:
    """Eight readable columns of the user dimension for the serving database."""
    return users.select(
        F.col("UID").alias("uid"),
        channel_label(F.col("REG_CHNL")).alias("reg_chnl"),
        "REF_UID",
        gender_label(F.col("GDR")).alias("gdr"),
        F.col("BIRTHDAY").alias("birthday"),
        F.col("MSISDN").alias("phone"),
        F.col("REG_DT").alias("reg_dt"),
        "user_level",
    )


RETURN_DAYS = (1, 7, 30)


def login_retention(logins: DataFrame) -> DataFrame:
    """Per day of first login: users, and how many came back 1, 7 and 30 days later.

    A return day after the last login in the table is not known yet and gives NULL.
    """
    days = logins.select("uid", event_day(F.col("login_tm")).alias("day")).where("day is not null").distinct()
    last_day = days.agg(F.max("day")).first()[0]
    users = days.groupBy("uid").agg(F.min("day").alias("first_day"), F.collect_set("day").alias("days"))

    def came_back(after: int) -> Column:
        later = F.date_add("first_day", after)
        known = F.max(later) <= F.lit(last_day)
        return F.when(known, F.count_if(F.array_contains("days", later))).alias(f"back_{after}")

    return users.groupBy("first_day").agg(F.count("*").alias("users"), *map(came_back, RETURN_DAYS))
