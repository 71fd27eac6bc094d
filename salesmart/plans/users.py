"""The users branch: a projection of a users table and email statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import valid_email
from salesmart.operators.history import latest_per_key

USER_COLUMNS = ["user_id", "email", "name", "user_type"]


def users_projection(users: DataFrame) -> DataFrame:
    """The four published columns of every user record."""
    return users.select(*USER_COLUMNS)


def users_email_validity(users: DataFrame) -> DataFrame:
    return users.select("user_id", "email", valid_email(F.col("email")).alias("valid_email"))


def users_email_summary(users: DataFrame) -> DataFrame:
    """Non-NULL user ids and well-formed emails per user type."""
    return (users.withColumn("valid_email", valid_email(F.col("email")))
                 .groupBy("user_type")
                 .agg(F.count("user_id").alias("total_count"),
                      F.count_if("valid_email").alias("count_valid_emails")))


def users_current(users: DataFrame) -> DataFrame:
    """The most recently created record of every user id."""
    return latest_per_key(users.where(F.col("user_id").isNotNull()), ["user_id"], [
        F.col("created_at").desc_nulls_last(), F.col("email").desc_nulls_last(),
        F.col("user_type").desc_nulls_last(), F.col("name").desc_nulls_last(),
    ]).select(*USER_COLUMNS, "created_at")


def users_email_domain_counts(users: DataFrame) -> DataFrame:
    valid = users.where(valid_email(F.col("email")))
    domain = F.lower(F.substring_index(F.col("email"), "@", -1))
    return valid.groupBy(domain.alias("domain")).agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("user_id").alias("users"))
