"""Accounts that belong to the same customer."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.config import stored
from cartwheel.operators.components import connected_components


def _alike(text: str) -> Column:
    """Text without spaces at its ends and with A to Z in lower case; other letters stay as they are."""
    return F.translate(F.trim(text), string.ascii_uppercase, string.ascii_lowercase)


def merge_accounts(users: DataFrame) -> DataFrame:
    """Every account with its customer, the smallest of the customer's accounts.

    Accounts are linked if their ids are alike or if any of their versions have
    like emails, also through other accounts. Null and blank emails link
    nothing, null ids are left out. Each account is linked to the smallest one
    with its id or email, so an email that very many accounts share makes one
    link for each of them.
    """
    known = users.where("user_id is not null").select("user_id", "email").distinct()
    marks = F.explode(F.array(F.struct(F.lit("id").alias("kind"), _alike("user_id").alias("mark")),
                              F.struct(F.lit("email").alias("kind"), _alike("email").alias("mark"))))
    # A blank id is still the account's own, unlike a blank email.
    marked = known.select("user_id", marks.alias("m")).select("user_id", "m.*").where("kind = 'id' or mark != ''").distinct().transform(stored)
    first = marked.groupBy("kind", "mark").agg(F.min("user_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    links = marked.join(first, ["kind", "mark"]).select(F.col("user_id").alias("a"), F.col("first").alias("b"))
    groups = connected_components(links)
    customers = (marked.where("kind = 'id'").join(groups, F.col("user_id") == F.col("id"), "left")
                 .select("user_id", F.coalesce("component", "user_id").alias("customer_id")).transform(stored))
    sizes = customers.groupBy("customer_id").agg(F.count("*").alias("accounts"))
    return customers.join(sizes, "customer_id").select("user_id", "customer_id", "accounts")
