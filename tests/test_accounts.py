"""Accounts of the same customer, compared with a search one link after another."""

import os
from collections import defaultdict

import pytest

from cartwheel.operators.accounts import merge_accounts


def alike(text):
    return "".join(c.lower() if c.isascii() else c for c in text.strip(" "))


def customers(rows):
    marks, of = defaultdict(set), defaultdict(set)
    for user, email in rows:
        if user is not None:
            for mark in [("id", alike(user))] + ([("email", alike(email))] if email and alike(email) else []):
                marks[mark].add(user)
                of[user].add(mark)
    found = set()
    for user in of:
        seen, ahead = set(), [user]
        while ahead:
            now = ahead.pop()
            if now not in seen:
                seen.add(now)
                ahead += [other for mark in of[now] for other in marks[mark]]
        found.add((user, min(seen), len(seen)))
    return found


def check(rows):
    result = merge_accounts(rows).collect()
    assert len(result) == len(set(result)) and {tuple(r) for r in result} == customers([(r.user_id, r.email) for r in rows.collect()])


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_stored_users(spark, tables_dir, name):
    check(spark.read.parquet(f"{os.path.dirname(tables_dir)}/{name}/dim_user.parquet"))


def test_chains_and_blank_emails(spark):
    """The accounts are made up for the test."""
    chain = [(f"c{i:02}", f"mail{i + k}@example.org") for i in range(30) for k in (0, 1)]
    shared = [(f"s{i:04}", " Shop@Example.org") for i in range(50)]
    odd = [("x", None), ("X ", ""), ("y", "  "), ("", " "), ("é", "É@example.org"), ("z", "é@example.org"), (None, "mail1@example.org"), ("\tx", "\t")]
    check(spark.createDataFrame(chain + shared + odd + odd, "user_id string, email string").repartition(5))
    check(spark.createDataFrame([], "user_id string, email string"))
