"""Finding customer accounts that were opened more than once, and merging them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

IDENTITY = ("customer_name", "email", "customerType")


def surviving_accounts(customers: DataFrame) -> DataFrame:
    """``(customer_id, surviving_id)`` of every account.

    Accounts are one customer when name, email and type are equal after removing
    outer spaces and lower-casing; the smallest id survives.  An account without
    an email is only itself.
    """
    keys = [F.lower(F.trim(c)).alias(f"_{c}") for c in IDENTITY]
    accounts = customers.select("customer_id", *keys)
    named = F.coalesce(F.col("_email").rlike("\\S"), F.lit(False))
    first = accounts.filter(named).groupBy(*[f"_{c}" for c in IDENTITY]).agg(F.min("customer_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    # Only groups of several accounts take part in the join.
    several = first.filter("_n > 1").select(*[F.col(f"_{c}").alias(f"_g{c}") for c in IDENTITY], "_first")
    same = [F.col(f"_{c}").eqNullSafe(F.col(f"_g{c}")) for c in IDENTITY]
    return accounts.join(several, same, "left").select("customer_id", F.coalesce("_first", "customer_id").alias("surviving_id"))


def reassign_orders(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Orders under their customer's surviving id; those of unknown customers as stored."""
    moved = accounts.filter("customer_id <> surviving_id")
    owner = F.coalesce("surviving_id", "customer_id").alias("customer_id")
    return orders.join(moved, "customer_id", "left").select(*[owner if c == "customer_id" else F.col(c) for c in orders.columns])


def merged_account_totals(accounts: DataFrame, orders: DataFrame) -> DataFrame:
    """Per surviving account: accounts merged into it, their orders and what was spent.

    ``orders`` carry surviving ids, as :func:`reassign_orders` gives them.
    """
    spent = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_orders"), F.sum("total_amount").alias("_spent"))
    merged = accounts.groupBy(F.col("surviving_id").alias("customer_id")).agg(F.count(F.lit(1)).alias("accounts"))
    return merged.join(spent, "customer_id", "left").select(
        "customer_id", "accounts", F.coalesce("_orders", F.lit(0)).cast("long").alias("order_count"), F.col("_spent").cast("decimal(22,2)").alias("total_spent")
    )


PLACE = ("customerType", "country", "city")


def _without_one(texts: Column) -> Column:
    """Every text that is left when one character is removed from one of ``texts``."""
    def shorter(text: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))

    return F.array_distinct(F.flatten(F.transform(texts, shorter)))


def _sharing(keys: DataFrame) -> DataFrame:
    """The rows whose ``_key`` occurs more than once, with the number of its rows as ``_n``."""
    return keys.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("_key"))).filter("_n > 1")


def mistyped_accounts(customers: DataFrame, group_limit: int = 1000) -> DataFrame:
    """Pairs of accounts of one type, country and city whose names and emails are one or two typing errors apart.

    An error is a character inserted, deleted or replaced, after removing outer
    spaces and lower-casing.  ``edits`` counts those of both fields together;
    accounts without a difference are :func:`surviving_accounts`' work.  An account
    without a type, country, city, name or email is in no pair.

    With two errors in the email the names are equal, and otherwise the emails become
    equal when at most one character is removed from each.  So accounts are compared
    within groups of one name, and of one such remainder of the email.  Groups of more
    than ``group_limit`` accounts are split further: texts two errors apart become equal
    when up to two characters are removed from each, and only accounts with an equal
    remainder of name and email together are compared there.
    """
    name, email = (F.lower(F.trim(c)).alias(f"_{c}") for c in ("customer_name", "email"))
    accounts = customers.select("customer_id", *PLACE, name, email).filter(F.col("_email").rlike("\\S")).dropna().distinct()
    identity = [*PLACE, "_customer_name", "_email"]
    # Accounts that are equal in everything take part once.
    distinct = accounts.groupBy(*identity).agg(F.min("customer_id").alias("_id"))

    emails = F.array("_email")
    keys = F.concat(F.array(F.xxhash64(*PLACE, "_customer_name")), F.transform(F.concat(emails, _without_one(emails)), lambda e: F.xxhash64(*PLACE, e, F.lit("email"))))
    groups = _sharing(distinct.select("_id", F.explode(keys).alias("_key")))

    whole = F.array(F.concat_ws("\n", "_customer_name", "_email"))
    once = _without_one(whole)
    remainders = F.transform(F.concat(whole, once, _without_one(once)), lambda t: F.xxhash64(*PLACE, t))
    crowded = groups.filter(F.col("_n") > group_limit).select("_id").distinct()
    finer = _sharing(distinct.join(crowded, "_id", "left_semi").select("_id", F.explode(F.array_distinct(remainders)).alias("_key")))

    one = groups.filter(F.col("_n") <= group_limit).unionByName(finer).select("_key", "_id").join(distinct, "_id")
    other = one.select("_key", *[F.col(c).alias(f"{c}_2") for c in ("_id", *identity)])
    # The distance is -1 beyond two errors.
    apart = [F.levenshtein(c, f"{c}_2", 2) for c in ("_email", "_customer_name")]
    edits = apart[0] + apart[1]
    same_place = [F.col(c) == F.col(f"{c}_2") for c in PLACE]
    near = (F.col("_id") < F.col("_id_2")) & (apart[0] >= 0) & (apart[1] >= 0) & edits.between(1, 2)
    close = one.join(other, [one["_key"] == other["_key"], *same_place, near]).select("_id", F.col("_id_2").alias("_other"), edits.alias("edits")).distinct()

    members = accounts.join(distinct, identity).select("_id", "customer_id")
    found = close.join(members.withColumnRenamed("customer_id", "_x"), "_id").join(members.select(F.col("_id").alias("_other"), F.col("customer_id").alias("_y")), "_other")
    return found.select(F.least("_x", "_y").alias("customer_id"), F.greatest("_x", "_y").alias("other_customer_id"), "edits")
