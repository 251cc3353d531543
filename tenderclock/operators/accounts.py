"""Account directory and batch sign-in reconciliation.

The directory holds secret phrases, so it is only ever an input of the match
below; the match returns the attempt id, its kind and a flag, never a phrase.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def account_directory(users: DataFrame) -> DataFrame:
    """Every account's name and phrase, exactly as stored; no filter, dedupe or order."""
    return users.select("username", "secret_phraze")


def account_match(attempts: DataFrame, directory: DataFrame) -> DataFrame:
    """Flag attempts whose name and phrase both equal some account's, exactly.

    ``attempts`` has ``attempt_id``, ``username`` and ``password``.  Nulls
    never match and accounts sharing a name do not multiply attempts.
    """
    known = (directory.filter(F.col("username").isNotNull() & F.col("secret_phraze").isNotNull())
             .select(F.col("username").alias("known_name"),
                     F.col("secret_phraze").alias("known_phrase")).distinct()
             .withColumn("hit", F.lit(True)))
    cond = ((F.col("username") == F.col("known_name"))
            & (F.col("password") == F.col("known_phrase")))
    return (attempts.join(known, cond, "left")
            .select("attempt_id", F.coalesce("hit", F.lit(False)).alias("matched")))
