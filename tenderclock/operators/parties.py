"""Customers, organizers, participation and organisation features.

The customer rollup is computed once over current links at two grains (lot and
procedure) with grouping sets, then joined to tasks by plain equi-joins.  All
per-procedure flags are keyed by procedure id, so they co-partition with the
procedures table instead of adding shuffles of the task stream.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderclock.functions import clock

LOT_GRAIN, PROCEDURE_GRAIN = "lot", "procedure"


def customer_links(lot_customers: DataFrame, contragents: DataFrame, lots: DataFrame,
                   known_lots: bool = False) -> DataFrame:
    """Current links with their lot's procedure and the customer's identity.

    A dangling link (no such organisation) keeps all customer fields null.
    With ``known_lots``, links of lots that do not exist are dropped.
    """
    links = lot_customers.filter(F.col("actual").eqNullSafe(True)).select("lot_id", "customer_id")
    lot_procs = lots.select(F.col("id").alias("lot_id"), "procedure_id")
    orgs = contragents.select(
        F.col("id").alias("customer_id"), F.col("id").alias("matched_customer_id"),
        F.coalesce("short_name", "full_name").alias("customer_name"),
        F.col("inn").alias("customer_inn"), F.col("kpp").alias("customer_kpp"),
        F.col("ogrn").alias("customer_ogrn"))
    return (links.join(lot_procs, "lot_id", "inner" if known_lots else "left").join(orgs, "customer_id", "left")
            .select("lot_id", "procedure_id", F.col("matched_customer_id").alias("customer_id"),
                    "customer_name", "customer_inn", "customer_kpp", "customer_ogrn"))


def customer_rollup(lot_customers: DataFrame, contragents: DataFrame, lots: DataFrame,
                    viewer_id: int) -> DataFrame:
    """Distinct customers and the viewer flag per lot and per procedure, in one pass.

    Only links whose lot exists take part.  ``is_user_customer`` is true when a
    customer is the viewer, false when some customer is known and none is the
    viewer, and null when every customer is unknown.
    """
    links = (customer_links(lot_customers, contragents, lots, known_lots=True)
             .select("procedure_id", "lot_id", "customer_id", F.struct(
                 "customer_id", "customer_name", "customer_inn", "customer_kpp",
                 "customer_ogrn").alias("customer")))
    rolled = links.groupingSets([["procedure_id", "lot_id"], ["procedure_id"]],
                                "procedure_id", "lot_id").agg(
        F.sort_array(F.collect_set("customer")).alias("customers"),
        F.bool_or(F.col("customer_id") == F.lit(viewer_id)).alias("is_user_customer"),
        F.grouping("lot_id").alias("rolled_up"))
    grain = F.when(F.col("rolled_up") == 1, F.lit(PROCEDURE_GRAIN)).otherwise(F.lit(LOT_GRAIN))
    return rolled.select(grain.alias("grain"), "procedure_id", "lot_id", "customers",
                         "is_user_customer")


def known_customers(lot_customers: DataFrame, contragents: DataFrame, lots: DataFrame) -> DataFrame:
    """The ids alone of each rollup entry's known customers; entries without any are left out."""
    links = (lot_customers.filter(F.col("actual").eqNullSafe(True)).select("lot_id", "customer_id").distinct()
             .join(contragents.select(F.col("id").alias("customer_id")), "customer_id", "left_semi")
             .join(lots.select(F.col("id").alias("lot_id"), "procedure_id"), "lot_id"))
    return links.groupingSets([["procedure_id", "lot_id"], ["procedure_id"]], "procedure_id", "lot_id").agg(
        F.collect_set("customer_id").alias("known_customers"))


def lot_grains(lots: DataFrame) -> DataFrame:
    """Each lot twice: at lot grain with its id, at procedure grain with a null lot id."""
    grains = F.array(
        F.struct(F.lit(LOT_GRAIN).alias("grain"), F.col("id").alias("lot_id")),
        F.struct(F.lit(PROCEDURE_GRAIN).alias("grain"), F.lit(None).cast("bigint").alias("lot_id")))
    return (lots.select("id", "procedure_id", F.explode(grains).alias("g"))
            .select("id", "procedure_id", "g.grain", "g.lot_id"))


def attach_customers(tasks: DataFrame, rollup: DataFrame) -> DataFrame:
    """Pick each task's customer entry at the procedure or the lot grain.

    ``unified`` true without a subprocedure takes the procedure entry;
    ``unified`` false, or any subprocedure, takes the entry of the task's lot
    within the task's procedure; otherwise (``unified`` null) nothing matches.
    Needs ``procedure_id``, ``lot_id``, ``subprocedure_id`` and
    ``unified_protocol_for_all_lots`` on ``tasks``.  Entries are hashed, so the
    tasks of a procedure or lot that has very many are not sorted.
    """
    proc = rollup.filter(F.col("grain") == PROCEDURE_GRAIN).select(
        "procedure_id", F.col("customers").alias("procedure_customers"),
        F.col("is_user_customer").alias("procedure_is_user_customer"))
    lot = rollup.filter(F.col("grain") == LOT_GRAIN).select(
        "lot_id", F.col("procedure_id").alias("entry_procedure_id"),
        F.col("customers").alias("lot_customers"),
        F.col("is_user_customer").alias("lot_is_user_customer"))
    joined = (tasks.join(lot.hint("shuffle_hash"), "lot_id", "left")
              .join(proc.hint("shuffle_hash"), "procedure_id", "left"))
    return pick_customer_grain(joined).drop(
        "procedure_customers", "procedure_is_user_customer", "entry_procedure_id",
        "lot_customers", "lot_is_user_customer")


def pick_customer_grain(df: DataFrame) -> DataFrame:
    """Choose between the procedure-grain and lot-grain customer columns."""
    unified = F.col("unified_protocol_for_all_lots")
    sub = F.col("subprocedure_id")
    use_proc = unified.eqNullSafe(True) & sub.isNull()
    use_lot = ((unified.eqNullSafe(False) | sub.isNotNull())
               & (F.col("entry_procedure_id") == F.col("procedure_id")))
    return df.withColumns({
        "customers": F.when(use_proc, F.col("procedure_customers"))
                      .when(use_lot, F.col("lot_customers")),
        "is_user_customer": F.when(use_proc, F.col("procedure_is_user_customer"))
                             .when(use_lot, F.col("lot_is_user_customer"))})


def procedure_flags(procedures: DataFrame, viewer_id: int) -> DataFrame:
    """Whether the viewer organises each procedure (null without organizer) and archival."""
    return procedures.select(
        "id", (F.col("organizer_contragent_id") == F.lit(viewer_id)).alias("is_user_organizer"),
        F.col("date_archived").isNotNull().alias("archived"))


def participating_procedures(lots: DataFrame, lot_customers: DataFrame, viewer_id: int) -> DataFrame:
    """Distinct procedure ids where some lot lists the viewer as customer or affiliate.

    Superseded lots and links count: participation covers every link ever recorded.
    """
    hits = lot_customers.filter((F.col("customer_id") == viewer_id)
                                | (F.col("affiliate") == viewer_id)).select("lot_id")
    return (lots.select(F.col("id").alias("lot_id"), "procedure_id")
            .join(hits, "lot_id", "left_semi").select("procedure_id").distinct())


def viewer_participates(procedures: DataFrame, lots: DataFrame, lot_customers: DataFrame,
                        viewer_id: int) -> DataFrame:
    """Per procedure, never null: the viewer is named on one of its lots."""
    hits = participating_procedures(lots, lot_customers, viewer_id).withColumn("hit", F.lit(True))
    return (procedures.select(F.col("id").alias("procedure_id"))
            .join(hits, "procedure_id", "left")
            .select(F.col("procedure_id").alias("id"),
                    F.coalesce("hit", F.lit(False)).alias("participates")))


def procedure_participants(lots: DataFrame, lot_customers: DataFrame) -> DataFrame:
    """Every organisation named as customer or affiliate on a procedure's lots.

    Participation of any viewer is then a lookup here instead of a scan of
    the links per viewer.
    """
    roles = F.array(
        F.struct(F.col("customer_id").alias("contragent_id"), F.lit(True).alias("c"),
                 F.lit(False).alias("a")),
        F.struct(F.col("affiliate").alias("contragent_id"), F.lit(False).alias("c"),
                 F.lit(True).alias("a")))
    named = (lot_customers.join(lots.select(F.col("id").alias("lot_id"), "procedure_id"), "lot_id")
             .select("procedure_id", F.explode(roles).alias("r"))
             .filter(F.col("r.contragent_id").isNotNull()))
    return (named.groupBy("procedure_id", F.col("r.contragent_id").alias("contragent_id"))
            .agg(F.bool_or("r.c").alias("as_customer"), F.bool_or("r.a").alias("as_affiliate")))


def active_features(grants: DataFrame, features: DataFrame, name: str,
                    as_of: dt.datetime) -> DataFrame:
    """Grants of feature ``name`` that are current and valid at ``as_of``.

    A grant is valid on ``[date_begin, date_end)``; a null bound is open.
    """
    now = clock.ts_literal(as_of)
    named = features.filter(F.col("name") == name).select(F.col("id").alias("feature_id"))
    return (grants.join(named, "feature_id", "inner")
            .filter(F.col("actual").eqNullSafe(True)
                    & (F.col("date_begin").isNull() | (F.col("date_begin") <= now))
                    & (F.col("date_end").isNull() | (F.col("date_end") > now)))
            .select("contragent_id", "feature_id", "actual", "date_begin", "date_end"))


def with_feature_flag(df: DataFrame, active: DataFrame | None) -> DataFrame:
    """Add ``organizer_has_feature`` (never null): the organizer holds an ``active`` grant.

    Holders are distinct organisations, so the join never multiplies rows.
    """
    if active is None:
        return df.withColumn("organizer_has_feature", F.lit(False))
    holders = (active.select(F.col("contragent_id").alias("organizer_contragent_id")).distinct()
               .withColumn("feature_hit", F.lit(True)))
    return (df.join(holders, "organizer_contragent_id", "left")
            .withColumn("organizer_has_feature", F.coalesce("feature_hit", F.lit(False)))
            .drop("feature_hit"))


def organizer_has_feature(procedures: DataFrame, active: DataFrame | None) -> DataFrame:
    """Per procedure, never null: its organizer holds one of the ``active`` grants."""
    ids = procedures.select(F.col("id"), F.col("organizer_contragent_id"))
    return with_feature_flag(ids, active).select("id", "organizer_has_feature")


def organizer_view(contragents: DataFrame) -> DataFrame:
    """Organizer identity keyed by ``organizer_contragent_id``; the name has no fallback."""
    return contragents.select(
        F.col("id").alias("organizer_contragent_id"), F.col("id").alias("organizer_id"),
        F.col("short_name").alias("organizer_name"), F.col("inn").alias("organizer_inn"),
        F.col("kpp").alias("organizer_kpp"), F.col("ogrn").alias("organizer_ogrn"))


def user_view(users: DataFrame) -> DataFrame:
    """Publishing user keyed by ``organizer_user_id``; the secret phrase is never carried."""
    return users.select(
        F.col("id").alias("organizer_user_id"), F.col("id").alias("user_id"),
        F.col("username").alias("user_username"), "last_name", "first_name", "middle_name")


def attach_organizer(df: DataFrame, contragents: DataFrame, users: DataFrame) -> DataFrame:
    """Left joins of the organizer organisation and the publishing user.

    Organisations are hashed, so the procedures of an organizer that has very many are not sorted.
    """
    return (df.join(organizer_view(contragents).hint("shuffle_hash"), "organizer_contragent_id", "left")
            .join(user_view(users), "organizer_user_id", "left"))
