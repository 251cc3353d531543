"""Declared schemas of the source tables.

The source database ships no DDL, so the column types are declared here once
and every read applies them; nothing is inferred.  The first twelve tables are
always present.  The last six (marked optional) enrich the feed when a
deployment has them; when absent the feed treats them as empty tables, which is
what left joins and existence tests against an empty table give.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, I, S, B, TS = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CORE_SCHEMAS: dict[str, T.StructType] = {
    "calendar_todos": _schema(
        ("id", L), ("type_id", L), ("procedure_id", L), ("lot_id", L), ("procedure_step_id", L),
        ("contract_id", L), ("subprocedure_id", L), ("instance_type", I), ("date", TS),
        ("completed_date", TS)),
    "vocab_calendar_todo_types": _schema(
        ("id", L), ("description", S), ("no_time", B), ("action", S), ("order_number", I),
        ("pseudo", S), ("type", I)),
    "vocab_procedure_steps": _schema(("pseudo", S), ("status", I)),
    "procedures": _schema(
        ("id", L), ("title", S), ("registry_number", S), ("eis_registry_number", S),
        ("procedure_number", S), ("procedure_number2", S), ("remote_id", S), ("procedure_type", I),
        ("organizer_contragent_id", L), ("organizer_user_id", L),
        ("unified_protocol_for_all_lots", B), ("small_biz_only", B), ("actual", B),
        ("date_archived", TS), ("date_published", TS), ("is_223_fz", B),
        ("with_proc_consideration", B), ("with_applic_consideration", B),
        ("with_applic_correction", B), ("features", S), ("application_stages", S),
        ("send_to_oos", B), ("oos_publish_status", I), ("oos_cancel_status", I), ("version", I)),
    "lots": _schema(
        ("id", L), ("procedure_id", L), ("number", I), ("status", I), ("subject", S),
        ("rpz_number", S), ("waiting_commission_signature", B), ("actual", B)),
    "lot_stats": _schema(("lot_id", L), ("applics_count", I)),
    "lot_customers": _schema(("lot_id", L), ("customer_id", L), ("affiliate", L), ("actual", B)),
    "contragents": _schema(
        ("id", L), ("short_name", S), ("full_name", S), ("inn", S), ("kpp", S), ("ogrn", S)),
    "users": _schema(
        ("id", L), ("username", S), ("secret_phraze", S), ("last_name", S), ("first_name", S),
        ("middle_name", S)),
    "procedure_steps": _schema(("id", L), ("step_id", S), ("date_start", TS), ("date_end", TS)),
    "protocol": _schema(
        ("procedure_id", L), ("lot_id", L), ("subprocedure_id", L), ("status", I), ("type", I),
        ("oos_id", L), ("oos_publish_status", I)),
    "feed_payloads": _schema(("payload_id", L), ("viewer_id", L), ("fetched_at", TS), ("body", S)),
}

OPTIONAL_SCHEMAS: dict[str, T.StructType] = {
    "procedure_stats": _schema(("procedure_id", L), ("current_protocol_oos_publish_status", I)),
    "lot_subprocedures": _schema(("id", L), ("order_number", I)),
    "features": _schema(("id", L), ("name", S)),
    "contragent_features": _schema(
        ("contragent_id", L), ("feature_id", L), ("actual", B), ("date_begin", TS), ("date_end", TS)),
    "vocab_procedure_steps_custom": _schema(
        ("procedure_type", I), ("step_pseudo", S), ("field_name", S), ("field_value", S)),
    "vocab_lot_statuses": _schema(("id", I)),
}

ALL_SCHEMAS: dict[str, T.StructType] = {**CORE_SCHEMAS, **OPTIONAL_SCHEMAS}

CUSTOMER_STRUCT = T.StructType([
    T.StructField("customer_id", L), T.StructField("customer_name", S),
    T.StructField("customer_inn", S), T.StructField("customer_kpp", S),
    T.StructField("customer_ogrn", S),
])
