"""The feed's 43 columns and the nested procedure object, written out for a made-up calendar."""

from __future__ import annotations

import pytest

from tenderclock.params import DEFAULT_PARAMS
from tenderclock.plans import feed
from tenderclock.session import use_session_zone
from tenderclock.sources.tables import tables_from
from tests.builders import frame, ts

FLAGS = {"with_proc_consideration": True, "with_applic_consideration": False, "with_applic_correction": True}
PUBLISHED = ts("2024-12-01 00:00")

# Organisation 1 buys lot 11 of procedure 100 and organises procedure 200 with the lots 21 and 22.
ROWS = {
    "contragents": [
        {"id": 1, "short_name": "Own", "full_name": "Own Ltd", "inn": "i1", "kpp": "k1", "ogrn": "o1"},
        {"id": 5, "short_name": None, "full_name": "Five Ltd", "inn": "i5", "kpp": "k5", "ogrn": None}],
    "users": [{"id": 9, "username": "lee", "last_name": "Lee", "first_name": "Ann"}],
    "features": [{"id": 7, "name": DEFAULT_PARAMS.feature_name}, {"id": 8, "name": "OTHER"}],
    "contragent_features": [
        {"contragent_id": 5, "feature_id": 7, "actual": True, "date_begin": ts("2025-01-01 00:00")},
        {"contragent_id": 1, "feature_id": 7, "actual": True, "date_end": ts("2025-02-01 00:00")},
        {"contragent_id": 1, "feature_id": 8, "actual": True}],
    "procedures": [
        {"id": 100, "title": "Pipes", "registry_number": "R100", "eis_registry_number": "E100", "procedure_number": "P1",
         "procedure_number2": "P2", "remote_id": "", "procedure_type": 3, "organizer_contragent_id": 5,
         "organizer_user_id": 9, "unified_protocol_for_all_lots": False, "small_biz_only": True, "actual": True,
         "date_published": PUBLISHED, "is_223_fz": True, "features": "f", "application_stages": "s", "send_to_oos": True,
         "oos_publish_status": 2, "oos_cancel_status": 4, "version": 6, **FLAGS},
        {"id": 200, "title": "Roads", "registry_number": "R200", "eis_registry_number": "R200", "procedure_type": 4,
         "organizer_contragent_id": 1, "unified_protocol_for_all_lots": True, "small_biz_only": False, "actual": True,
         "date_archived": ts("2025-02-02 00:00")},
        {"id": 300, "title": "Not the viewer's", "organizer_contragent_id": 5, "actual": True,
         "unified_protocol_for_all_lots": True}],
    "procedure_stats": [{"procedure_id": 100, "current_protocol_oos_publish_status": 3}],
    "lots": [
        {"id": 11, "procedure_id": 100, "number": 1, "status": 3, "subject": "Lot A", "rpz_number": "Z1", "actual": True},
        {"id": 21, "procedure_id": 200, "number": 1, "status": 1, "subject": "Lot B", "actual": True},
        {"id": 22, "procedure_id": 200, "number": 2, "status": 1, "subject": "Lot C", "actual": True},
        {"id": 31, "procedure_id": 300, "number": 1, "status": 1, "actual": True}],
    "lot_stats": [{"lot_id": 11, "applics_count": 2}],
    "lot_customers": [
        {"lot_id": 11, "customer_id": 1, "actual": True}, {"lot_id": 21, "customer_id": 5, "actual": True},
        {"lot_id": 22, "customer_id": 5, "actual": True}, {"lot_id": 31, "customer_id": 5, "actual": True}],
    "vocab_calendar_todo_types": [
        {"id": 1, "description": "Review bids", "no_time": False, "action": "review", "order_number": 4,
         "pseudo": "review", "type": 2},
        {"id": 2, "description": "Sign", "no_time": True, "action": "sign", "order_number": 2, "pseudo": "sign", "type": 1}],
    "vocab_procedure_steps": [{"pseudo": "review-step", "status": 3}, {"pseudo": "sign-step", "status": 8}],
    "vocab_lot_statuses": [{"id": 3}],
    "procedure_steps": [
        {"id": 71, "step_id": "review-step", "date_start": ts("2025-02-01 00:00")},
        {"id": 72, "step_id": "sign-step", "date_end": ts("2025-03-01 00:00")}],
    "vocab_procedure_steps_custom": [
        {"procedure_type": 3, "step_pseudo": "review-step", "field_name": "full_name_start_msp", "field_value": "Review (small)"},
        {"procedure_type": 3, "step_pseudo": "review-step", "field_name": "full_name_start", "field_value": "Review (large)"},
        {"procedure_type": 4, "step_pseudo": "sign-step", "field_name": "full_name_end", "field_value": None}],
    "lot_subprocedures": [{"id": 60, "order_number": 13}],
    "protocol": [
        {"procedure_id": 100, "subprocedure_id": 60, "status": 9, "type": 3, "oos_publish_status": -2},
        {"procedure_id": 100, "subprocedure_id": 60, "lot_id": 11, "status": 4, "type": 83, "oos_id": 1, "oos_publish_status": 1},
        {"procedure_id": 100, "subprocedure_id": 60, "status": 4, "type": 5, "oos_publish_status": 1},
        {"procedure_id": 100, "subprocedure_id": 60, "status": 1, "type": 3, "oos_publish_status": 1}],
    "calendar_todos": [
        {"id": 1001, "type_id": 1, "procedure_id": 100, "lot_id": 11, "procedure_step_id": 71, "contract_id": 55,
         "subprocedure_id": 60, "instance_type": 2, "date": ts("2025-02-10 22:30:01.5")},
        {"id": 2002, "type_id": 2, "procedure_id": 200, "lot_id": 22, "procedure_step_id": 72, "instance_type": 1,
         "date": ts("2025-03-01 09:00"), "completed_date": ts("2025-02-03 04:05:06")},
        {"id": 2001, "type_id": 2, "procedure_id": 200, "lot_id": 21, "procedure_step_id": 72, "instance_type": 1,
         "date": ts("2025-03-01 09:00"), "completed_date": ts("2025-02-03 04:05:06")},
        {"id": 3001, "type_id": 1, "procedure_id": 300, "lot_id": 31, "instance_type": 1, "date": ts("2025-03-01 09:00")}],
}

PIPES = {
    "id": 100, "is_223_fz": True, "unified_protocol_for_all_lots": False, **FLAGS, "small_biz_only": True,
    "date_published": PUBLISHED.replace(tzinfo=None), "features": "f", "send_to_oos": True, "oos_publish_status": 2,
    "oos_cancel_status": 4, "organizer_contragent_id": 5, "version": 6, "procedure_type": 3, "application_stages": "s",
    "current_protocol_oos_publish_status": 3, "this_customer_can_see_applics": True}
ROADS = {**dict.fromkeys(feed.DOCUMENT_FIELDS), "id": 200, "unified_protocol_for_all_lots": True, "small_biz_only": False,
         "organizer_contragent_id": 1, "procedure_type": 4, "this_customer_can_see_applics": False}

REVIEW = {
    "id": 1001, "name": "Review (small)", "no_time": False, "button_action": "review", "status": "overdue",
    "procedure_id": 100, "procedure_general_number": "E100", "procedure_secondary_number": "R100",
    "procedure_inner_number": "P2", "procedure_is_from_eis": False, "procedure": PIPES, "event_full_number": "E100/1",
    "procedure_name": "Pipes", "archived": False, "organizer_contragent_id": 5, "organizer_user_id": 9, "lot_id": 11,
    "lot_number": 1, "lot_name": "Lot A", "order_number": 4,
    "customers": [{"customer_id": 1, "customer_name": "Own", "customer_inn": "i1", "customer_kpp": "k1", "customer_ogrn": "o1"}],
    "is_user_customer": True, "is_user_organizer": False, "contract_id": 55, "subprocedure_id": 60, "type_id": 1,
    "date": "2025-02-10T22:30:01.500+00:00", "sorting_day": "2025-02-11", "sorting_date": "2025-02-11T01:30:01.500+03:00",
    "completed_date": None, "overdue_days": 3.0, "search_keywords": ["E100", "R100", "P1", "P2", "Z1"],
    "oos_protocol_publish_status": "Ожидает публикации в ЕИС", "organizer_id": 5, "organizer_name": None, "organizer_inn": "i5",
    "organizer_kpp": "k5", "organizer_ogrn": None, "user_fullname": "Lee Ann", "user_username": "lee",
    "publicator_user_info": "Lee Ann (lee)", "subprocedure_order_number": 13, "lot_statuses": 3}
SIGN = {
    "id": 2001, "name": "Sign", "no_time": True, "button_action": "sign", "status": "done", "procedure_id": 200,
    "procedure_general_number": "R200", "procedure_secondary_number": None, "procedure_inner_number": None,
    "procedure_is_from_eis": True, "procedure": ROADS, "event_full_number": "R200", "procedure_name": "Roads",
    "archived": True, "organizer_contragent_id": 1, "organizer_user_id": None, "lot_id": 21, "lot_number": None,
    "lot_name": "Lot B", "order_number": 2,
    "customers": [{"customer_id": 5, "customer_name": "Five Ltd", "customer_inn": "i5", "customer_kpp": "k5", "customer_ogrn": None}],
    "is_user_customer": False, "is_user_organizer": True, "contract_id": None, "subprocedure_id": None, "type_id": 2,
    "date": "2025-03-01T09:00:00.000+00:00", "sorting_day": "2025-03-01", "sorting_date": "2025-03-01T23:23:59.999+03:00",
    "completed_date": "2025-02-03T04:05:06.000+00:00", "overdue_days": None, "search_keywords": ["R200"],
    "oos_protocol_publish_status": "", "organizer_id": 1, "organizer_name": "Own", "organizer_inn": "i1",
    "organizer_kpp": "k1", "organizer_ogrn": "o1", "user_fullname": "", "user_username": None, "publicator_user_info": "-",
    "subprocedure_order_number": None, "lot_statuses": None}


@pytest.fixture(scope="module")
def tables(spark):
    use_session_zone(spark, DEFAULT_PARAMS)
    return tables_from(spark, {name: frame(spark, name, rows) for name, rows in ROWS.items()})


def test_every_column_of_the_feed(tables):
    """Two protocols fit the review, so it comes twice; the signature is merged over both lots."""
    deleted = {**REVIEW, "oos_protocol_publish_status": "Удалён в ЕИС"}
    found = [r.asDict(recursive=True) for r in feed.calendar_feed(tables).collect()]
    found[:2] = sorted(found[:2], key=lambda r: r["oos_protocol_publish_status"])
    assert found == [REVIEW, deleted, SIGN]


def test_every_field_of_the_procedure_object(tables):
    found = {r.id: r.procedure.asDict() for r in feed.procedure_document(tables).collect()}
    assert (found[100], found[200]) == (PIPES, ROADS)
    assert tuple(found[100]) == feed.DOCUMENT_FIELDS
