"""Reading fetched feed payloads: JSON arrays of feed events.

Each payload body is parsed on the executors into JSON variants, which keep the
type of every value, and each element is read against the twelve event keys.
Two readings are kept apart:

* the client's strict verdict: one bad element rejects the whole payload
  (a missing key, a null or non-integer ``id``/``lot_number``, a malformed
  ``date``), as a strict client loses the whole feed;
* the lenient ingest: every element of every readable array becomes a row,
  with nulls where a value is missing or unreadable.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderclock.functions import clock

EVENT_KEYS = ("id", "name", "date", "event_full_number", "lot_number", "lot_name",
              "organizer_name", "organizer_inn", "organizer_kpp", "organizer_ogrn",
              "user_fullname", "status")
TEXT_FIELDS = tuple(k for k in EVENT_KEYS if k not in ("id", "lot_number"))
INTEGER_TEXT = r"^-?[0-9]+\z"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def integer_value(text: Column, dtype: str = "bigint") -> Column:
    """A JSON integer, or a string holding a decimal integer, that fits ``dtype``."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(dtype))


def parse_bodies(payloads: DataFrame) -> DataFrame:
    """Add ``element_count`` and ``elements`` (variants) for bodies that are one JSON array.

    A JSON reader stops at the end of the first value and would accept what
    follows it.  So the body is read as the first item of an outer array whose
    second item is a mark, the body's own checksum.  The mark comes second only if
    the body is one whole value.
    """
    mark = F.md5(F.col("body").cast("binary"))
    marked = F.concat(F.lit("["), F.col("body"), F.lit(',["'), mark, F.lit('"]]'))
    read = payloads.withColumn("read", F.from_json(marked, "array<array<variant>>", STRICT_JSON))
    whole = (F.size("read") == 2) & F.try_variant_get(F.get(F.get("read", F.lit(1)), F.lit(0)), "$", "string").eqNullSafe(mark)
    elements = F.when(whole, F.get("read", F.lit(0)))
    return read.select(*payloads.columns, elements.alias("elements")).withColumn(
        "element_count", F.when(F.col("elements").isNotNull(), F.size("elements")).cast("int"))


def _fields(element: Column) -> Column:
    """The twelve values of an element as texts; null where it is no object or lacks one.

    ``id`` and ``lot_number`` are texts of a JSON integer or a JSON string, else null.
    """
    def text(key: str) -> Column:
        value = F.try_variant_get(element, f"$.{key}", "string")
        if key in TEXT_FIELDS:
            return value.alias(key)
        kind = F.schema_of_variant(F.try_variant_get(element, f"$.{key}", "variant"))
        return F.when(kind.isin("BIGINT", "STRING"), value).alias(key)
    return F.struct(*map(text, EVENT_KEYS))


def _is_complete(read: Column) -> Column:
    """The element has every key and well-typed ids and date; a null value is told from a missing one."""
    present = reduce(and_, [read["f"][k].isNotNull() | F.try_variant_get(read["e"], f"$.{k}", "variant").isNotNull()
                            for k in TEXT_FIELDS])
    return (integer_value(read["f"]["id"]).isNotNull() & integer_value(read["f"]["lot_number"]).isNotNull()
            & clock.event_instant(read["f"]["date"]).isNotNull() & present)


def read_elements(parsed: DataFrame) -> DataFrame:
    """Replace ``elements`` by ``items``: each element's fields, as texts."""
    return parsed.withColumn("items", F.transform("elements", _fields)).drop("elements")


def with_verdict(parsed: DataFrame) -> DataFrame:
    """Read the elements and add ``accepted``: every element is a complete, well-typed event.

    An empty array passes; a body that is not an array fails.
    """
    read = parsed.withColumn("read", F.transform("elements", lambda e: F.struct(e.alias("e"), _fields(e).alias("f"))))
    ok = F.forall("read", lambda r: F.coalesce(_is_complete(r), F.lit(False)))
    return read.withColumns({"items": F.transform("read", lambda r: r["f"]),
                             "accepted": F.coalesce(ok, F.lit(False))}).drop("elements", "read")


def payload_acceptance(payloads: DataFrame) -> DataFrame:
    """One verdict per payload: accepted whole, or rejected whole."""
    return with_verdict(parse_bodies(payloads)).select(
        "payload_id", "viewer_id", "accepted", F.col("element_count").cast("int"))


def judge(payloads: DataFrame) -> DataFrame:
    """Parse every body once: verdict, element count and the read elements (``items``)."""
    return with_verdict(parse_bodies(payloads))


def elements_of(judged: DataFrame, accepted_only: bool = False) -> DataFrame:
    """One row per element of payloads with ``items`` (see :func:`judge` and :func:`read_elements`), in order.

    With ``accepted_only`` the verdict gates the explode itself rather than a
    filter.  The outer explode, followed by a filter on its own output, keeps
    Spark from inferring a non-empty-array filter: either filter would be
    pushed below the parse and make Spark parse every body twice.
    """
    items = F.when(F.col("accepted"), F.col("items")) if accepted_only else F.col("items")
    exploded = judged.select("payload_id", "viewer_id", "fetched_at", F.posexplode_outer(items).alias(
        "position", "item")).filter(F.col("position").isNotNull())
    return exploded.select(
        "payload_id", "viewer_id", "fetched_at", F.col("position").cast("int"),
        integer_value(F.col("item.id")).alias("id"), integer_value(F.col("item.lot_number"), "int").alias("lot_number"),
        *[F.col(f"item.{k}").alias(k) for k in TEXT_FIELDS])


INGEST_COLUMNS = ("payload_id", "position", "id", "name", "date", "event_full_number",
                  "lot_number", "lot_name", "organizer_name", "organizer_inn", "organizer_kpp",
                  "organizer_ogrn", "user_fullname", "status")


def ingest_events(payloads: DataFrame) -> DataFrame:
    """Typed twelve-field events of every readable payload, accepted or not."""
    return elements_of(read_elements(parse_bodies(payloads))).select(*INGEST_COLUMNS)


def with_event_times(events: DataFrame) -> DataFrame:
    """Add ``event_ts`` (instant), ``event_local`` (written wall time) and ``event_day``.

    The day is the one written in the text's own offset, so it never depends
    on the session zone.
    """
    with_ts = events.withColumn("event_ts", clock.event_instant(F.col("date")))
    local = F.when(F.col("event_ts").isNotNull(), clock.wall_time_text(F.col("date")))
    return with_ts.withColumns({"event_local": local, "event_day": F.to_date(local)})


def days_of(judged: DataFrame) -> DataFrame:
    """Every payload with ``events``: day, id and name in feed order; null unless accepted with at least one event.

    A filter would be pushed below the parse and make Spark parse every body again.
    """
    def day(item: Column) -> Column:
        return F.struct(F.to_date(clock.wall_time_text(item["date"])).alias("day"),
                        integer_value(item["id"]).alias("id"), item["name"].alias("name"))
    return judged.select("payload_id", "viewer_id", F.when(F.col("accepted") & (F.col("element_count") > 0), F.transform(
        "items", day)).alias("events"))


LOADED_COLUMNS = ("payload_id", "position", "id", "name", "event_ts", "event_day",
                  "event_full_number", "lot_number", "lot_name", "organizer_name",
                  "organizer_inn", "organizer_kpp", "organizer_ogrn", "user_fullname", "status")


def loaded_events(payloads: DataFrame) -> DataFrame:
    """Events of accepted payloads with their times, plus viewer and fetch time."""
    return loaded_events_of(judge(payloads))


def loaded_events_of(judged: DataFrame) -> DataFrame:
    """Events of the accepted payloads among judged ones, with their times."""
    return with_event_times(elements_of(judged, accepted_only=True))


def client_event_load(payloads: DataFrame) -> DataFrame:
    """The client's load: typed events of accepted payloads only, in array order."""
    return loaded_events(payloads).select(*LOADED_COLUMNS)


def rejected_of(judged: DataFrame) -> DataFrame:
    """The rejected payloads among judged ones."""
    return (judged.filter(~F.col("accepted"))
            .select("payload_id", "viewer_id", "fetched_at", "element_count"))
