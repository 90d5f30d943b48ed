"""Feed contracts and routing.

Each of the three feed topics has a contract on its JSON documents. A record
whose topic is unknown, whose value is not JSON text, or whose document breaks
its topic's contract anywhere (even in one station of many) is rejected whole
with a reason; the rest are accepted. Fields the contracts do not name never
cause a rejection. Every check is a native expression on a variant, so routing
is a single map-side projection with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velocast.functions import json_checks as js

STATUS_TOPIC = "station_status_topic"
INFO_TOPIC = "station_information_topic"
WEATHER_TOPIC = "weather_topic"
FEED_TOPICS = (STATUS_TOPIC, INFO_TOPIC, WEATHER_TOPIC)

UNKNOWN_TOPIC = "unknown_topic"
BAD_JSON = "bad_json"
CONTRACT = "contract"


def weather_contract(doc: Column) -> Column:
    """``main.temp``, ``main.humidity`` and ``wind.speed`` are numbers and
    ``weather`` is a non-empty array of objects with a string ``description``."""
    return (
        js.is_number(js.field(doc, "$.main.temp"))
        & js.is_number(js.field(doc, "$.main.humidity"))
        & js.is_number(js.field(doc, "$.wind.speed"))
        & js.every(
            js.items(doc, "$.weather"),
            lambda item: js.is_string(js.field(item, "$.description")),
        )
    )


def station_info_contract(doc: Column) -> Column:
    """``last_updated`` is a number and ``data.stations`` is a non-empty array of
    objects with string ``station_id`` and ``name`` and numeric ``lat``, ``lon``."""
    return js.is_number(js.field(doc, "$.last_updated")) & js.every(
        js.items(doc, "$.data.stations"),
        lambda s: js.is_string(js.field(s, "$.station_id"))
        & js.is_string(js.field(s, "$.name"))
        & js.is_number(js.field(s, "$.lat"))
        & js.is_number(js.field(s, "$.lon")),
    )


def station_status_contract(doc: Column) -> Column:
    """``last_updated`` is a number and ``data.stations`` is a non-empty array of
    objects with a string ``station_id`` and numeric bike and dock counts."""
    return js.is_number(js.field(doc, "$.last_updated")) & js.every(
        js.items(doc, "$.data.stations"),
        lambda s: js.is_string(js.field(s, "$.station_id"))
        & js.is_number(js.field(s, "$.num_bikes_available"))
        & js.is_number(js.field(s, "$.num_docks_available")),
    )


CONTRACTS = {
    STATUS_TOPIC: station_status_contract,
    INFO_TOPIC: station_info_contract,
    WEATHER_TOPIC: weather_contract,
}


def with_document(messages: DataFrame) -> DataFrame:
    """Add ``doc``, the value parsed as a variant (NULL when not JSON text)."""
    return messages.withColumn("doc", js.parse(F.col("value").cast("string")))


def validate_topic(messages: DataFrame, topic: str) -> DataFrame:
    """``partition, offset, valid`` for the records of one topic."""
    rows = with_document(messages.filter(F.col("topic") == F.lit(topic)))
    valid = F.coalesce(CONTRACTS[topic](F.col("doc")), F.lit(False))
    return rows.select("partition", "offset", valid.alias("valid"))


def reject_reason(topic: Column, doc: Column) -> Column:
    """NULL for an accepted record, else why it is rejected."""
    contract = F.lit(False)
    for name, check in CONTRACTS.items():
        contract = F.when(topic == F.lit(name), check(doc)).otherwise(contract)
    return (
        F.when(~topic.isin(*FEED_TOPICS), F.lit(UNKNOWN_TOPIC))
        .when(doc.isNull(), F.lit(BAD_JSON))
        .when(~F.coalesce(contract, F.lit(False)), F.lit(CONTRACT))
    )


def route(messages: DataFrame) -> DataFrame:
    """Every record with ``accepted`` and ``reject_reason``, plus ``doc``."""
    reason = reject_reason(F.col("topic"), F.col("doc"))
    return (
        with_document(messages)
        .withColumn("reject_reason", reason)
        .withColumn("accepted", F.col("reject_reason").isNull())
    )


def accepted(messages: DataFrame, topic: str | None = None) -> DataFrame:
    """Accepted records (optionally of one topic) with their parsed ``doc``."""
    rows = messages if topic is None else messages.filter(F.col("topic") == F.lit(topic))
    return route(rows).filter("accepted")


def reject_summary(routed: DataFrame) -> DataFrame:
    """Records per topic and outcome (``accepted`` or the reject reason)."""
    outcome = F.coalesce(F.col("reject_reason"), F.lit("accepted"))
    return routed.groupBy("topic", outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("records"))
