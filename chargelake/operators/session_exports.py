"""Session records in JSON files exported from the charging API.

A file is one object ``{"meta": {"site": ...}, "items": [...]}``. Its items
become rows of the session records' columns, with the file's path in front.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REQUEST = (
    "struct<kWhRequested:double,milesRequested:int,whPerMile:int,minutesAvailable:int,"
    "requestedDeparture:string,paymentRequired:boolean,modifiedAt:string>"
)
ITEM = (
    "struct<id:string,sessionId:string,stationId:string,connectionTime:string,disconnectTime:string,"
    f"doneChargingTime:string,kWhDelivered:double,userId:string,updatedAt:string,userInputs:array<{REQUEST}>>"
)
EXPORT = f"array<struct<meta:struct<site:string>,items:array<{ITEM}>,end:bigint>>"


def read_exports(exports: DataFrame) -> DataFrame:
    """Add ``export``: the file's parsed object, NULL unless its text is one complete object.

    The JSON parser stops at the end of the first value and so misses text
    behind it. The text is therefore parsed as the first of two list entries;
    the second holds a digest of the text, so no text can imitate it.
    """
    digest = F.xxhash64("content")
    listed = F.concat(F.lit("["), "content", F.lit(',{"end":'), digest.cast("string"), F.lit("}]"))
    whole = (F.size("listed") == 2) & (F.try_element_at("listed", F.lit(2))["end"] == digest)
    return (
        exports.withColumn("listed", F.from_json(listed, EXPORT, {"allowSingleQuotes": "false"}))
        .withColumn("export", F.when(whole, F.col("listed")[0]))
        .drop("listed")
    )


def export_time(text: Column) -> Column:
    """``Tue, 03 Jan 2023 16:24:42 GMT`` as an instant; NULL if it reads otherwise."""
    return F.try_to_timestamp(F.substring_index(text, ", ", -1), F.lit("d MMM yyyy HH:mm:ss z"))


def exported_records(read: DataFrame) -> DataFrame:
    """One row per item of each readable file (see ``read_exports``); repeats stay."""

    def request(r: Column) -> Column:
        fields = F.struct(
            r["kWhRequested"].alias("kwh_requested"),
            r["milesRequested"].alias("miles_requested"),
            r["whPerMile"].alias("wh_per_mile"),
            r["minutesAvailable"].alias("minutes_available"),
            export_time(r["requestedDeparture"]).alias("requested_departure"),
            r["paymentRequired"].alias("payment_required"),
            export_time(r["modifiedAt"]).alias("modified_at"),
        )
        return F.when(r.isNotNull(), fields)

    items = read.select("file_path", F.col("export.meta.site").alias("site"), F.explode("export.items").alias("item"))
    return items.select(
        "file_path",
        F.col("item.sessionId").alias("session_uid"),
        F.col("item.id").alias("api_session_id"),
        "site",
        F.col("item.stationId").alias("station_id"),
        export_time(F.col("item.connectionTime")).alias("connection_time"),
        export_time(F.col("item.disconnectTime")).alias("disconnect_time"),
        export_time(F.col("item.doneChargingTime")).alias("done_charging_time"),
        F.col("item.kWhDelivered").alias("kwh_delivered"),
        F.col("item.userId").alias("user_id"),
        export_time(F.col("item.updatedAt")).alias("updated_at"),
        F.transform("item.userInputs", request).alias("user_inputs"),
    )
