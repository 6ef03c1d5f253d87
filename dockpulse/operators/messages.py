"""Decode station-status messages, split valid from rejected, collapse redeliveries.

A message is one JSON object.  It yields a reading when ``station_id`` is a
JSON string or number, the four counts are JSON integers within 32 bits and
``rent_status`` is a JSON boolean.  A required field present with another
type makes the message ``malformed``; otherwise a missing or null required
value, or a missing publish time, makes it ``missing_field``.  The two
optional fields, ``available_key_id`` (boolean) and ``last_reported``
(integer), decode to NULL when they have another type and never reject.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.functions import strict_json as sj

COUNT_FIELDS = ("available_bikes", "disabled_bikes", "available_docks", "disabled_docks")
READING_FIELDS = ("station_id", *COUNT_FIELDS, "rent_status", "available_key_id", "last_reported")
MALFORMED = "malformed"
MISSING_FIELD = "missing_field"

DECODED_COLUMNS = (
    "message_id",
    "station_id",
    *COUNT_FIELDS,
    "rent_status",
    "available_key_id",
    "last_reported",
    "publish_time",
    "reject_reason",
)


# Reject reasons are carried as small integer codes so deduplication stays a hash aggregate.
VALID_CODE, MALFORMED_CODE, MISSING_CODE = 0, 1, 2


def reason_text(code: str | Column) -> Column:
    c = F.col(code) if isinstance(code, str) else code
    return F.when(c == MALFORMED_CODE, F.lit(MALFORMED)).when(c == MISSING_CODE, F.lit(MISSING_FIELD)).otherwise(
        F.lit(None).cast("string")
    )


def parse_payload(messages: DataFrame, value: str = "value") -> DataFrame:
    """Add ``_w``: the message text parsed once into a VARIANT (see ``strict_json``).

    The parse is kept in its own projection; every field is then read from the
    parsed value, so the text is parsed once per row.
    """
    return messages.withColumn("_w", sj.wrapped_parse(value))


def _path(name: str) -> str:
    return f"$[0].{name}"


def extract_fields(parsed: DataFrame, value: str = "value") -> DataFrame:
    """From ``_w`` add ``_ok`` (one strict JSON object), and per reading field its JSON type and value.

    Each field is looked up once; the reject logic then works on plain columns,
    which keeps every projection small enough for whole-stage code generation.
    """
    w = F.col("_w")
    cols = [F.col(c) for c in parsed.columns if c != "_w"]
    cols.append(sj.is_single_object(F.col(value), w).alias("_ok"))
    for f in READING_FIELDS:
        cols.append(sj.json_type(w, _path(f)).alias(f"_t_{f}"))
    cols.append(F.try_variant_get(w, _path("station_id"), "string").alias("_v_station_id"))
    for f in COUNT_FIELDS:
        cols.append(F.try_variant_get(w, _path(f), "int").alias(f"_v_{f}"))
    cols.append(F.try_variant_get(w, _path("rent_status"), "boolean").alias("_v_rent_status"))
    cols.append(F.try_variant_get(w, _path("available_key_id"), "boolean").alias("_v_available_key_id"))
    cols.append(F.try_variant_get(w, _path("last_reported"), "bigint").alias("_v_last_reported"))
    return parsed.select(*cols)


def decoded_fields(publish_time: str = "publish_time") -> dict[str, Column]:
    """Reading fields and reject code over the columns made by ``extract_fields``."""
    ok = F.col("_ok")
    t = {f: F.col(f"_t_{f}") for f in READING_FIELDS}
    v = {f: F.col(f"_v_{f}") for f in READING_FIELDS}
    wrong_type = (~sj.is_absent_or_null(t["station_id"]) & ~(sj.is_number_type(t["station_id"]) | (t["station_id"] == "STRING"))) | (
        ~sj.is_absent_or_null(t["rent_status"]) & (t["rent_status"] != "BOOLEAN")
    )
    for f in COUNT_FIELDS:
        wrong_type = wrong_type | (~sj.is_absent_or_null(t[f]) & ((t[f] != "BIGINT") | v[f].isNull()))
    missing = sj.is_absent_or_null(t["station_id"]) | sj.is_absent_or_null(t["rent_status"]) | F.col(publish_time).isNull()
    for f in COUNT_FIELDS:
        missing = missing | sj.is_absent_or_null(t[f])
    code = (
        F.when(~ok, F.lit(MALFORMED_CODE))
        .when(wrong_type, F.lit(MALFORMED_CODE))
        .when(missing, F.lit(MISSING_CODE))
        .otherwise(F.lit(VALID_CODE))
    )
    return {
        "station_id": F.when(ok, v["station_id"]),
        **{f: F.when(ok, v[f]) for f in COUNT_FIELDS},
        "rent_status": F.when(ok & (t["rent_status"] == "BOOLEAN"), v["rent_status"]),
        "available_key_id": F.when(ok & (t["available_key_id"] == "BOOLEAN"), v["available_key_id"]),
        "last_reported": F.when(ok & (t["last_reported"] == "BIGINT"), v["last_reported"]),
        "reject_code": code,
    }


def decode_rows(messages: DataFrame, keep: tuple[str, ...] = ("landed_at",)) -> DataFrame:
    """Decode every message row (no deduplication) into reading fields and ``reject_code``.

    Keeps ``message_id``, ``publish_time`` and the columns in ``keep``.  Do not
    filter on the decoded columns before ``collapse_copies``: Spark would push
    the predicate below the parse, where it is evaluated without
    common-subexpression elimination.
    """
    extra = [c for c in keep if c in messages.columns and c not in ("message_id", "publish_time")]
    base = messages.select("message_id", "value", "publish_time", *extra)
    fields = extract_fields(parse_payload(base))
    cols = decoded_fields()
    return fields.select(
        "message_id",
        *[cols[c].alias(c) for c in READING_FIELDS],
        "publish_time",
        cols["reject_code"].alias("reject_code"),
        *extra,
    )


def valid_rows(messages: DataFrame, keep: tuple[str, ...] = ("landed_at",)) -> DataFrame:
    """Decoded valid rows, without deduplication (usable on streams).

    The decoded columns pass through a generator before the filter: Spark
    does not push a predicate below a generator, so the filter reads the
    decoded columns instead of re-parsing the payload inside the predicate.
    """
    rows = decode_rows(messages, keep=keep)
    fenced = rows.select(F.inline(F.array(F.struct(*rows.columns))))
    return fenced.filter(F.col("reject_code") == VALID_CODE).drop("reject_code")


def collapse_copies(
    df: DataFrame, landed_col: str | None = "landed_at", key: str = "message_id", partitions: int | None = None
) -> DataFrame:
    """One row per message id: the copy that landed first.

    Copies of a message normally differ only in landing time; when a later
    copy was damaged on the way, the first landing still carries the message
    as published.  Spark shuffles the narrow rows once on the id, keeps the
    rows at the id's earliest landing, and drops exact repeats within the
    same sorted partition (no second shuffle, no map-side sort).  An id has
    only a handful of copies, so no group is large.  ``partitions`` is the
    number of partitions of that shuffle; without it Spark chooses.
    """
    if partitions:
        df = df.repartition(partitions, key)
    if landed_col and landed_col in df.columns:
        first = F.min(landed_col).over(Window.partitionBy(key))
        df = df.withColumn("_first", first).filter(F.col(landed_col).eqNullSafe(F.col("_first"))).drop("_first")
    return df.dropDuplicates([key])


def decode_messages(messages: DataFrame) -> DataFrame:
    """One decoded row per distinct message id, with ``reject_reason`` NULL for valid messages."""
    rows = collapse_copies(decode_rows(messages))
    valid = F.col("reject_code") == VALID_CODE
    return rows.select(
        "message_id",
        *[F.when(valid, F.col(c)).alias(c) for c in READING_FIELDS],
        "publish_time",
        reason_text("reject_code").alias("reject_reason"),
    )


def valid_readings(messages: DataFrame, with_landed_at: bool = False, partitions: int | None = None) -> DataFrame:
    """Valid messages only, one row per message id, with decoded reading fields and publish time."""
    keep = ("landed_at",) if with_landed_at else ()
    rows = collapse_copies(decode_rows(messages), partitions=partitions)
    out = rows.filter(F.col("reject_code") == VALID_CODE).drop("reject_code")
    return out if with_landed_at else out.drop("landed_at")


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Messages that cannot yield a reading: id, original text, publish time and reason.

    Only rejected rows carry their text into the deduplication shuffle.
    """
    fields = extract_fields(parse_payload(messages.select("message_id", "value", "publish_time", "landed_at")))
    code = decoded_fields()["reject_code"]
    rows = fields.select("message_id", "publish_time", "value", "landed_at", code.alias("reject_code")).select(
        "message_id",
        F.when(F.col("reject_code") != VALID_CODE, F.col("value")).alias("value"),
        "publish_time",
        "landed_at",
        "reject_code",
    )
    out = collapse_copies(rows).filter(F.col("reject_code") != VALID_CODE)
    return out.select("message_id", "value", "publish_time", reason_text("reject_code").alias("reject_reason"))


def fail_on_reject(decoded: DataFrame) -> DataFrame:
    """Strict mode: the job fails on the first rejected message (``decoded`` has ``reject_reason``)."""
    return decoded.withColumn(
        "reject_reason",
        F.when(
            F.col("reject_reason").isNotNull(),
            F.raise_error(
                F.concat(F.lit("rejected message "), F.col("message_id").cast("string"), F.lit(": "), F.col("reject_reason"))
            ).cast("string"),
        ).otherwise(F.col("reject_reason")),
    )


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """One row per message id: value, publish time, first landing and number of deliveries."""
    w = Window.partitionBy("message_id")
    first = collapse_copies(messages.withColumn("deliveries", F.count(F.lit(1)).over(w)))
    return first.select("message_id", "value", "publish_time", F.col("landed_at").alias("first_landed_at"), "deliveries")
