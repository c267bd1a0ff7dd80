"""Message payloads: decode, parse, validate, encode, and producer time stamps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatline.functions.dsp import MIN_SIGNAL_LEN
from beatline.schemas import MESSAGE_SCHEMA


def decode_payload(value: Column) -> Column:
    """Payload bytes as UTF-8 text, unchanged (a leading byte-order mark stays)."""
    return value.cast("string")


def _number_as_written(value: Column, text: Column, field: str) -> Column:
    """A field's value, in the spelling of the JSON text if it is a number with a fraction or exponent there."""
    written = F.regexp_extract(text, rf'(?<!\\)"{field}"\s*:\s*(-?[0-9][-+.0-9eE]*)', 1)
    return F.when(value.rlike(r"^-?[0-9]+\.[0-9]+(E-?[0-9]+)?$") & (written != ""), written).otherwise(value)


def parse_message(text: Column) -> Column:
    """Permissive parse with the fixed schema: a struct of timestamp, label, ecg_signal.

    A missing field and a signal that is no array of numbers are null. A
    timestamp or label of another type than text becomes its JSON text. Input
    that is not exactly one JSON object gives null.
    """
    found = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(MESSAGE_SCHEMA),
                        {"allowSingleQuotes": "false"})

    def single(objects: Column) -> Column:
        message = F.get(objects, F.lit(0))
        return F.when((F.size(objects) == 1) & message.isNotNull(), F.struct(
            _number_as_written(message["timestamp"], text, "timestamp").alias("timestamp"),
            _number_as_written(message["label"], text, "label").alias("label"),
            message["ecg_signal"].alias("ecg_signal")))

    # As the argument of a function over arrays, the parsed payload is computed once and used many times.
    return F.get(F.transform(F.array(found), single), F.lit(0))


def parse_messages(log: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Log rows to (coordinates..., timestamp, label, ecg_signal)."""
    keep = keep if keep is not None else ["topic", "partition", "offset"]
    parsed = log.select(*keep, parse_message(decode_payload(F.col("value"))).alias("_msg"))
    return parsed.select(*keep, "_msg.timestamp", "_msg.label", "_msg.ecg_signal")


def finite(x: Column) -> Column:
    """True for a non-null, non-NaN, non-infinite double."""
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def is_valid_signal(signal: Column, min_len: int = MIN_SIGNAL_LEN) -> Column:
    """Non-null, at least ``min_len`` values, every value finite."""
    return F.coalesce(
        signal.isNotNull() & (F.size(signal) >= min_len) & F.forall(signal, finite),
        F.lit(False),
    )


def reject_reason(value: Column, message: Column, min_len: int = MIN_SIGNAL_LEN) -> Column:
    """First reason a message, parsed by ``parse_message``, cannot yield features, or null when it can."""
    signal = message["ecg_signal"]
    return (
        F.when(value.isNull(), F.lit("null_payload"))
        .when(message.isNull(), F.lit("unparseable"))
        .when(signal.isNull(), F.lit("no_signal"))
        .when(F.size(signal) < min_len, F.lit("short_signal"))
        .when(~F.forall(signal, finite), F.lit("bad_value"))
    )


def _judged_payload(min_len: int) -> Column:
    """The payload's ``message`` and ``reason`` as an array of one struct.

    Inside the array function the message is parsed once, whatever the optimizer makes of the columns around it.
    """
    def judged(message: Column) -> Column:
        return F.struct(message.alias("message"), reject_reason(F.col("value"), message, min_len).alias("reason"))

    return F.transform(F.array(parse_message(decode_payload(F.col("value")))), judged)


def parse_with_reason(log: DataFrame, keep: list[str], min_len: int = MIN_SIGNAL_LEN) -> DataFrame:
    """(keep..., timestamp, label, ecg_signal, reason) from one parse; ``reason`` is null for rows that yield features."""
    rows = log.select(*keep, F.inline(_judged_payload(min_len)))
    return rows.select(*keep, "message.timestamp", "message.label", "message.ecg_signal", "reason")


def with_reject_reason(log: DataFrame, min_len: int = MIN_SIGNAL_LEN) -> DataFrame:
    """Log rows with a ``reason`` column (null for rows that yield features)."""
    return log.select("*", F.inline(_judged_payload(min_len))).drop("message")


def _strip_braces(obj_json: Column) -> Column:
    """The inside of a one-field JSON object text, keeping the key and value."""
    n = F.length(obj_json)
    return F.substring(obj_json, F.lit(2), n - F.lit(2))


def encode_message(timestamp: Column, signal: Column, label: Column) -> Column:
    """UTF-8 JSON bytes with keys timestamp, ecg_signal, label in that order.

    Non-finite samples are written as the bare literals NaN, Infinity and
    -Infinity, as the producer writes them; null samples as null.
    """
    opts = {"ignoreNullFields": "false"}
    ts = F.to_json(F.struct(timestamp.cast("string").alias("timestamp")), opts)
    sig = F.regexp_replace(
        F.to_json(F.struct(signal.alias("ecg_signal")), opts),
        r'"(NaN|Infinity|-Infinity)"', "$1",
    )
    lab = F.to_json(F.struct(label.cast("string").alias("label")), opts)
    inner = F.concat_ws(", ", _strip_braces(ts), _strip_braces(sig), _strip_braces(lab))
    return F.encode(F.concat(F.lit("{"), inner, F.lit("}")), "UTF-8")


def iso_timestamp(ts: Column, zone: str | None = None) -> Column:
    """Zone-less ISO-8601 text: 'YYYY-MM-DDTHH:MM:SS' plus '.ffffff' unless the fraction is zero.

    ``ts`` is either a zone-less timestamp, written as it is, or an instant,
    shifted to the wall clock of ``zone`` (an offset like '+01:00' or a region).
    """
    if zone is not None:
        local = F.convert_timezone(F.current_timezone(), F.lit(zone), ts.cast("timestamp_ntz"))
    else:
        local = ts.cast("timestamp_ntz")
    whole = F.date_format(local, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.date_format(local, "SSSSSS")
    return F.when(local.isNull(), F.lit(None)).otherwise(
        F.when(frac == "000000", whole).otherwise(F.concat(whole, F.lit("."), frac)))


def parse_iso_local(text: Column, zone: str) -> Column:
    """Read 'YYYY-MM-DDTHH:MM:SS[.fraction]' as wall-clock time at ``zone``, to the microsecond; other text gives null."""
    ok = text.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?$")
    micros = F.regexp_replace(text, r"(\.\d{6})\d+$", "$1")
    ntz = F.when(ok, micros).try_cast("timestamp_ntz")
    instant = F.convert_timezone(F.lit(zone), F.current_timezone(), ntz).cast("timestamp")
    return F.when(ok, instant)
