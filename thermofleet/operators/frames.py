"""Bulk decoding of binary columns: sensor words and captured UDP frames.

All decoding is column expressions (``substring`` on bytes, ``hex``, ``conv``), so it
runs inside generated code with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermofleet.operators.scans import running_max_before

# Frames of up to nine bytes cannot carry the 8-byte nonce and a body.
SHORT_FRAME_BYTES = 9


def _byte(b, i: int):
    """Byte ``i`` (1-based) of a binary column as a one-byte binary."""
    return F.substring(b, i, 1)


def _le_unsigned_hex(b, n: int):
    """Hex digits of the first ``n`` bytes read little-endian (most significant first)."""
    return F.hex(F.concat(*[_byte(b, i) for i in range(n, 0, -1)]))


def decode_word(raw) -> F.Column:
    """Two little-endian bytes, signed, four fraction bits, to degrees Celsius (float)."""
    b = F.col(raw) if isinstance(raw, str) else raw
    u = F.conv(_le_unsigned_hex(b, 2), 16, 10).cast("int")
    signed = F.when(u >= 32768, u - 65536).otherwise(u)
    return F.when(F.length(b) == 2, (signed.cast("float") / F.lit(16.0).cast("float"))
                  .cast("float"))


def decode_sensor_words(words: DataFrame) -> DataFrame:
    """Every sensor read decoded; a null or wrongly sized word gives null and bad_length."""
    ok = F.coalesce(F.length("raw") == 2, F.lit(False))
    return words.select("read_id", "node_id", "sensor_index", "read_at",
                        decode_word("raw").alias("temp_c"), (~ok).alias("bad_length"))


def frame_nonce(frame) -> F.Column:
    """The 8-byte little-endian unsigned nonce of a frame, as DECIMAL(20,0)."""
    b = F.col(frame) if isinstance(frame, str) else frame
    return F.conv(_le_unsigned_hex(b, 8), 16, 10).cast("decimal(20,0)")


def split_frames(captures: DataFrame) -> DataFrame:
    """Each frame split into nonce and opaque body; frames of 9 bytes or fewer flagged."""
    n = F.length("frame")
    short = n <= SHORT_FRAME_BYTES
    return captures.select(
        "capture_id", "captured_at", "addr",
        F.when(~short, frame_nonce("frame")).alias("nonce"),
        F.when(~short, F.expr("substring(frame, 9, length(frame) - 8)")).alias("body"),
        short.alias("too_short"))


def frame_nonce_check(captures: DataFrame) -> DataFrame:
    """Per address in capture order: 'short', 'stale' (nonce not above every earlier
    nonce of the address) or 'fresh'."""
    split = split_frames(captures).withColumn("_day", F.to_date("captured_at"))
    seen = running_max_before(split, "addr", "_day", ["captured_at", "capture_id"],
                              "nonce", "_highest")
    verdict = (F.when(F.col("too_short"), F.lit("short"))
               .when(F.col("_highest").isNotNull() & (F.col("nonce") <= F.col("_highest")),
                     F.lit("stale"))
               .otherwise(F.lit("fresh")))
    return seen.select("capture_id", "addr", "nonce", verdict.alias("verdict"))


# Sensor fault values: 85.0 °C is the power-on reset value, -127.0 °C a disconnected
# sensor. The sensor measures from -55 °C to 125 °C; other values outside are corrupt.
SENSOR_FAULTS = (85.0, -127.0)
SENSOR_RANGE = (-55.0, 125.0)


def sensor_word_faults_daily(words: DataFrame) -> DataFrame:
    """Per node, sensor and UTC day: reads, and how many were wrongly sized, a fault
    value, outside the measuring range, or good. The four classes add up to reads."""
    d = decode_sensor_words(words)
    t = F.col("temp_c")
    fault = ~F.col("bad_length") & t.isin(*[F.lit(v).cast("float") for v in SENSOR_FAULTS])
    outside = (~F.col("bad_length") & ~fault
               & ((t < F.lit(SENSOR_RANGE[0]).cast("float"))
                  | (t > F.lit(SENSOR_RANGE[1]).cast("float"))))
    return (d.groupBy("node_id", "sensor_index", F.to_date("read_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("reads"),
                 F.count_if("bad_length").alias("bad_length"),
                 F.count_if(fault).alias("faults"),
                 F.count_if(outside).alias("out_of_range"),
                 F.count_if(~F.col("bad_length") & ~fault & ~outside).alias("good")))
