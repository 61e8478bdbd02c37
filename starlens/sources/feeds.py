"""Landed comma-separated feed files: parsing, decimal-comma repair and quarantine.

Conversion and snapshot files land as plain text: a header, then one record per
line, every line ending with a spare (empty) field. Amounts with cents are written
with an unquoted decimal comma (``89,99``), which splits the amount over two fields
and uses up the spare field, so a record has a fixed number of physical fields
either way and the spare field says whether the amount was split.

Parsing is done with column expressions over a DataFrame of lines (``file_name``,
``line_no``, ``line``): the line is split on commas (no quoting), each field is
checked against a strict pattern and cast with ``try_cast``. Every line ends up in
exactly one of three classes: skipped (blank or header), accepted (typed row) or
rejected (kept unchanged with a reason), so nothing is dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlens.sources.text import scan_numbered_lines

INTEGER = "^-?[0-9]+$"
WHOLE_OR_CENTS = "^-?[0-9]+([.][0-9]{1,2})?$"
CENTS = "^[0-9]{1,2}$"
DAY_MONTH_YEAR = "^[0-9]{2}/[0-9]{2}/[0-9]{4}$"

# Field counts including the spare trailing field.
CONVERSION_FIELDS = 12
SNAPSHOT_FIELDS = 8

CONVERSION_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("conversion_id", T.LongType()),
    T.StructField("time_id", T.IntegerType()),
    T.StructField("date_id", T.IntegerType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("pin_id", T.LongType()),
    T.StructField("campaign_id", T.LongType()),
    T.StructField("merchant_id", T.LongType()),
    T.StructField("category_id", T.LongType()),
    T.StructField("event_type_id", T.StringType()),
    T.StructField("conversion_value", T.DecimalType(18, 2)),
    T.StructField("conversion_count", T.LongType()),
])

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("date_id", T.IntegerType()),
    T.StructField("campaign_id", T.LongType()),
    T.StructField("category_id", T.LongType()),
    T.StructField("merchant_id", T.LongType()),
    T.StructField("total_revenue", T.DecimalType(18, 2)),
    T.StructField("total_conversions", T.LongType()),
    T.StructField("snapshot_date", T.DateType()),
])

# First field of each feed's header lines.
HEADERS = {"conversions": "CONVERSION_ID", "snapshots": "DATE_ID"}
BLANK = "^[ \\t\\n\\r\\f\\x0B]*$"

REJECT_COLUMNS = ["line_id", "feed", "file_name", "line_no", "line", "reason"]


def _field(fields: Column, i: int) -> Column:
    """0-based field ``i`` of the split line (null when the line is shorter)."""
    return F.try_element_at(fields, F.lit(i + 1))


def _integer(text: Column, type_name: str) -> Column:
    """Strictly parsed integer: digits with an optional minus sign, in range."""
    return F.when(text.rlike(INTEGER), text.try_cast(type_name))


def _amount(text: Column) -> Column:
    """A decimal with at most two places, or null when it does not parse."""
    return F.when(text.rlike(WHOLE_OR_CENTS), text.try_cast("decimal(18,2)"))


def _split_amount(whole: Column, cents: Column, spare_filled: Column) -> Column:
    """Amount text, joining a decimal-comma split as text: ``45`` and ``5`` give ``45.5``."""
    joined = F.when(cents.rlike(CENTS) & whole.rlike(INTEGER), F.concat(whole, F.lit("."), cents))
    return F.when(spare_filled, joined).otherwise(whole)


def _at(i: int) -> Column:
    """0-based field ``i`` of the line being parsed (null when the line is shorter)."""
    return _field(F.col("__fields"), i)


def is_data_line(feed: Column | str, line: Column | str) -> Column:
    """Whether a line is neither blank nor a header of its feed."""
    feed, line = [F.col(c) if isinstance(c, str) else c for c in (feed, line)]
    first = F.upper(F.trim(F.substring_index(line, ",", 1)))
    header = F.lit(False)
    for name, start in HEADERS.items():
        header = header | ((feed == name) & (first == start))
    return ~line.rlike(BLANK) & ~header


def _classify(lines: DataFrame, header_name: str, n_fields: int, typed: dict[str, Column],
              valid: list[Column]) -> DataFrame:
    """Add typed columns, ``status`` (skipped/accepted/rejected) and ``reason``.

    ``typed`` expressions read the split line through ``_at``; ``valid`` are the
    conditions (over the typed columns) that an accepted line must meet.
    """
    # The split is produced by a generator (one element per line) so that filters on
    # the typed columns, which Catalyst pushes down, read the split fields instead of
    # splitting the line again for every field they test.
    split = lines.select("*", F.explode(F.array(F.split(F.col("line"), ",", -1))).alias("__fields"))
    typed_rows = split.select("*", *[expr.alias(name) for name, expr in typed.items()])
    blank = F.col("line").rlike(BLANK)
    header = F.coalesce(F.upper(F.trim(_at(0))) == F.lit(header_name), F.lit(False))
    wrong_count = F.size(F.col("__fields")) != F.lit(n_fields)
    ok = F.lit(True)
    for cond in valid:
        ok = ok & F.coalesce(cond, F.lit(False))
    status = F.when(blank | header, "skipped").when(wrong_count | ~ok, "rejected").otherwise("accepted")
    reason = F.when(~(blank | header) & wrong_count, "field_count").when(~(blank | header) & ~ok, "bad_value")
    return typed_rows.select(*[c for c in typed_rows.columns if c != "__fields"], status.alias("status"),
                             reason.alias("reason"))


def classify_conversion_lines(lines: DataFrame) -> DataFrame:
    """Conversion feed lines with their typed fields, ``status`` and reject ``reason``."""
    spare_filled = F.coalesce(_at(11) != F.lit(""), F.lit(False))
    amount_text = _split_amount(_at(9), _at(10), spare_filled)
    count_text = F.when(spare_filled, _at(11)).otherwise(_at(10))
    typed = {
        "conversion_id": _integer(_at(0), "bigint"),
        "time_id": _integer(_at(1), "int"),
        "date_id": _integer(_at(2), "int"),
        "user_id": _integer(_at(3), "bigint"),
        "pin_id": _integer(_at(4), "bigint"),
        "campaign_id": _integer(_at(5), "bigint"),
        "merchant_id": _integer(_at(6), "bigint"),
        "category_id": _integer(_at(7), "bigint"),
        "event_type_id": _at(8),
        "conversion_value": _amount(amount_text),
        "conversion_count": _integer(count_text, "bigint"),
    }
    # An empty user field means an unknown user; every other id must be present.
    valid = [F.col(c).isNotNull() for c in typed if c not in ("user_id", "event_type_id")]
    valid.append((_at(3) == F.lit("")) | F.col("user_id").isNotNull())
    return _classify(lines, HEADERS["conversions"], CONVERSION_FIELDS, typed, valid)


def classify_snapshot_lines(lines: DataFrame) -> DataFrame:
    """Snapshot feed lines with their typed fields, ``status`` and reject ``reason``."""
    spare_filled = F.coalesce(_at(7) != F.lit(""), F.lit(False))
    revenue_text = _split_amount(_at(4), _at(5), spare_filled)
    conversions_text = F.when(spare_filled, _at(6)).otherwise(_at(5))
    date_text = F.when(spare_filled, _at(7)).otherwise(_at(6))
    typed = {
        "date_id": _integer(_at(0), "int"),
        "campaign_id": _integer(_at(1), "bigint"),
        "category_id": _integer(_at(2), "bigint"),
        "merchant_id": _integer(_at(3), "bigint"),
        "total_revenue": _amount(revenue_text),
        "total_conversions": _integer(conversions_text, "bigint"),
        "snapshot_date": F.when(date_text.rlike(DAY_MONTH_YEAR), F.try_to_date(date_text, "dd/MM/yyyy")),
    }
    return _classify(lines, HEADERS["snapshots"], SNAPSHOT_FIELDS, typed, [F.col(c).isNotNull() for c in typed])


def _with_line_columns(lines: DataFrame) -> DataFrame:
    for name, kind in (("line_id", "bigint"), ("feed", "string")):
        if name not in lines.columns:
            lines = lines.withColumn(name, F.lit(None).cast(kind))
    return lines


def accepted_conversions(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("status") == "accepted").select(*CONVERSION_SCHEMA.fieldNames())


def accepted_snapshots(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("status") == "accepted").select(*SNAPSHOT_SCHEMA.fieldNames())


def rejected_lines(classified: DataFrame) -> DataFrame:
    return _with_line_columns(classified).where(F.col("status") == "rejected").select(*REJECT_COLUMNS)


def ingest_conversion_lines(feed_lines: DataFrame) -> DataFrame:
    """Typed rows of the valid conversion feed lines."""
    lines = feed_lines.where(F.col("feed") == "conversions") if "feed" in feed_lines.columns else feed_lines
    return accepted_conversions(classify_conversion_lines(lines))


def ingest_snapshot_lines(feed_lines: DataFrame) -> DataFrame:
    """Typed rows of the valid snapshot feed lines."""
    lines = feed_lines.where(F.col("feed") == "snapshots") if "feed" in feed_lines.columns else feed_lines
    return accepted_snapshots(classify_snapshot_lines(lines))


def feed_rejects(feed_lines: DataFrame) -> DataFrame:
    """Rejected lines of both feeds, unchanged, with ``field_count`` or ``bad_value``."""
    conv = rejected_lines(classify_conversion_lines(feed_lines.where(F.col("feed") == "conversions")))
    snap = rejected_lines(classify_snapshot_lines(feed_lines.where(F.col("feed") == "snapshots")))
    return conv.unionByName(snap)


# ----------------------------------------------------------------- file readers


def read_landed_lines(spark: SparkSession, folder: str | list[str], feed: str | None = None) -> DataFrame:
    """Lines of every file under ``folder``, or of a list of files, with ``file_name`` and 1-based per-file ``line_no``.

    Files are read in splits, so a very large landed file is spread over many tasks.
    """
    lines = scan_numbered_lines(spark, folder)
    return lines.select(F.lit(None).cast("bigint").alias("line_id"), F.lit(feed).cast("string").alias("feed"),
                        "file_name", "line_no", "line")


def ingest_conversion_folder(spark: SparkSession, landing: str, output: str) -> dict[str, str]:
    """Parse every conversion file under ``landing`` into ``output/accepted`` and ``output/rejected``.

    Headers are skipped per file, amounts split by a decimal comma are repaired, and
    invalid lines go to the quarantine table with their reason.
    """
    classified = classify_conversion_lines(read_landed_lines(spark, landing, "conversions"))
    paths = {"accepted": f"{output}/accepted", "rejected": f"{output}/rejected"}
    accepted_conversions(classified).write.mode("errorifexists").parquet(paths["accepted"])
    rejected_lines(classified).write.mode("errorifexists").parquet(paths["rejected"])
    return paths


def ingest_snapshot_folder(spark: SparkSession, landing: str, output: str) -> dict[str, str]:
    """Parse every snapshot file under ``landing``; accepted rows are partitioned by snapshot date."""
    classified = classify_snapshot_lines(read_landed_lines(spark, landing, "snapshots"))
    paths = {"accepted": f"{output}/accepted", "rejected": f"{output}/rejected"}
    (accepted_snapshots(classified).write.mode("errorifexists").partitionBy("snapshot_date")
     .parquet(paths["accepted"]))
    rejected_lines(classified).write.mode("errorifexists").parquet(paths["rejected"])
    return paths
