"""Declared schemas of the campaign tables.

Campaign rows come from a spreadsheet export and from later export batches. The
schema is declared once here so that readers never infer types from the data.
"""

from pyspark.sql import types as T

# Column order of a campaign row, as exported.
CAMPAIGN_COLUMNS = [
    "id", "name", "category", "subcategory", "country", "launched",
    "deadline", "goal", "pledged", "backers", "state",
]

CAMPAIGN_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("subcategory", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("launched", T.TimestampNTZType()),
    T.StructField("deadline", T.TimestampNTZType()),
    T.StructField("goal", T.DoubleType()),
    T.StructField("pledged", T.DoubleType()),
    T.StructField("backers", T.LongType()),
    T.StructField("state", T.StringType()),
])

# An export batch re-lists campaigns; each row carries its batch and observation time.
UPDATE_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType()), T.StructField("exported_at", T.TimestampNTZType())]
    + list(CAMPAIGN_SCHEMA.fields)
)

EXPORT_LINE_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

BATCH_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("exported_at", T.TimestampNTZType()),
    T.StructField("declared_rows", T.LongType()),
])

# Typed rows produced from raw CSV export lines.
INGESTED_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("exported_at", T.TimestampNTZType()),
    ]
    + list(CAMPAIGN_SCHEMA.fields)
)

# Every parsed export line: the typed row, why it was rejected (NULL when it was
# not) and whether it was accepted. Stored partitioned by ``ok``.
PARSED_LINE_SCHEMA = T.StructType(list(INGESTED_SCHEMA.fields) + [
    T.StructField("reason", T.StringType()), T.StructField("ok", T.BooleanType())])
