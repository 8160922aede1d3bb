"""Forum exports: 22 fields per post, type 1 a question and 2 an answer.

A missing value is written as ``0`` in every field, text and dates included,
so text and date fields are read as strings and normalised afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("post_type_id", T.IntegerType()),
        T.StructField("accepted_answer_id", T.LongType()),
        T.StructField("parent_id", T.LongType()),
        T.StructField("creation_date", T.StringType()),
        T.StructField("deletion_date", T.StringType()),
        T.StructField("score", T.LongType()),
        T.StructField("view_count", T.LongType()),
        T.StructField("body", T.StringType()),
        T.StructField("owner_user_id", T.LongType()),
        T.StructField("owner_display_name", T.StringType()),
        T.StructField("last_editor_user_id", T.LongType()),
        T.StructField("last_editor_display_name", T.StringType()),
        T.StructField("last_edit_date", T.StringType()),
        T.StructField("last_activity_date", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("tags", T.StringType()),
        T.StructField("answer_count", T.LongType()),
        T.StructField("comment_count", T.LongType()),
        T.StructField("favorite_count", T.LongType()),
        T.StructField("closed_date", T.StringType()),
        T.StructField("community_owned_date", T.StringType()),
    ]
)

EXPORT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Export field names as they appear in a header or JSON object, in schema order.
EXPORT_SOURCE_NAMES = [
    "Id", "PostTypeId", "AcceptedAnswerId", "ParentId", "CreationDate", "DeletionDate", "Score",
    "ViewCount", "Body", "OwnerUserId", "OwnerDisplayName", "LastEditorUserId",
    "LastEditorDisplayName", "LastEditDate", "LastActivityDate", "Title", "Tags", "AnswerCount",
    "CommentCount", "FavoriteCount", "ClosedDate", "CommunityOwnedDate",
]


def _typed(rows: DataFrame) -> DataFrame:
    """Pick the export's fields by name, in either spelling and any order; a missing field is NULL."""
    present = {name.lower(): name for name in rows.columns}

    def field(source: str, target: T.StructField) -> Column:
        name = present.get(source.lower()) or present.get(target.name)
        value = F.col(f"`{name}`").try_cast(target.dataType) if name else F.lit(None).cast(target.dataType)
        return value.alias(target.name)

    return rows.select(*[field(source, target) for source, target in zip(EXPORT_SOURCE_NAMES, EXPORT_SCHEMA.fields)])


def read_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV export by its header; quoted bodies may hold line breaks and doubled quotes."""
    return _typed(spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path))


def read_export_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON export: one array of objects per file."""
    return _typed(spark.read.option("multiLine", True).option("primitivesAsString", True).json(path))


def normalize_export(export: DataFrame) -> DataFrame:
    """Export rows to typed posts: ``post_id, post_type, parent_id, created_at, tags, user_id``.

    Only types 1 and 2 are kept (as 0 and 1); repeated records count once.
    Tags ``<a><b>`` become ``[a, b]`` for questions; ``0`` means missing everywhere.
    """
    is_q = F.col("post_type_id") == 1
    raw_tags = F.col("tags")
    tags = F.when(
        is_q & raw_tags.isNotNull() & ~raw_tags.isin("0", ""),
        F.regexp_extract_all(raw_tags, F.lit("<(?=([^>]*)>)"), 1),
    )
    created = F.when(F.col("creation_date") != "0", F.try_to_timestamp("creation_date", F.lit(EXPORT_TIME_FORMAT)))
    return (
        export.where(F.col("post_type_id").isin(1, 2))
        .dropDuplicates(["id"])
        .select(
            F.col("id").alias("post_id"),
            F.when(is_q, 0).otherwise(1).cast("int").alias("post_type"),
            F.when(~is_q, F.nullif(F.col("parent_id"), F.lit(0))).cast("bigint").alias("parent_id"),
            created.alias("created_at"),
            tags.alias("tags"),
            F.nullif(F.col("owner_user_id"), F.lit(0)).cast("bigint").alias("user_id"),
        )
    )
