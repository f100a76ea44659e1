"""Typed messages from a feed of JSON texts, and the tags that trend in them.

A delete notice withdraws its message wherever either stands in the feed.  So the feed is reduced
to one record per id that holds the latest message and whether a notice names it.  Such records merge
in any order, which lets a stream reduce each micro-batch on its own.

Spark's JSON reader also takes texts that are no valid JSON, so Python's parser decides, batch
by batch, on the text column alone.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyfeed.session import written_once

_FIELDS = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("deleted", T.LongType()), T.StructField("created_ms", T.LongType()),
    T.StructField("lang", T.StringType()), T.StructField("handle", T.StringType()), T.StructField("followers", T.LongType()),
    T.StructField("text", T.StringType()), T.StructField("tags", T.ArrayType(T.StringType()))])
_ARROW = pa.struct([("id", pa.int64()), ("deleted", pa.int64()), ("created_ms", pa.int64()), ("lang", pa.string()),
                    ("handle", pa.string()), ("followers", pa.int64()), ("text", pa.string()), ("tags", pa.list_(pa.string()))])

# Columns of a typed message after its id.
MESSAGE = ["offset", "received_at", "created_ms", "lang", "handle", "followers", "text", "tags"]


def _integer(digits: str) -> int | None:
    """A bigint, or null for numbers beyond it, however long."""
    return int(digits) if len(digits) <= 20 and -2**63 <= int(digits) < 2**63 else None


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is no JSON")


_DECODER = json.JSONDecoder(parse_int=_integer, parse_constant=_refuse)


def _whole(value: object) -> int | None:
    return value if type(value) is int else None


def _text(value: object) -> str | None:
    # Half a surrogate pair is no character; it becomes the replacement character.
    return value.encode("utf-16", "surrogatepass").decode("utf-16", "replace") if isinstance(value, str) else None


def parse_message(value: str | None) -> dict | None:
    """The typed fields of a message, or ``deleted`` of a delete notice; None for anything else.

    A text nested too deeply for the parser counts as invalid.
    """
    try:
        body = _DECODER.decode(value) if value else None
    except (ValueError, RecursionError):
        return None
    if not isinstance(body, dict):
        return None
    if (number := _whole(body.get("id"))) is None:
        notice = body.get("delete")
        named = _whole(notice.get("id")) if isinstance(notice, dict) else None
        return None if named is None else {"deleted": named}
    user = body["user"] if isinstance(body.get("user"), dict) else {}
    tags = body.get("tags")
    if not isinstance(tags, list) or not all(isinstance(tag, str) for tag in tags):
        tags = None
    return {"id": number, "created_ms": _whole(body.get("created_ms")), "lang": _text(body.get("lang")),
            "handle": _text(user.get("handle")), "followers": _whole(user.get("followers")), "text": _text(body.get("text")),
            "tags": tags and [_text(tag) for tag in tags]}


@F.arrow_udf(_FIELDS)
def message_fields(values: pa.Array) -> pa.Array:
    """The parsed fields of a column of JSON texts; null where a text is neither message nor notice."""
    return pa.array((parse_message(value.as_py()) for value in values), _ARROW)


def message_rejects(feed: DataFrame) -> DataFrame:
    """Feed rows that hold neither a message nor a delete notice, unchanged, for quarantine."""
    return feed.select("offset", "value").filter(message_fields(F.col("value")).isNull())


def merge_messages(records: DataFrame) -> DataFrame:
    """One record per id: its latest ``message``, and whether a notice ``deleted`` it."""
    return records.groupBy("id").agg(F.max("message").alias("message"), F.max("deleted").alias("deleted"))


def message_records(feed: DataFrame) -> DataFrame:
    """The records of the messages and notices of a feed, merged by id."""
    parsed = feed.select("offset", "received_at", message_fields(F.col("value")).alias("_m")).filter("_m IS NOT NULL")
    body = F.struct("offset", "received_at", *[F.col(f"_m.{name}").alias(name) for name in MESSAGE[2:]])
    return merge_messages(parsed.select(
        F.coalesce("_m.id", "_m.deleted").alias("id"), F.when(F.col("_m.id").isNotNull(), body).alias("message"),
        F.col("_m.deleted").isNotNull().alias("deleted")))


def current_messages(records: DataFrame) -> DataFrame:
    """Messages that no delete notice names."""
    kept = records.filter(F.col("message").isNotNull() & ~F.col("deleted"))
    return kept.select("id", *[F.col(f"message.{name}").alias(name) for name in MESSAGE])


def typed_messages(feed: DataFrame) -> DataFrame:
    """The messages of a whole feed, one row for each id."""
    return current_messages(message_records(feed))


MS_PER_DAY = 86_400_000
# The first and last day that a date can name, counted from 1970-01-01.
FIRST_DAY, LAST_DAY = -719_162, 2_932_896


def _day(created_ms: Column) -> Column:
    """The UTC day of epoch milliseconds; null outside the years 1 to 9999."""
    number = (created_ms - F.pmod(created_ms, F.lit(MS_PER_DAY))) / MS_PER_DAY
    inside = created_ms.between(FIRST_DAY * MS_PER_DAY, (LAST_DAY + 1) * MS_PER_DAY - 1)
    return F.when(inside, F.date_from_unix_date(number.cast("int")))


def daily_tag_trends(messages: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` tags that most messages of each day carry, with their messages of the day before."""
    tags = messages.select(_day(F.col("created_ms")).alias("day"), F.explode(F.array_distinct("tags")).alias("tag"))
    counts = written_once(tags.filter(F.col("day").isNotNull()).groupBy("day", "tag")
                          .agg(F.count(F.lit(1)).alias("messages")), "day-tags")
    place = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("messages"), "tag")).cast("long")
    top = counts.withColumn("rank", place).filter(F.col("rank") <= k)
    before = counts.select(F.date_add("day", 1).alias("day"), "tag", F.col("messages").alias("_before"))
    return top.join(before, ["day", "tag"], "left").select(
        "day", "rank", "tag", "messages", F.coalesce("_before", F.lit(0)).alias("prev_messages"))


# Current messages of the feed.  DuckDB checks JSON strictly and keeps the first of repeated names.
TYPED_MESSAGES_SQL = """
WITH valid AS (
    SELECT "offset", received_at, CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS j FROM message_feed
),
parsed AS (
    SELECT "offset", received_at, j,
           CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'$.id' AS BIGINT) END AS id,
           CASE WHEN json_type(j, '$.delete.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'$.delete.id' AS BIGINT) END AS deleted
    FROM valid WHERE json_type(j) = 'OBJECT'
)
SELECT id, "offset", received_at,
       CASE WHEN json_type(j, '$.created_ms') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'$.created_ms' AS BIGINT) END AS created_ms,
       CASE WHEN json_type(j, '$.lang') = 'VARCHAR' THEN j->>'$.lang' END AS lang,
       CASE WHEN json_type(j, '$.user.handle') = 'VARCHAR' THEN j->>'$.user.handle' END AS handle,
       CASE WHEN json_type(j, '$.user.followers') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'$.user.followers' AS BIGINT) END AS followers,
       CASE WHEN json_type(j, '$.text') = 'VARCHAR' THEN j->>'$.text' END AS text,
       CASE WHEN json_type(j, '$.tags') = 'ARRAY' AND len(list_filter(json_extract(j, '$.tags[*]'), lambda x: json_type(x) <> 'VARCHAR')) = 0
            THEN list_transform(json_extract(j, '$.tags[*]'), lambda x: x->>'$') END AS tags
FROM parsed
WHERE id IS NOT NULL AND id NOT IN (SELECT deleted FROM parsed WHERE id IS NULL AND deleted IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY "offset" DESC) = 1
"""

# The ten tags most used on each day.
DAILY_TAG_TRENDS_SQL = f"""
WITH tagged AS (
    SELECT CAST(epoch_ms(created_ms) AS DATE) AS day, unnest(list_distinct(tags)) AS tag
    FROM ({TYPED_MESSAGES_SQL}) WHERE created_ms BETWEEN {FIRST_DAY * MS_PER_DAY} AND {(LAST_DAY + 1) * MS_PER_DAY - 1}
),
counts AS (SELECT day, tag, count(*) AS messages FROM tagged GROUP BY day, tag)
SELECT c.day, row_number() OVER (PARTITION BY c.day ORDER BY c.messages DESC, c.tag) AS rank, c.tag, c.messages,
       coalesce(p.messages, 0) AS prev_messages
FROM counts c LEFT JOIN counts p ON p.tag = c.tag AND p.day = c.day - 1
QUALIFY rank <= 10
"""
