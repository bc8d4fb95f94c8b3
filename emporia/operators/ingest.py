"""Ingesting raw messages: cart and review JSON, and access-log lines.

Each ingest returns one DataFrame with the typed fields, the message's
``topic_offset`` and ``reason`` (null when the message was accepted).
:func:`accepted` and :func:`rejected` split it.  JSON is read with a declared
all-text schema and numbers are then read strictly, because the JSON reader
would silently turn a quoted number into null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.functions.numbers import INTEGER_TEXT, unreadable_names
from emporia.schemas import CLICK_FIELDS

CART_TEXT = "goodsId STRING, userId STRING, count STRING, guid STRING, addTime STRING, ip STRING"
CART_COLUMNS = ["topic_offset", "goodsId", "userId", "count", "guid", "addTime", "ip"]

REVIEW_TEXT = (
    "userId STRING, userName STRING, orderGoodsId STRING, starScore STRING, comments STRING, "
    "assetsViedoJSON STRING, goodsId STRING, timestamp STRING"
)
REVIEW_COLUMNS = [
    "topic_offset", "userId", "userName", "orderGoodsId", "starScore", "comments",
    "assetsViedoJSON", "goodsId", "timestamp",
]


def json_integer(text: Column, dtype: str) -> Column:
    """A JSON integer, or a JSON string of an optional sign and ASCII digits, as ``dtype``."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(dtype))


# A bare JSON number, behind the strings and signs that precede it.  Each match
# goes on where the last one ended, so digits inside strings are never reached.
_BARE_NUMBER = r'\G((?:[^"0-9-]|"(?:[^"\\]|\\.)*+")*+)(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)'


def quote_numbers(value: Column) -> Column:
    """The message with its numbers as strings, so that they keep their literal text."""
    return F.regexp_replace(value, _BARE_NUMBER, '$1"$2"')


def single_object(value: Column, schema: str) -> Column:
    """The message's fields if it is one JSON object (white space around it allowed), else null.

    The JSON reader ignores what follows a complete value.  As the only element
    of an array and as the only member of an object, a message with anything
    behind its object breaks at least one of the two.
    """
    rows = F.from_json(F.concat(F.lit("["), value, F.lit("]")), f"array<struct<{schema}>>", {"allowSingleQuotes": "false"})
    alone = F.json_object_keys(F.concat(F.lit('{"m":'), value, F.lit("}"))) == F.array(F.lit("m"))
    return F.when(alone & (F.size(rows) == 1), F.get(rows, 0))


def _ingest_json(messages: DataFrame, text_schema: str, numbers: dict[str, tuple[str, bool]]) -> DataFrame:
    """Parse JSON messages; ``numbers`` maps a field to (type, required)."""
    parsed = messages.withColumn("_quoted", quote_numbers(F.col("value"))).select(
        "topic_offset", "value", single_object(F.col("_quoted"), text_schema.replace(" STRING", ": STRING")).alias("_m"))
    fields = [f.split(" ")[0] for f in text_schema.split(", ")]
    typed = {
        f: json_integer(F.col(f"_m.{f}"), numbers[f][0]) if f in numbers else F.col(f"_m.{f}")
        for f in fields
    }
    # A required number must read; an optional one may be absent but must read if present.
    problems = [
        (f, typed[f] if required else F.when(F.col(f"_m.{f}").isNull(), F.lit(0)).otherwise(typed[f]))
        for f, (_, required) in numbers.items()
    ]
    bad_numbers = unreadable_names(problems)
    reason = (
        F.when(F.col("_m").isNull(), F.lit("not one JSON object"))
        .when(bad_numbers.isNotNull(), F.concat(F.lit("missing or unreadable number: "), bad_numbers))
    )
    return parsed.select(
        "topic_offset", "value", *[typed[f].alias(f) for f in fields], reason.alias("reason")
    )


def ingest_cart_events(messages: DataFrame) -> DataFrame:
    """Cart JSON to goodsId, userId, count, guid, addTime, ip (ids stay text)."""
    return _ingest_json(messages, CART_TEXT, {"count": ("int", False), "addTime": ("bigint", True)})


def ingest_comment_events(messages: DataFrame) -> DataFrame:
    """Review JSON to eight typed fields; starScore and timestamp must read."""
    return _ingest_json(
        messages, REVIEW_TEXT, {"starScore": ("int", True), "timestamp": ("bigint", True)}
    )


def accepted(ingested: DataFrame, columns: list[str]) -> DataFrame:
    return ingested.filter(F.col("reason").isNull()).select(*columns)


def rejected(ingested: DataFrame) -> DataFrame:
    return ingested.filter(F.col("reason").isNotNull()).select("topic_offset", "value", "reason")


# ------------------------------------------------------------------ access log

_TOKEN = r"([^ ]++)"
# Possessive quantifiers: a quoted field never backtracks into itself.
_QUOTED = r'"((?:[^"\\]++|\\.)*+)"'
# '%u %h %l %t "%r" %>s %b "%{Referer}i" "%{User-Agent}i"': user first, then client address.
ACCESS_LOG_LINE = (
    r"(?s)^" + " ".join([_TOKEN, _TOKEN, _TOKEN, r"\[([^\]]*+)\]", _QUOTED, _TOKEN, _TOKEN, _QUOTED, _QUOTED])
)
_TRAILING = r'((?: "(?:[^"\\]++|\\.)*+")*+)'


# Host of an absolute URL as written, without user, port and path; other characters may stand unescaped.
ABSOLUTE_URL_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]/?#]*\]|[^/?#:@\[\]]+)(?::[0-9]*)?(?=[/?#]|\z)"

_SEPARATOR = "\u0001"


def _dash_null(value: Column) -> Column:
    return F.when(value != "-", value)


def _structure(lines: DataFrame, with_headers: bool) -> DataFrame:
    pattern = ACCESS_LOG_LINE + (_TRAILING if with_headers else "") + r"\z"
    value = F.col("value")
    count = 10 if with_headers else 9
    # One regex pass rewrites a matching line to its groups joined by a control
    # character; a line that already holds that character is read with one
    # pass per group instead.  The rewritten line, the groups and the host are
    # computed once, each in a projection before those that read it more often.
    lines = lines.select("topic_offset", "value", F.regexp_replace(
        value, pattern, _SEPARATOR.join(f"${i}" for i in range(1, count + 1))).alias("_rewritten"))
    rewritten = F.col("_rewritten")
    one_pass = ~value.contains(_SEPARATOR)
    matched = F.when(one_pass, rewritten != value).otherwise(value.rlike(pattern))
    groups = F.when(one_pass, F.split(rewritten, _SEPARATOR)).otherwise(
        F.array(*[F.regexp_extract(value, pattern, i) for i in range(1, count + 1)]))
    parsed = lines.select("topic_offset", "value", F.coalesce(matched, F.lit(False)).alias("_matched"),
                          F.when(matched, groups).alias("_groups"))  # null for other lines, and so are all fields
    group = {i: F.get(F.col("_groups"), i - 1) for i in range(1, count + 1)}
    request = _dash_null(group[5])
    referer = _dash_null(group[8])
    staged = parsed.withColumns({"_request": F.split(request, " "), "_host": F.regexp_extract(referer, ABSOLUTE_URL_HOST, 1)})
    parts = F.col("_request")
    three = F.size(parts) == 3
    fields = {
        "connectionClientUser": _dash_null(group[1]),
        "connectionClientHost": _dash_null(group[2]),
        "requestTime": group[4],
        "method": F.when(three, F.get(parts, 0)),
        "resolution": F.when(three, F.get(parts, 1)),
        "requestProtocol": F.when(three, F.get(parts, 2)),
        "requestStatus": _dash_null(group[6]),
        "responseBodyBytes": _dash_null(group[7]),
        "referer": referer,
        "userAgent": _dash_null(group[9]),
        "refererDomain": F.nullif(F.col("_host"), F.lit("")),
    }
    extra = []
    if with_headers:
        extra = [F.regexp_extract_all(group[10], F.lit(_QUOTED), 1)]
    return staged.select(
        "topic_offset", "value",
        *[c.alias(n) for n, c in fields.items()],
        *[e.alias("extra_headers") for e in extra],
        F.when(~F.col("_matched"), F.lit("line does not match the access-log format")).alias("reason"),
    )


def ingest_access_log(lines: DataFrame) -> DataFrame:
    """Access-log lines to the eleven click fields; other lines get a reason."""
    return _structure(lines, with_headers=False)


def ingest_access_log_headers(lines: DataFrame) -> DataFrame:
    """As :func:`ingest_access_log`, also accepting trailing quoted header fields."""
    return _structure(lines, with_headers=True)


CLICK_COLUMNS = ["topic_offset"] + CLICK_FIELDS
