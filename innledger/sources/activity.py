"""The activity feed: stored payloads that hold JSON text inside JSON.

Each payload looks like {"d": "<JSON text>"} where the inner text is
{"GetDataResult": [{"title", "msg", "entryby", "timeago"}, ...]}. Both levels are decoded with
from_json on the executors; each entry becomes one labelled row, in feed order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innledger.functions.expressions import label_map

# Feed types and their labels.
FEED_LABELS = {1: "Check-in / Check-out", 2: "Restaurant Bills", 3: "Purchases & Issues", 4: "SPA Bills"}

_OUTER = "struct<d:string>"
_INNER = "struct<GetDataResult:array<struct<title:string,msg:string,entryby:string,timeago:string>>>"


def activity_feed(payloads: DataFrame) -> DataFrame:
    """One row per feed entry: type, label, position, title, msg, entryby, timeago (missing as '').

    payloads has (feed_id, type, payload); rows order by type, then feed and position.
    """
    inner = F.from_json(F.from_json(F.col("payload"), _OUTER)["d"], _INNER)["GetDataResult"]
    entries = payloads.select("feed_id", "type", F.posexplode_outer(inner).alias("position", "e"))
    return entries.filter(F.col("e").isNotNull()).select(
        "feed_id",
        "type",
        label_map(F.col("type"), FEED_LABELS, "Other").alias("label"),
        F.col("position").cast("int").alias("position"),
        *[F.coalesce(F.col("e")[k], F.lit("")).alias(k) for k in ("title", "msg", "entryby", "timeago")],
    ).orderBy("type", "feed_id", "position")
