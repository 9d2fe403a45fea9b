"""Chat logs to training texts, one per conversation that was logged to its end.

Services often log a conversation again after every turn, so most logged
conversations are beginnings of longer ones. A rolling hash over its turns names
every beginning of every conversation. A conversation whose own hash is a
beginning of a longer one is left out by an anti-join; equal ones collapse into
the one with the smallest id. The rest are rendered.

Places and rolling hashes come from ranked scans over hashes of the turns, so a
conversation of any length spreads over many tasks. Its turns meet only in the
finished text, which is cut between turns where it grows past ``PART_BYTES``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.ranking import ranked_scan

START, END = "<|im_start|>", "<|im_end|>"
# Far below the 2 GB that a row can hold, as a task holds several copies of a text.
PART_BYTES = 64 << 20
# Range bounds go through the driver, so they hold the first letters and hashes of a turn, not all of it.
_FRONT_LETTERS = 64


def _rendered(role: Column, text: Column) -> Column:
    """A turn between its markers; neither its role nor its text can pass for a marker, nor the role for text."""
    speaker, plain = (F.regexp_replace(F.coalesce(c, F.lit(none)), r"<\|(im_start|im_end)\|>", "<$1>") for c, none in ((role, "unknown"), (text, "")))
    return F.concat(F.lit(START), F.translate(speaker, "\r\n", "  "), F.lit("\n"), plain, F.lit(END))


def _rolling_hashes(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Each turn, without its text, with its place, the conversation's length, its part and a hash of all turns so far."""
    brief = turns.select("chat", "conv", "times", "turn", "t1", "t2", F.substring("said", 1, _FRONT_LETTERS).alias("front"), F.octet_length("said").alias("bytes"))
    placed = ranked_scan(brief, [F.col(c) for c in ("turn", "front", "t1", "t2")], ["chat"], {"upto": F.col("bytes")}, "place", "length")
    placed = placed.withColumn("part", F.floor((F.col("upto") - F.col("bytes")) / part_bytes) + 1).drop("front", "bytes", "upto")
    # Decimals, as sums of 64-bit hashes pass the range of a long.
    so_far = {f"h{i}": F.xxhash64(F.lit(i), "place", "t1", "t2").cast("decimal(20,0)") for i in (1, 2)}
    return ranked_scan(placed, [F.col("place")], ["chat"], so_far, "again", None).drop("again")


def render_conversations(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """One row per conversation that no longer one begins with: (id, turns, logged, text, part).

    ``logged`` counts the equal conversations that the row stands for. Turns are
    in order of their number; equal rows of one turn count once, different ones
    follow each other. Null text is empty, a null role is "unknown", markers
    inside a text lose their bars. Every row without an id is a conversation of
    one turn. A text longer than ``part_bytes`` goes on in further rows with the
    next ``part``; the first is 1. An empty table gives an empty result.
    """
    said = turns.select(turns[id_col].alias("conv"), turns[turn_col].alias("turn"), _rendered(turns[role_col], turns[text_col]).alias("said"))
    rows = said.groupBy("conv", "turn", "said").agg(F.count(F.lit(1)).alias("times")).select(
        "*", F.xxhash64(F.lit(1), "said").alias("t1"), F.xxhash64(F.lit(2), "said").alias("t2"),
        F.coalesce(F.concat(F.lit("id "), F.col("conv").cast("string")), F.sha2(F.concat_ws(" ", "turn", "said"), 256)).alias("chat"))
    hashes = _rolling_hashes(rows, part_bytes)
    whole = hashes.where("place = length").groupBy("length", "h1", "h2").agg(
        F.min(F.struct(F.col("conv").isNull(), "conv", "chat")).alias("kept"), F.sum(F.when(F.col("conv").isNull(), F.col("times")).otherwise(1)).alias("logged"))
    begun = hashes.where("place < length").select(F.col("place").alias("length"), "h1", "h2").distinct()
    kept = whole.join(begun, ["length", "h1", "h2"], "left_anti").select(F.col("kept.chat").alias("chat"), "logged")
    told = hashes.join(kept, "chat").select("chat", "turn", "t1", "t2", "place", "part", "length", "logged").alias("told")
    same = [F.col(f"rows.{c}") == F.col(f"told.{c}") for c in ("chat", "t1", "t2")]
    texts = rows.alias("rows").join(told, [*same, F.col("rows.turn").eqNullSafe(F.col("told.turn"))]).select("told.*", "conv", "said")
    return texts.groupBy("chat", "part").agg(
        F.first("conv").alias(id_col), F.first("length").alias("turns"), F.first("logged").alias("logged"),
        F.expr(r"listagg(said, '\n') within group (order by place)").alias("text"),
    ).select(id_col, F.col("turns").cast("int").alias("turns"), "logged", "text", F.col("part").cast("int").alias("part"))
