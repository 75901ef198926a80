"""Chat examples: one per assistant turn, with all turns before it as context and only that reply trained."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
#: Control strings of common templates, without their first character.
CONTROL = r"(/?s>|/?INST\]|\|im_start\|>|\|im_end\|>)"


def escape(text: Column) -> Column:
    """Puts one more backslash into every control string; `unescape` takes it out."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2$3")


def examples(conversations: DataFrame) -> DataFrame:
    """conv_id, turn_no, prompt, reply (the trained part, escaped) and end; the three make up the text.

    Null roles and texts count as empty, and null turns come first.  A conversation that doesn't end with
    an assistant turn gets one more row with all its turns and a null reply.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    head = lambda t: F.concat(F.lit(OPEN), escape(t["role"]), F.lit("\n"))
    parts = turns.withColumn("parts", F.transform("turns", lambda t: F.concat(head(t), escape(t["text"]), F.lit(CLOSE))))
    rows = parts.select("conv_id", "parts", F.size("turns").alias("n"), F.posexplode("turns").alias("i", "t"))
    trained = F.col("t.role") == "assistant"
    before = F.array_join(F.slice("parts", F.lit(1), F.col("i")), "")
    return rows.where(trained | (F.col("i") == F.col("n") - 1)).select(
        "conv_id",
        F.col("i").alias("turn_no"),
        F.when(trained, F.concat(before, head(F.col("t")))).otherwise(F.array_join("parts", "")).alias("prompt"),
        F.when(trained, escape(F.col("t.text"))).alias("reply"),
        F.when(trained, F.lit(CLOSE)).otherwise("").alias("end"),
    )


def read_back(rows: DataFrame) -> DataFrame:
    """Per conversation, digests of its turns and of its trained text, read from its examples."""
    text = F.concat("prompt", F.coalesce("reply", F.lit("")), "end")
    reply = F.struct("turn_no", unescape(F.coalesce("reply", F.lit(""))).alias("text"))
    whole = rows.groupBy("conv_id").agg(
        F.max(F.struct("turn_no", text.alias("text")))["text"].alias("text"),
        F.array_join(F.sort_array(F.collect_list(reply))["text"], "").alias("loss"),
        F.sum(F.length(text)).alias("formatted_chars"),
    )
    turns = F.filter(F.split("text", r"<\|im_end\|>\n"), lambda part: part != "")
    plain = F.transform(turns, lambda p: F.concat(unescape(F.substr(p, F.lit(len(OPEN) + 1))), F.lit("\n")))
    return whole.select(
        "conv_id", F.size(turns).cast("bigint").alias("n_turns"), F.sha2(F.array_join(plain, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars",
    )
