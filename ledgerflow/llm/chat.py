"""Chat formatting with Spark expressions only.

A conversation becomes one string. Turns are sorted, adjacent turns of one role share a
header, and control strings inside texts are escaped so the string parses back exactly::

    ### user: first text<next>second text</turn>
    ### assistant: answer</turn>

Inside texts ``\\``, ``<`` and ``#`` are written ``\\s``, ``\\l`` and ``\\h`` (in roles also
``:`` as ``\\c``), so no text can hold a control string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ESCAPES = [("\\", "\\s"), ("<", "\\l"), ("#", "\\h"), (":", "\\c")]
BLOCK = 1024
HEAD, COLON, NEXT, END = "### ", ": ", "<next>", "</turn>\n"


def escape(text: Column, role: bool = False) -> Column:
    """``text`` with control characters escaped; roles escape the colon as well."""
    for plain, mark in ESCAPES if role else ESCAPES[:-1]:
        text = F.replace(text, F.lit(plain), F.lit(mark))
    return text


def unescape(text: Column) -> Column:
    """The inverse of ``escape``."""
    for plain, mark in reversed(ESCAPES):
        text = F.replace(text, F.lit(mark), F.lit(plain))
    return text


def format_chats(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id, formatted, loss_spans``.

    ``turns`` needs ``conv_id, turn, role, text``; other columns are ignored. Null texts
    and roles are empty strings. Turns with equal numbers are ordered by role and text;
    repeated rows stay repeated; a null ``conv_id`` is a conversation of its own.
    ``loss_spans`` holds the (start, end) code-point span of every ``loss_role`` text in
    ``formatted``. Offsets come from running sums, so the work is linear in the length.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = F.lag("role").over(order)
    header = F.concat(F.lit(HEAD), escape(F.col("role"), role=True), F.lit(COLON))
    lead = (F.when(before.isNull(), header)
            .when(before == F.col("role"), F.lit(NEXT))
            .otherwise(F.concat(F.lit(END), header)))
    body = escape(F.col("text"))
    pieces = (rows.withColumn("n", F.row_number().over(order))
              .withColumn("lead", lead).withColumn("body", body)
              .withColumn("end", F.sum(F.length("lead") + F.length("body")).over(
                  order.rowsBetween(Window.unboundedPreceding, 0))))
    span = F.when(F.col("role") == loss_role,
                  F.struct((F.col("end") - F.length("body")).alias("start"), F.col("end").alias("end")))
    return (pieces.groupBy("conv_id")
            .agg(F.sort_array(F.collect_list(F.struct(
                "n", F.concat("lead", "body").alias("piece"), span.alias("span")))).alias("p"))
            .select("conv_id",
                    F.concat(F.array_join(F.col("p.piece"), ""), F.lit(END)).alias("formatted"),
                    F.filter(F.col("p.span"), lambda s: s.isNotNull()).alias("loss_spans")))


def parse_chats(formatted: Column) -> Column:
    """The turns of a formatted conversation as ``array<struct<role, text>>``."""
    def turns(block: Column) -> Column:
        head = F.substring_index(block, COLON, 1)
        role = unescape(F.substr(head, F.lit(len(HEAD) + 1)))
        texts = F.split(F.substr(block, F.length(head) + len(COLON) + 1), NEXT)
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    blocks = F.filter(F.split(formatted, END), lambda b: b != "")
    return F.flatten(F.transform(blocks, turns))


def masked_texts(formatted: Column, spans: Column) -> Column:
    """The original texts under ``spans`` of a formatted conversation.

    The string is first cut into blocks, so a span far from the start costs no more than others.
    """
    def text(blocks: Column, span: Column) -> Column:
        first = F.floor(span["start"] / BLOCK).cast("int")
        count = F.floor(span["end"] / BLOCK).cast("int") - first + 1
        return unescape(F.substr(F.array_join(F.slice(blocks, first + 1, count), ""),
                                 (span["start"] - first * BLOCK + 1).cast("int"), (span["end"] - span["start"]).cast("int")))

    # The outer array holds one element: it keeps the blocks from being cut again for every span.
    blocks = F.array(F.regexp_extract_all(formatted, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0)))
    return F.flatten(F.transform(blocks, lambda b: F.transform(spans, lambda s: text(b, s))))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and summarise what reads back from the formatted text.

    Per conversation: turn count, digest of role and text of every turn, length and digest
    of the text a model is trained on (what stands under ``loss_spans``), and formatted length.
    """
    parsed = format_chats(turns).withColumn("turns", parse_chats(F.col("formatted")))
    learned = F.array_join(masked_texts(F.col("formatted"), F.col("loss_spans")), "")
    return (parsed.withColumn("loss", learned)
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(
                        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"),
                    F.sha2("loss", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars"),
                    "loss_spans"))
