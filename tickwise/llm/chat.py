r"""Conversations as training text that parses back to the same turns.

A turn is rendered as ``<|im_start|>role``, a newline, the text,
``<|im_end|>`` and a newline. Texts that hold such control strings would break
the grammar; they are found by parsing each rendered turn again, and escaped by
a backslash after the ``<`` (one more than is there already), which the parser
takes away. Texts that parse back unchanged are left as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
CONTROL = r"<\|im_(?:start|end)\|>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*\|im_(?:start|end)\|>)", r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*\|im_(?:start|end)\|>)", r"<$1")


def render(role: Column, text: Column) -> Column:
    """One turn. Roles are percent-encoded, which leaves plain names as they are."""
    return F.concat(F.lit(START), F.url_encode(role), F.lit("\n"), text, F.lit(END + "\n"))


def parse(formatted: Column) -> Column:
    """Turns (role, text) of a formatted text, or null where it breaks the grammar.

    Control strings cut the text into an empty start and, for each turn, its
    role and text and then the newline that ends it.
    """
    parts = F.split(formatted, CONTROL, -1)
    turns = F.transform(
        F.filter(parts, lambda _, i: i % 2 == 1),
        lambda x: F.struct(
            F.url_decode(F.substring_index(x, "\n", 1)).alias("role"),
            unescape(F.substring(x, F.length(F.substring_index(x, "\n", 1)) + 2, F.length(x))).alias("text"),
        ),
    )
    between = F.forall(F.filter(parts, lambda _, i: (i % 2 == 0) & (i > 0)), lambda x: x == "\n")
    return F.when((F.size(parts) % 2 == 1) & between, turns)


def format_conversations(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """Format each conversation, its turns in order.

    ``turns`` has one row per turn. Returns one row per conversation: its id,
    ``formatted``, ``loss_spans`` (start and length, in UTF-8 bytes of
    ``formatted``, of each assistant text) and ``identical``: the formatted
    text was parsed again and gave the source turns.

    Null roles and texts are empty. Turns with equal numbers are ordered by
    role and text; repeated rows are turns of their own; a null turn number
    comes first; rows without an id form one conversation. A conversation is
    one training example and has to fit into one row.
    """
    source = turns.select(
        F.col(conv_col).alias("conv"),
        F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    plain = parse(render(F.col("role"), F.col("text")))
    unchanged = F.coalesce((F.size(plain) == 1) & (F.get(plain, F.lit(0))["text"] == F.col("text")), F.lit(False))
    body = source.withColumn("body", F.when(unchanged, F.col("text")).otherwise(escape(F.col("text"))))
    rendered = body.select(
        "conv",
        F.struct(
            "turn",
            "role",
            "text",
            render(F.col("role"), F.col("body")).alias("rendered"),
            F.octet_length(F.concat(F.lit(START), F.url_encode("role"), F.lit("\n"))).cast("long").alias("head"),
            F.octet_length("body").cast("long").alias("length"),
        ).alias("turn"),
    )
    grouped = rendered.groupBy("conv").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    tail = len(END) + 1
    # Each assistant text starts after all earlier turns and its own head.
    placed = F.aggregate(
        "turns",
        F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:bigint,length:bigint>>").alias("spans")),
        lambda acc, t: F.struct(
            (acc["at"] + t["head"] + t["length"] + tail).alias("at"),
            F.when(
                t["role"] == TRAINED_ROLE,
                F.array_append(acc["spans"], F.struct((acc["at"] + t["head"]).alias("start"), t["length"].alias("length"))),
            )
            .otherwise(acc["spans"])
            .alias("spans"),
        ),
    )
    formatted = grouped.select(
        "conv",
        "turns",
        F.array_join(F.transform("turns", lambda t: t["rendered"]), "").alias("formatted"),
        placed["spans"].alias("loss_spans"),
    )
    recovered = parse(F.col("formatted"))
    given = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return formatted.select(
        F.col("conv").alias(conv_col), "formatted", "loss_spans", F.coalesce(recovered == given, F.lit(False)).alias("identical")
    )


def conversation_digests(formatted: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """Digests of the turns and of the trained texts, read from formatted conversations alone.

    Returns the id, ``n_turns``, ``turns_sha256`` (role, newline, text,
    newline of each turn), ``loss_chars`` and ``loss_sha256`` (the texts under
    the loss spans, joined) and ``formatted_chars``.
    """
    spans = F.transform(
        "loss_spans",
        lambda s: unescape(F.decode(F.substring(F.encode("formatted", "UTF-8"), (s["start"] + 1).cast("int"), s["length"].cast("int")), "UTF-8")),
    )
    read = formatted.select(F.col(conv_col), "formatted", parse(F.col("formatted")).alias("turns"), F.array_join(spans, "").alias("loss"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        conv_col,
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
