"""Chats as training text: typed content parts flattened into one string per conversation.

Each message is a list of parts (text, image, audio, document). Text stands in
the output as it is; every other part becomes a numbered placeholder such as
``<|image_2|>``, and an attachment record keeps what it refers to and how many
tokens it will take once a model's encoder has expanded it. Spans of the output
mark the text to learn from. Control strings inside texts and roles are escaped, so
:func:`read_chats` gets back exactly what went in. Everything is built-in
expressions; a conversation must fit in one row, as its text does in a model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTS = "array<struct<type:string,text:string,reference:string,width:int,height:int,seconds:double,pages:int>>"
START, END = "<|im_start|>", "<|im_end|>\n"
PATCH_PIXELS, TOKENS_PER_SECOND, TOKENS_PER_PAGE = 28, 25, 1_000


def text_parts(text: str | Column) -> Column:
    """A message's content of one text part; a null text is an empty one."""
    text = F.col(text) if isinstance(text, str) else text
    return F.array(F.struct(F.lit("text").alias("type"), text.cast("string").alias("text"), *(
        F.lit(None).cast(kind).alias(name) for name, kind in (
            ("reference", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int")))))


def escape(text: Column) -> Column:
    """Put one more backslash into each ``<|``, ``<\\|``, ... so that no text contains a control string."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def format_chats(messages: DataFrame, learn_from: tuple[str, ...] = ("assistant",), patch_pixels: int = PATCH_PIXELS,
                 tokens_per_second: float = TOKENS_PER_SECOND, tokens_per_page: int = TOKENS_PER_PAGE) -> DataFrame:
    """One row per conversation of ``messages`` (``conv_id``, ``turn``, ``role``, ``content`` of type ``PARTS``).

    Returns ``conv_id``, ``formatted``, ``loss`` (start and length, in code points,
    of each text part whose role is in ``learn_from``), ``attachments`` (number,
    type, reference, start, tokens) and ``attachment_tokens``. Messages with equal
    turns are ordered by role, then content; null turns come first; repeated rows are
    repeated messages. A null role or text is an empty one, null or empty content
    a message without text. Parts of a message stand on lines of their own. A
    type other than text, image, audio and document counts as ``file`` of unknown
    size, and attachments of unknown size have null tokens. Other columns are
    ignored; an empty table gives no rows.
    """
    conversation = Window.partitionBy("conv_id")
    parts = (messages.select("conv_id", "role", "content",
                             F.row_number().over(conversation.orderBy("turn", "role", "content")).alias("message"))
             .select("conv_id", "role", "message", F.greatest(F.size("content"), F.lit(1)).alias("n_parts"),
                     F.posexplode_outer("content").alias("at", "part"))
             .withColumn("at", F.coalesce("at", F.lit(0))))
    kind = F.coalesce("part.type", F.lit("text"))
    known = F.when(kind.isin("text", "image", "audio", "document"), kind).otherwise("file")
    so_far = conversation.orderBy("message", "at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = parts.withColumn("kind", known).withColumn("number", F.count_if(F.col("kind") != "text").over(so_far))
    role = F.coalesce("role", F.lit(""))
    pieces = parts.select(
        "conv_id", "message", "at", "kind", "number", "part.reference",
        F.when(F.col("at") == 0, F.concat(F.lit(START), F.url_encode(role), F.lit("\n"))).otherwise("\n").alias("before"),
        F.when(F.col("kind") == "text", escape(F.coalesce("part.text", F.lit(""))))
        .otherwise(F.concat(F.lit("<|"), "kind", F.lit("_"), "number", F.lit("|>"))).alias("body"),
        F.when(F.col("at") == F.col("n_parts") - 1, F.lit(END)).otherwise("").alias("after"),
        ((F.col("kind") == "text") & role.isin(*learn_from)).alias("learnt"),
        F.when(F.col("kind") == "image", F.ceil(F.col("part.width") / patch_pixels) * F.ceil(F.col("part.height") / patch_pixels))
        .when(F.col("kind") == "audio", F.ceil(F.col("part.seconds") * tokens_per_second))
        .when(F.col("kind") == "document", F.col("part.pages") * F.lit(tokens_per_page).cast("long")).alias("tokens"))
    length = F.length("before") + F.length("body") + F.length("after")
    start = F.sum(length).over(so_far) - F.length("body") - F.length("after")
    rows = pieces.select("conv_id", F.struct(
        "message", "at", start.alias("start"), F.length("body").cast("long").alias("length"), "learnt", "kind", "number",
        "reference", "tokens", F.concat("before", "body", "after").alias("text")).alias("piece"))
    gathered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("piece")).alias("pieces"))
    return gathered.select(
        "conv_id", F.array_join("pieces.text", "").alias("formatted"),
        F.transform(F.filter("pieces", lambda p: p["learnt"]), lambda p: F.struct(p["start"].alias("start"), p["length"].alias("length")))
        .alias("loss"),
        F.transform(F.filter("pieces", lambda p: p["kind"] != "text"), lambda p: F.struct(
            p["number"].alias("number"), p["kind"].alias("type"), p["reference"].alias("reference"), p["start"].alias("start"),
            p["tokens"].alias("tokens"))).alias("attachments"),
        F.aggregate("pieces", F.lit(0).cast("long"), lambda total, p: total + F.coalesce(p["tokens"], F.lit(0))).alias("attachment_tokens"))


def read_chats(formatted: str | Column) -> Column:
    """The messages of a formatted conversation: an array of ``role`` and ``text``, placeholders included."""
    turns = F.split(F.col(formatted) if isinstance(formatted, str) else formatted, r"<\|im_start\|>")

    def read(turn: Column) -> Column:
        break_at = F.locate("\n", turn)
        return F.struct(F.url_decode(F.left(turn, break_at - 1)).alias("role"),
                        unescape(F.substr(turn, break_at + 1, F.length(turn) - break_at - len(END))).alias("text"))
    return F.transform(F.slice(turns, F.lit(2), F.size(turns)), read)


def learnt_text(formatted: str, loss: str) -> Column:
    """The text under the loss spans, unescaped, as an array with one item per span."""
    # Four bytes a character: each span is cut out directly instead of counting characters from the beginning.
    # The mark in front keeps the decoder from taking a text's own first character for one.
    mark = F.unhex(F.lit("0000FEFF"))
    return F.flatten(F.transform(F.array(F.encode(formatted, "UTF-32")), lambda codes: F.transform(
        loss, lambda span: unescape(F.decode(F.concat(mark, F.substr(
            codes, (4 * span["start"] + 1).cast("int"), (4 * span["length"]).cast("int"))), "UTF-32")))))


def conversation_digests(messages: DataFrame) -> DataFrame:
    """Counts and digests of every conversation (``conv_id``, ``turn``, ``role``, ``text``), all read back from its formatted text."""
    chats = format_chats(messages.select("conv_id", "turn", F.col("role").cast("string").alias("role"), text_parts("text").alias("content")))
    read = chats.select("conv_id", F.length("formatted").cast("long").alias("formatted_chars"), read_chats("formatted").alias("turns"),
                        F.array_join(learnt_text("formatted", "loss"), "").alias("learnt"))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
                       F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"), "formatted_chars")
