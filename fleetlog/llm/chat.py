"""Formatting conversations whose turns hold text and attachments.

A turn's content is an ordered list of typed parts. Each kind of part has its own rule for the text
that stands for it, and the rules are applied in one pass over the list: neighbouring texts are joined
and then escaped, so that they can't form a control string together; an attachment becomes a placeholder
and is recorded with the number of tokens it expands to. The formatted conversation is a list of
segments; those under the loss mask are the assistant's words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE, BODY, END = "<|role|>", "<|body|>", "<|end|>"
#: Tokens that one attachment of each kind stands for in the model's input.
ATTACHMENT_TOKENS = {"image": 576, "audio": 750, "document": 1024}
PART = "struct<kind:string,text:string,ref:string>"
#: Opening and rest of control strings: this template's own and those of other common templates.
_CONTROL = r"(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """Put a tilde behind the first character of every control string, so that none stands in a text."""
    return F.regexp_replace(text, r"([<\[])(~*)" + _CONTROL, "$1~$2$3")


def unescape(text: Column) -> Column:
    """The exact inverse of ``escape``: take one tilde out of every escaped control string."""
    return F.regexp_replace(text, r"([<\[])~(~*)" + _CONTROL, "$1$2$3")


def text_part(text: Column) -> Column:
    """Content that is one text part."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("ref")))


_PIECES = "array<struct<text:string,said:boolean>>"


def _visit(pieces: Column, part: Column) -> Column:
    """Add a part to the pieces so far: text goes on with a text before it, an attachment is a placeholder.

    Only known kinds of attachment name themselves; any other one is ``unknown``.
    """
    last, text = F.try_element_at(pieces, F.lit(-1)), F.coalesce(part["text"], F.lit(""))
    kind = F.when(part["kind"].isin(*ATTACHMENT_TOKENS), part["kind"]).otherwise("unknown")

    def piece(text: Column, said: bool) -> Column:
        return F.array(F.struct(text.alias("text"), F.lit(said).alias("said"))).cast(_PIECES)

    is_text = F.coalesce(part["kind"] == "text", F.lit(False))
    return (F.when(~is_text, F.concat(pieces, piece(F.concat(F.lit("<|"), kind, F.lit("|>")), False)))
            .when(F.coalesce(last["said"], F.lit(False)),
                  F.concat(F.slice(pieces, F.lit(1), F.size(pieces) - 1), piece(F.concat(last["text"], text), True)))
            .otherwise(F.concat(pieces, piece(text, True))))


def _tokens(part: Column) -> Column:
    counts = F.create_map(*(F.lit(x) for item in ATTACHMENT_TOKENS.items() for x in item))
    return F.coalesce(counts[part["kind"]], F.lit(0))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, parts: array of kind, text, ref).

    Turns are ordered by turn, null last, then by role and content; repeated rows are repeated turns. A
    null role or text is empty. A conversation is one training example and so one output row; all work
    on its texts is done before its turns meet. Returns conv_id, formatted, segments (text, in_loss)
    that make up ``formatted``, and attachments (kind, ref, tokens) in the order of their placeholders.
    """
    none = F.array().cast(_PIECES)
    body = F.transform(F.aggregate("parts", none, _visit), lambda p: F.struct(
        F.when(p["said"], escape(p["text"])).otherwise(p["text"]).alias("text"), p["said"].alias("said")))
    attachments = F.transform(F.filter("parts", lambda p: F.coalesce(p["kind"] != "text", F.lit(True))),
                              lambda p: F.struct(p["kind"].alias("kind"), p["ref"].alias("ref"), _tokens(p).alias("tokens")))
    role = F.coalesce("role", F.lit(""))
    rendered = turns.select("conv_id", F.struct(
        F.col("turn").isNull().alias("unplaced"), "turn", role.alias("role"), F.coalesce(body, none).alias("body"),
        F.coalesce(attachments, F.array().cast("array<struct<kind:string,ref:string,tokens:int>>")).alias("attachments"),
    ).alias("t"))
    whole = rendered.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))

    def segment(text: Column, in_loss: Column) -> Column:
        return F.struct(text.alias("text"), in_loss.alias("in_loss"))

    segments = F.flatten(F.transform("turns", lambda t: F.concat(
        F.array(segment(F.concat(F.lit(ROLE), escape(t["role"]), F.lit(BODY)), F.lit(False))),
        F.transform(t["body"], lambda b: segment(b["text"], b["said"] & (t["role"] == "assistant"))),
        F.array(segment(F.lit(END), F.lit(False))))))
    return (whole.select("conv_id", segments.alias("segments"), F.flatten("turns.attachments").alias("attachments"))
            .select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments", "attachments"))


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of what formatted conversations say, taken from the formatted text and its loss mask.

    Returns conv_id, n_turns, turns_sha256 (role, newline, text, newline of each turn), loss_chars,
    loss_sha256 (all text under the loss mask) and formatted_chars.
    """
    pieces = F.split("formatted", r"<\|end\|>")
    turns = F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), lambda t: F.split(t, r"<\|(?:role|body)\|>"))
    said = F.array_join(F.transform(turns, lambda t: F.concat(unescape(t[1]), F.lit("\n"), unescape(t[2]), F.lit("\n"))), "")
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["in_loss"]), lambda s: unescape(s["text"])), "")
    return (formatted.select("conv_id", F.size(turns).cast("long").alias("n_turns"), said.alias("said"),
                             learned.alias("learned"), F.length("formatted").cast("long").alias("formatted_chars"))
            .select("conv_id", "n_turns", F.sha2(F.col("said").cast("binary"), 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"),
                    F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"), "formatted_chars"))
