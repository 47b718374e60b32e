"""Chat training examples by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it are
the context, and only its text is trainable.  A turn is written as

    <|start|>role<|message|>text<|end|>

Inside roles and texts a backslash is doubled and ``<|`` becomes ``<\\|``, so
no text can imitate a marker and the original comes back exactly.  Everything
is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per training example of the rows ``conv_id, turn, role, text``.

    ``target_turn`` is the number of the trainable turn within the conversation
    (from 0), ``loss_start`` and ``loss_chars`` give its text's place in
    ``example`` in code points.  A conversation that does not end in an
    assistant turn also gets an example with nothing trainable
    (``loss_chars`` 0), so that none of its turns is lost.

    Rows are ordered by ``turn`` (null first), then role and text; repeated
    rows stay as turns of their own.  Null roles and texts are empty; rows with
    a null ``conv_id`` form one conversation.  A conversation is gathered into
    one row, and its examples repeat the context, so the output grows with the
    square of a conversation's length.
    """
    part = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    gathered = turns.select("conv_id", part.alias("part")).groupBy("conv_id").agg(
        F.sort_array(F.collect_list("part")).alias("parts"))
    head = lambda t: F.concat(F.lit(START), escape(t["role"]), F.lit(MESSAGE))
    written = gathered.select("conv_id", "parts", F.transform(
        "parts", lambda t: F.concat(head(t), escape(t["text"]), F.lit(END))).alias("written"))
    targets = written.select("conv_id", "parts", "written", F.posexplode("parts").alias("target_turn", "target"))
    is_reply = F.col("target.role") == "assistant"
    is_last = F.col("target_turn") == F.size("parts") - 1
    context = F.array_join(F.slice("written", F.lit(1), F.col("target_turn")), "")
    return (targets.where(is_reply | is_last)
            .select("conv_id", "target_turn", context.alias("context"), head(F.col("target")).alias("head"),
                    escape(F.col("target.text")).alias("reply"), is_reply.alias("trainable"))
            .select("conv_id", "target_turn", F.concat("context", "head", "reply", F.lit(END)).alias("example"),
                    (F.length("context") + F.length("head")).alias("loss_start"),
                    F.when(F.col("trainable"), F.length("reply")).otherwise(0).alias("loss_chars")))


def read_back(examples: DataFrame) -> DataFrame:
    """Digests per conversation, taken only from the formatted examples.

    ``turns_sha256`` covers role, newline, text, newline of every turn of the
    longest example; ``loss_chars`` and ``loss_sha256`` the unescaped text under
    the loss masks in turn order; ``formatted_chars`` the length of all examples.
    """
    masked = unescape(F.expr("substring(example, loss_start + 1, loss_chars)"))
    per = examples.groupBy("conv_id").agg(
        F.max(F.struct("target_turn", "example"))["example"].alias("whole"),
        F.sort_array(F.collect_list(F.struct("target_turn", masked.alias("text")))).alias("masked"),
        F.sum(F.length("example")).alias("formatted_chars"))
    pieces = F.slice(F.split("whole", r"<\|end\|>", -1), 1, F.size(F.split("whole", r"<\|end\|>", -1)) - 1)
    turn = lambda p: F.concat(
        unescape(F.substr(F.substring_index(p, MESSAGE, 1), F.lit(len(START) + 1))), F.lit("\n"),
        unescape(F.substring_index(p, MESSAGE, -1)), F.lit("\n"))
    loss = F.array_join(F.col("masked.text"), "")
    return per.select(
        "conv_id", F.size(pieces).cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(F.transform(pieces, turn), ""), 256).alias("turns_sha256"),
        F.length(loss).cast("bigint").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("bigint").alias("formatted_chars"))
