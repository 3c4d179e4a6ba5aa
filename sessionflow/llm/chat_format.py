"""Chat conversations as training windows with a loss mask.

Turns are written between ``<|im_start|>`` and ``<|im_end|>``. Control strings inside
a text are escaped by a backslash after ``<``, which :func:`unescape` takes out again.

A running sum of the turns' token counts cuts a conversation into windows at turn
borders. Every window starts with the system turn and, as far as the history budget
allows, the last turns of the window before it. Repeated turns are context only: the
loss mask covers each assistant text once.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Stands for a line break in a role, whose own line ends at the first one.
BREAK = "<|newline|>"


def escape(text: Column) -> Column:
    """One more backslash in every ``<|``, ``<\\|``, ``<\\\\|`` and so on, so that no ``<|`` is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def token_estimate(text: Column) -> Column:
    """A token for every four UTF-8 bytes; pass exact counts as ``tokens`` where they are known."""
    return F.ceil(F.octet_length(text) / 4).cast("long")


def chat_windows(
    df: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    tokens: Column | None = None,
    budget: int = 2048,
    history: int = 256,
) -> DataFrame:
    """Windows of ``budget`` tokens: ``conversation``, ``window``, ``formatted``, ``context_turns``, ``loss_spans``.

    ``context_turns`` counts the repeated turns at the start of a window;
    ``loss_spans`` holds start and length, in characters of ``formatted``, of the
    assistant texts to learn. The system turn and repeated turns count towards the budget. A turn
    too long for it gets a window of its own, with the system turn, and is never cut. Null texts and roles are empty, rows of equal turn go by role and
    text, rows without a conversation id form one conversation. Other columns of
    ``df`` are not used.
    """
    turns = df.select(
        F.col(conversation).alias("c"),
        F.col(turn).alias("t"),
        F.regexp_replace(escape(F.coalesce(F.col(role), F.lit(""))), "\n", BREAK).alias("role"),
        escape(F.coalesce(F.col(text), F.lit(""))).alias("text"),
        (token_estimate(F.coalesce(F.col(text), F.lit(""))) if tokens is None else tokens).alias("n"),
    )
    order = Window.partitionBy("c").orderBy("t", "role", "text")
    led = F.first("role").over(order) == "system"
    # Every window holds the system turn, so its tokens are taken off the budget and left out of the sums.
    turns = turns.select(
        "*",
        F.row_number().over(order).alias("place"),
        led.alias("led"),
        (budget - F.when(led, F.first("n").over(order)).otherwise(0)).alias("room"),
    )
    system = F.col("led") & (F.col("place") == 1)
    step = F.floor((F.col("room") - history) / 2)
    # The sum before a turn says which step it starts in. Turns longer than a step
    # stand alone, so all others of a step fit into a window.
    turns = (
        turns.withColumn("n", F.when(system, 0).otherwise(F.col("n")))
        .withColumn("before", F.sum("n").over(order) - F.col("n"))
        .withColumn(
            "slot",
            F.struct(
                F.floor(F.col("before") / F.greatest(step, F.lit(1))).alias("step"),
                F.when((F.col("n") > step) | (step < 1), F.col("place")).alias("own"),
            ),
        )
        .withColumn("opens", (~F.col("slot").eqNullSafe(F.lag("slot").over(order)) & ~(F.col("led") & (F.col("place") == 2))).cast("int"))
        .withColumn("window", F.sum("opens").over(order))
    )
    following = Window.partitionBy("c").orderBy("window").rangeBetween(1, 1)
    next_start, next_size = F.min("before").over(following), F.sum("n").over(following)
    repeated = ~system & (next_start - F.col("before") <= F.least(F.lit(history), F.col("room") - next_size))
    turns = turns.withColumn("again", F.coalesce(repeated, F.lit(False)))
    shown = turns.select(
        "c", "place", "role", "text",
        F.explode(F.when(F.col("again"), F.array(F.col("window"), F.col("window") + 1)).otherwise(F.array("window"))).alias("in_window"),
        (F.col("in_window") > F.col("window")).alias("context"),
    )
    return _format(shown, conversation)


def _format(shown: DataFrame, conversation: str) -> DataFrame:
    gathered = (
        shown.groupBy("c", "in_window")
        .agg(F.sort_array(F.collect_list(F.struct("place", "role", "text", "context"))).alias("turns"))
        .withColumn("first", F.first(F.get("turns", F.lit(0))).over(Window.partitionBy("c").orderBy("in_window")))
    )
    lead = F.when(
        (F.col("first.role") == "system") & (F.get("turns", F.lit(0))["place"] > 1),
        F.array(F.struct(F.col("first.place").alias("place"), F.col("first.role").alias("role"), F.col("first.text").alias("text"), F.lit(True).alias("context"))),
    ).otherwise(F.slice("turns", 1, 0))
    head = lambda x: F.concat(F.lit(START), x["role"], F.lit("\n"))
    tail = F.lit(f"{END}\n")
    length = lambda x: F.length(head(x)) + F.length(x["text"]) + F.length(tail)
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def mark(state: Column, x: Column) -> Column:
        span = F.struct((state["at"] + F.length(head(x))).alias("start"), F.length(x["text"]).alias("length"))
        learn = (x["role"] == "assistant") & ~x["context"]
        spans = F.when(learn, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct((state["at"] + length(x)).alias("at"), spans.alias("spans"))

    return (
        gathered.select("c", "in_window", F.concat(lead, "turns").alias("turns"))
        .select(
            F.col("c").alias(conversation),
            F.col("in_window").cast("long").alias("window"),
            F.array_join(F.transform("turns", lambda x: F.concat(head(x), x["text"], tail)), "").alias("formatted"),
            F.size(F.filter("turns", lambda x: x["context"])).alias("context_turns"),
            F.aggregate("turns", nothing, mark)["spans"].alias("loss_spans"),
        )
    )


def read_windows(windows: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Conversations read back from their windows: arrays ``turns`` (role, newline, text) and ``learned`` (texts)."""
    parts = F.slice(F.split("formatted", r"<\|im_start\|>"), 2, 1 << 30)
    fresh = F.filter(parts, lambda x, i: i >= F.col("context_turns"))
    texts = F.transform(fresh, lambda x: unescape(F.replace(F.regexp_replace(x, r"<\|im_end\|>\n$", ""), F.lit(BREAK), F.lit("\n"))))
    learned = F.transform("loss_spans", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["length"])))
    rows = F.sort_array(F.collect_list(F.struct("window", texts.alias("turns"), learned.alias("learned"))))
    return windows.groupBy(conversation).agg(rows.alias("w"), F.sum(F.length("formatted")).alias("formatted_chars")).select(
        conversation,
        F.flatten("w.turns").alias("turns"),
        F.flatten("w.learned").alias("learned"),
        "formatted_chars",
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and read them back: turn and loss digests for each."""
    back = read_windows(chat_windows(conversations))
    loss = F.array_join("learned", "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda x: F.concat(x, F.lit("\n"))), "").cast("binary"), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss.cast("binary"), 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"),
    )
