r"""Chat formatting by prefix-target expansion, using only built-in Spark functions.

Each assistant turn produces a training example containing all turns up to and including it, with
loss computed only on that reply. An example starts with ``<s>``, and its turns are formatted as

    [INST]user text[/INST]
    [REPLY]assistant text</s>
    [ROLE]any other role[TEXT]its text[/ROLE]

Markers inside a text or role are escaped by inserting a backslash after their first character:
``</s>`` becomes ``<\/s>``, which in turn would become ``<\\/s>``. Nothing else is changed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    expr,
    format_string,
    inline_outer,
    isnull,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

_START, _REPLY, _END = "<s>", "[REPLY]", "</s>"

_MARKER_LOOKAHEAD = r"(?=\\*+/?(?:s>|(?:INST|REPLY|ROLE|TEXT)\]))"
_TURN_START = r"(?=\[(?:INST|REPLY|ROLE)\])"
_ROLE = r"(?s)\A\[ROLE\](.*?)\[TEXT\]"
_TEXT = r"(?s)\[(?:INST|REPLY|TEXT)\](.*)(?:\[/INST\]|</s>|\[/ROLE\])\z"

# Batch size for distributing a conversation's examples across tasks.
_EXAMPLES_PER_RUN = 16


def expand_replies(turns: DataFrame, keep_unanswered: bool = False) -> DataFrame:
    """Expand ``conv_id, turn, role, text`` rows into one training example per assistant turn.

    Returns ``conv_id, example, n_examples, text, loss_start, loss_length``. Examples are numbered
    from 1. The loss mask covers ``loss_length`` code points of ``text`` from the 0-based offset
    ``loss_start``. With ``keep_unanswered``, a conversation that does not end in a reply gets a
    final example with all its turns and a null mask, so no turns are lost.

    Turns are ordered by ``turn`` (nulls last), then by role and text. Duplicate rows count as
    separate turns. A null role or text is treated as empty, and rows with a null ``conv_id`` are
    dropped. Each conversation must fit in a single row, as its last example does. Empty input
    produces no examples, and extra columns are ignored.
    """
    short_examples, long_examples = expand_replies_by_length(turns, keep_unanswered)
    return short_examples.union(long_examples)


def expand_replies_by_length(
    turns: DataFrame, keep_unanswered: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return the ``expand_replies`` examples separately for short and long conversations.

    Short conversations are expanded in the task that aggregated their turns, so regrouping their
    examples by ``conv_id`` needs no shuffle. Long conversations are repartitioned in batches, each
    carrying only the turns its examples need.
    """
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    turn = struct(isnull("turn"), "turn", role.alias("role"), text.alias("text"))
    conversations = (
        turns.where(col("conv_id").isNotNull())
        .groupBy("conv_id")
        .agg(transform(sort_array(collect_list(turn)), _format_turn).alias("turns"))
    )

    def is_example_end(position: Column) -> Column:
        is_last = lit(keep_unanswered) & (position == size("turns"))
        return element_at("turns", position).startswith(_REPLY) | is_last

    end_positions = F.filter(sequence(lit(1), size("turns")), is_example_end)
    # Explode the batches before splitting short and long conversations, so Spark does not
    # recompute ``ends`` for each filter.
    batch_starts = expr(f"sequence(1, greatest(size(ends), 1), {_EXAMPLES_PER_RUN})")
    batch_specs = transform(
        batch_starts,
        lambda start: struct(start.alias("run_start"), size("ends").alias("n")),
    )
    batches = (
        conversations.withColumn("ends", end_positions)
        .select("*", inline_outer(batch_specs).alias("run_start", "n_examples"))
        .withColumn("ends", F.slice("ends", col("run_start"), _EXAMPLES_PER_RUN))
    )
    is_long = col("n_examples") > _EXAMPLES_PER_RUN
    repartitioned_batches = (
        batches.where(is_long)
        .withColumn("turns", F.slice("turns", 1, array_max("ends")))
        .repartition("conv_id", "run_start")
    )
    return _build_examples(batches.where(~is_long)), _build_examples(
        repartitioned_batches
    )


def _build_examples(batches: DataFrame) -> DataFrame:
    examples = batches.select("*", posexplode("ends").alias("i", "end")).select(
        "conv_id",
        (col("run_start") + col("i")).alias("example"),
        "n_examples",
        concat(lit(_START), array_join(F.slice("turns", 1, col("end")), "")).alias(
            "text"
        ),
        element_at("turns", col("end")).alias("last_turn"),
    )
    reply_length = when(col("last_turn").startswith(_REPLY), length("last_turn"))
    return examples.withColumns(
        {
            "loss_start": length("text") - reply_length + len(_REPLY),
            "loss_length": reply_length - len(_REPLY + _END),
        }
    ).drop("last_turn")


def parse_turns(example: Column) -> Column:
    """Parse a formatted example into an array of ``(role, text)`` structs."""

    def parse_turn(turn: Column) -> Column:
        role = (
            when(turn.startswith("[INST]"), "user")
            .when(turn.startswith(_REPLY), "assistant")
            .otherwise(unescape(regexp_extract(turn, _ROLE, 1)))
        )
        text = unescape(regexp_extract(turn, _TEXT, 1))
        return struct(role.alias("role"), text.alias("text"))

    return transform(
        F.filter(split(example, _TURN_START), lambda _, i: i > 0), parse_turn
    )


def audit(examples: DataFrame) -> DataFrame:
    """Compute per-conversation counts and checksums to reconcile examples with the source.

    ``turns_sha256`` hashes the role, newline, text and newline of every turn in the last example.
    ``loss_chars`` and ``loss_sha256`` cover the text selected by the loss masks, unescaped and in
    order. ``formatted_chars`` is the total length of the conversation's examples.
    """
    loss_text = substring("text", col("loss_start") + 1, col("loss_length"))
    all_turns = when(col("example") == col("n_examples"), parse_turns(col("text")))
    lines = transform("turns", lambda t: concat(t.role, lit("\n"), t.text, lit("\n")))
    replies = sort_array(
        collect_list(struct("example", unescape(loss_text).alias("text")))
    )
    return (
        examples.withColumn("turns", all_turns)
        .groupBy("conv_id")
        .agg(
            F.max(array_size("turns")).cast("long").alias("n_turns"),
            F.max(sha2(array_join(lines, ""), 256)).alias("turns_sha256"),
            array_join(replies["text"], "").alias("trained"),
            F.sum(length("text")).alias("formatted_chars"),
            count("loss_start").alias("trainable_examples"),
        )
        .select(
            "conv_id",
            "n_turns",
            "turns_sha256",
            length("trained").cast("long").alias("loss_chars"),
            sha2("trained", 256).alias("loss_sha256"),
            "formatted_chars",
            "trainable_examples",
        )
    )


def escape(text: Column) -> Column:
    return regexp_replace(text, rf"([<\[]){_MARKER_LOOKAHEAD}", r"$1\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, rf"([<\[])\\{_MARKER_LOOKAHEAD}", "$1")


def _format_turn(turn: Column) -> Column:
    text = escape(turn.text)
    return (
        when(turn.role == "user", format_string("[INST]%s[/INST]", text))
        .when(turn.role == "assistant", format_string(f"{_REPLY}%s{_END}", text))
        .otherwise(format_string("[ROLE]%s[TEXT]%s[/ROLE]", escape(turn.role), text))
    )
