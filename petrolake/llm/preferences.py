"""Format preference pairs: one shared prompt and two completions with a learning mask.

Built from column functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Text around each turn.
TURN_START, TURN_BODY, TURN_END = "<|", "|>\n", "<|end|>\n"
LEARNED_ROLE = "assistant"


def conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Gather turns, one per row, into ``conv_id`` and ``turns`` (structs of role and text, in order).

    Turns with the same number are ordered by role and text; rows without a
    conversation are left out.
    """
    ordered = F.array_sort(F.collect_list(F.struct(F.col(turn).alias("at"), F.col(role).alias("role"), F.col(text).alias("text"))))
    return turns.where(F.col(conv_id).isNotNull()).groupBy(F.col(conv_id).alias("conv_id")).agg(ordered.alias("turns")).select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def shared_turns(chosen: Column, rejected: Column) -> Column:
    """Length of the longest common prefix of two lists of turns."""
    same = F.zip_with(chosen, rejected, lambda a, b: a.isNotNull() & b.isNotNull() & a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]))
    parting = F.array_position(same, False)
    return F.when(parting == 0, F.size(same)).otherwise(parting - 1).cast("int")


def escaped(text: Column) -> Column:
    """A text in which no mark can start: between ``<`` and ``|`` comes one more backslash."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def _header(turn: Column) -> Column:
    return F.concat(F.lit(TURN_START), F.translate(F.coalesce(turn["role"], F.lit("user")), "<|>\n", ""), F.lit(TURN_BODY))


def _body(turn: Column) -> Column:
    return F.concat(escaped(F.coalesce(turn["text"], F.lit(""))), F.lit(TURN_END))


def _masked(turns: Column, skip: Column) -> Column:
    """Parts of a completion; only what the assistant says, with its end mark, is learned."""
    rest = F.slice(turns, skip + 1, F.greatest(F.size(turns) - skip, F.lit(0)))
    learned = lambda t: F.coalesce(t["role"] == LEARNED_ROLE, F.lit(False))
    parts = F.transform(rest, lambda t: F.array(F.struct(_header(t).alias("text"), F.lit(False).alias("learn")), F.struct(_body(t).alias("text"), learned(t).alias("learn"))))
    return F.flatten(parts)


def format_preferences(pairs: DataFrame, pair_id: str = "pair_id", chosen: str = "chosen", rejected: str = "rejected") -> DataFrame:
    """Render pairs of conversations (lists of structs of ``role`` and ``text``).

    Returns ``pair_id``, ``prompt_turns``, ``prompt`` (the common turns,
    rendered once) and ``chosen`` and ``rejected``, each a list of parts
    ``(text, learn)`` that follow the prompt.  A NULL conversation counts as an
    empty one, a NULL role as the user's, a NULL text as empty.  Equal
    conversations leave no completion, and both lists are empty.  Marks inside
    a text are escaped, so it cannot open a turn of its own.  Other columns are
    ignored; repeated rows stay.
    """
    none = F.array().cast("array<struct<role:string,text:string>>")
    rows = pairs.select(F.col(pair_id).alias("pair_id"), F.coalesce(F.col(chosen), none).alias("c"), F.coalesce(F.col(rejected), none).alias("r"))
    rows = rows.withColumn("prompt_turns", shared_turns(F.col("c"), F.col("r")))
    prompt = F.array_join(F.transform(F.slice("c", F.lit(1), F.col("prompt_turns")), lambda t: F.concat(_header(t), _body(t))), "")
    return rows.select("pair_id", "prompt_turns", prompt.alias("prompt"), _masked(F.col("c"), F.col("prompt_turns")).alias("chosen"), _masked(F.col("r"), F.col("prompt_turns")).alias("rejected"))
