"""Preference pairs formatted for training on chat data.

A chosen and a rejected conversation usually begin alike. Their longest common prefix of
turns is rendered once, as the prompt; what follows in each is its completion, with the
spans that count for the loss: what the assistant says, and the end of its turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpulse.llm.columns import let

BEGIN, END = "<|im_start|>", "<|im_end|>"
TURNS = "array<struct<role: string, text: string>>"
SPANS = "array<struct<start: int, end: int>>"


def _head(turn: Column) -> Column:
    return F.concat(F.lit(BEGIN), F.coalesce(turn["role"], F.lit("user")), F.lit("\n"))


def _body(turn: Column) -> Column:
    """A turn's text and its end. Marks inside the text are broken up by a space, so that
    no text can end its turn or begin another."""
    text = F.coalesce(turn["text"], F.lit(""))
    return F.concat(F.replace(text, F.lit("<|im_"), F.lit("<| im_")), F.lit(END))


def render(turns: Column) -> Column:
    """Turns as one text; a null role counts as the user's, a null text as empty."""
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), _body(t), F.lit("\n"))), "")


def assistant_spans(turns: Column) -> Column:
    """Places of what the assistant says in ``render(turns)``, in characters from 0; the end
    of the turn belongs to it."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def add(state: Column, turn: Column) -> Column:
        begin = state["at"] + F.length(_head(turn))
        end = begin + F.length(_body(turn))
        spoken = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct((end + 1).alias("at"), F.when(turn["role"] == "assistant", F.concat(state["spans"], spoken)).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(turns, start, add, lambda s: s["spans"])


def gather_turns(rows: DataFrame, key: str, turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """``key`` and ``turns``, one row per conversation, from rows of single turns. Repeated rows
    count once; different rows of one ``turn`` follow by role and text, and rows without a
    ``turn`` come first."""
    each = F.struct(F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
    return rows.groupBy(key).agg(F.sort_array(F.collect_set(each)).alias("__turns")).select(
        key, F.transform("__turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns")
    )


def format_preferences(pairs: DataFrame, chosen: str = "chosen", rejected: str = "rejected") -> DataFrame:
    """``pairs`` with ``prompt``, ``prompt_turns`` and, for either conversation, its completion as
    text and ``<name>_spans``, the places in it that count for the loss.

    ``chosen`` and ``rejected`` are arrays of turns with ``role`` and ``text`` and are replaced by
    the completions. A null conversation counts as one without turns. Equal conversations have
    empty completions, and so has one that the other continues; such pairs are kept. Columns
    named like the results are replaced.
    """
    results = ("prompt", "prompt_turns", chosen, rejected, f"{chosen}_spans", f"{rejected}_spans")
    kept = [F.col(c) for c in pairs.columns if c not in results]
    turns = lambda c: F.coalesce(F.col(c).cast(TURNS), F.array().cast(TURNS))
    common = lambda a, b: F.array_position(F.concat(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y) & x.isNotNull() & y.isNotNull()), F.array(F.lit(False))), False) - 1

    def split(a: Column, b: Column) -> Column:
        def parts(n: Column) -> Column:
            n = n.cast("int")
            rest = lambda c: F.slice(c, n + 1, F.greatest(F.size(c) - n, F.lit(0)))
            return F.struct(
                render(F.slice(a, F.lit(1), n)).alias("prompt"), n.alias("prompt_turns"),
                let(rest(a), render).alias(chosen), let(rest(a), assistant_spans).alias(f"{chosen}_spans"),
                let(rest(b), render).alias(rejected), let(rest(b), assistant_spans).alias(f"{rejected}_spans"),
            )

        return let(common(a, b), parts)

    made = let(turns(chosen), lambda a: let(turns(rejected), lambda b: split(a, b)))
    return pairs.select(*kept, made.alias("__made")).select(*kept, "__made.*")
