"""Quality rules for documents: a table of thresholds over text measures, compiled into one projection.

All measures are built-in Spark expressions; no user function sees a text."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.llm.corpus import table

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = tuple(
    "the of and to in is that for it was on with as be at by this are or an from not have had but they you which "
    "le la les des et un une du dans que qui est pour pas sur avec au ne se ce il elle par plus sont "
    "der die das und den von zu mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat "
    "el los las de y en que un una por con no para su al lo como más del se".split()
)
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW = 5


class Rule(NamedTuple):
    """A document fails where ``measure`` lies outside ``least`` to ``most``."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None


#: Every document must pass these.
BASE_RULES = (
    Rule("too_short", "n_words", least=10),
    Rule("repeated_windows", "repeat_share", most=0.2),
)
#: And these, which catch symbol soup, shouting, tables and menus, word lists and repeated lines.
RULES = (
    Rule("word_length", "mean_word_chars", least=2, most=20),
    Rule("symbols", "symbols_per_word", most=0.1),
    Rule("exclamations", "exclamations_per_word", most=0.2),
    Rule("capitals", "capital_share", most=0.4),
    Rule("stop_words", "stop_word_share", least=0.02),
    Rule("repeated_lines", "dup_line_share", most=0.3),
    Rule("cut_lines", "ellipsis_line_share", most=0.3),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def count_chars(text: Column, chars: str) -> Column:
    return F.char_length(text) - F.char_length(F.translate(text, chars, ""))


def words_of(text: Column) -> Column:
    """The runs of characters that aren't ASCII white space."""
    return F.array_remove(F.split(text, f"[{SPACES}]+"), "")


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """How many words lie in a window of ``window`` words that the text has twice or more, overlaps included.

    Windows are hashed first.  Only where two hashes are equal are the windows themselves compared, as strings.
    """
    count = F.size(words) - window + 1
    starts = F.sequence(F.lit(0), count - 1)

    def window_at(i: Column) -> list[Column]:
        return [F.get(words, i + k) for k in range(window)]

    def covered(found: Column) -> Column:
        same = lambda i, x: F.coalesce(F.get(found, i)["text"] == x["text"], F.lit(False))
        twice = F.filter(found, lambda x, i: same(i - 1, x) | same(i + 1, x))
        return _let(F.sort_array(F.transform(twice, lambda x: x["at"])), lambda at: F.aggregate(
            at, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda s, i: F.struct((s["n"] + i + window - F.greatest(i, s["end"])).alias("n"), (i + window).alias("end")),
        )["n"])

    pairs = F.transform(starts, lambda i: F.struct(F.concat_ws(" ", *window_at(i)).alias("text"), i.alias("at")))
    hashes = F.transform(starts, lambda i: F.xxhash64(*window_at(i)))
    return F.when(count < 2, F.lit(0)).when(F.size(F.array_distinct(hashes)) == count, F.lit(0)).otherwise(
        _let(F.sort_array(pairs), covered)
    )


def measures(text: Column) -> Column:
    """Struct of the counts that the rules need; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    stop = sorted(set(STOP_WORDS))

    def line_counts(lines: Column) -> Column:
        cut = F.filter(lines, lambda x: F.rtrim(x).endswith("...") | F.rtrim(x).endswith("…"))
        return F.struct(
            F.size(lines).alias("lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).alias("dup"),
            F.size(cut).alias("cut"),
        )

    def word_counts(words: Column) -> Column:
        plain = lambda w: F.lower(F.rtrim(w, F.lit(".,;:!?")))
        return F.struct(
            F.size(words).alias("words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("chars"),
            repeated_words(words).alias("repeated"),
            F.size(F.filter(words, lambda w: plain(w).isin(*stop))).alias("stop"),
        )

    filled = F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{SPACES}]"))
    marks = F.regexp_replace(text, f"[^{CAPITALS}{SYMBOLS}!]+", "")
    return F.struct(
        _let(marks, lambda m: F.struct(
            count_chars(m, SYMBOLS).cast("long").alias("symbols"), count_chars(m, "!").alias("exclamations"),
            count_chars(m, CAPITALS).alias("capitals"),
        )).alias("m"),
        _let(words_of(text), word_counts).alias("w"),
        _let(filled, line_counts).alias("l"),
    )


def fails(rules: tuple[Rule, ...], values: dict[str, Column]) -> Column:
    """Names of the rules that a document breaks."""
    broken = []
    for r in rules:
        bad = [values[r.measure] < r.least] * (r.least is not None) + [values[r.measure] > r.most] * (r.most is not None)
        broken += [F.when(b, F.lit(r.name)) for b in bad]
    return F.array_compact(F.array(*broken)) if broken else F.expr("array()").cast("array<string>")


def verdict(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Struct of a text's counts, ``base_failed``, ``kept`` and ``broken``, the names of the rules it breaks."""

    def judged(m: Column) -> Column:
        n = F.greatest(m["w"]["words"], F.lit(1))
        lines = F.greatest(m["l"]["lines"], F.lit(1))
        values = {
            "n_words": m["w"]["words"],
            "repeat_share": m["w"]["repeated"] / n,
            "mean_word_chars": m["w"]["chars"] / n,
            "symbols_per_word": m["m"]["symbols"] / n,
            "exclamations_per_word": m["m"]["exclamations"] / n,
            "capital_share": m["m"]["capitals"] / F.greatest(m["w"]["chars"], F.lit(1)),
            "stop_word_share": m["w"]["stop"] / n,
            "dup_line_share": m["l"]["dup"] / lines,
            "ellipsis_line_share": m["l"]["cut"] / lines,
        }
        base, more = fails(BASE_RULES, values), fails(rules, values)
        return F.struct(
            m["w"]["words"].cast("long").alias("n_words"), m["w"]["chars"].alias("word_chars"),
            m["m"]["symbols"].alias("n_symbols"), m["l"]["dup"].cast("long").alias("n_dup_lines"),
            m["w"]["repeated"].cast("long").alias("n_repeat_words"), (F.size(base) > 0).alias("base_failed"),
            (F.size(base) + F.size(more) == 0).alias("kept"), F.concat(base, more).alias("broken"),
        )

    return _let(measures(text), judged)


def judge_documents(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Counts and verdict of every document.

    One row per input row: ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``kept`` and ``broken``.  A null or empty text has no words and fails.  Rows
    are judged one by one, so repeated rows and ids are kept as they are.  Only ``doc_id`` and ``text`` are read.
    """
    return docs.select("doc_id", verdict(F.col("text"), rules).alias("_v")).select("doc_id", "_v.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality verdicts of the whole ``documents`` table."""
    return judge_documents(table(spark, tables_dir, "documents"))
