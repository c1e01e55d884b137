"""Heuristic quality rules, evaluated in one Spark projection.

``measures`` computes what the rules need from each whole text with built-in functions;
a table of thresholds is compiled into one boolean column. There is no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.tables import bind, text_or_empty

SYMBOLS = "#*$%&|<>"
#: Frequent short words of English, French, German and Spanish.
STOP_WORDS = (
    "the be to of and that have with is in it for on was as by at this from are "
    "le la les de des du et un une que qui en dans pour par sur au est avec "
    "der die das und ein eine ist von zu mit im den auf für nicht sich des "
    "el los las y en que del se con por para una su al lo como no es"
).split()
#: Words covered by one repeated window.
WINDOW = 3


@dataclass(frozen=True)
class Threshold:
    """``measure`` must lie between ``least`` and ``most``; None leaves a side open."""

    measure: str
    least: float | None = None
    most: float | None = None


THRESHOLDS = (
    Threshold("mean_word_chars", least=2, most=12),
    Threshold("symbol_share", most=0.05),
    Threshold("stop_word_share", least=0.05),
    Threshold("dup_line_share", most=0.5),
)


#: Low bits that hold a window's position where hashes are sorted together with positions.
_POSITION_BITS = 24


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def _repeated_words(words: Column) -> Column:
    """Words inside windows of three that occur at least twice in the text.

    Windows are compared by 64-bit hash. Texts without a repeated hash are done at once.
    In the others, sorting brings equal windows together: first plain integers that hold
    most bits of the hash and the position, then hash and position of the windows that
    had an equal neighbour. Positions in order add up to the words they cover.
    """
    hashes = F.slice(
        F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))),
        F.lit(1),
        F.greatest(F.size(words) - (WINDOW - 1), F.lit(0)),
    )
    low = F.lit((1 << _POSITION_BITS) - 1).cast("long")

    def packed(found: Column) -> Column:
        return F.sort_array(
            F.transform(found, lambda h, i: F.shiftleft(F.shiftright(h, _POSITION_BITS), _POSITION_BITS).bitwiseOR(i.cast("long")))
        )

    def near_equal(ordered: Column) -> Column:
        equal = lambda x, other: F.coalesce(F.shiftright(x.bitwiseXOR(other), _POSITION_BITS) == 0, F.lit(False))
        return F.filter(ordered, lambda x, i: equal(x, F.get(ordered, i - 1)) | equal(x, F.get(ordered, i + 1)))

    def located(found: Column) -> Column:
        every = F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        some = F.transform(
            bind(packed(found), near_equal),
            lambda x: bind(x.bitwiseAND(low).cast("int"), lambda i: F.struct(F.get(found, i).alias("h"), i.alias("i"))),
        )
        return F.sort_array(F.when(F.size(found) <= 1 << _POSITION_BITS, some).otherwise(every))

    def starts(ordered: Column) -> Column:
        equal = lambda x, other: F.coalesce(x["h"] == other["h"], F.lit(False))
        twice = F.filter(ordered, lambda x, i: equal(x, F.get(ordered, i - 1)) | equal(x, F.get(ordered, i + 1)))
        return F.sort_array(F.transform(twice, lambda x: x["i"]))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda p, i: F.least(F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, n: total + n)

    return bind(
        hashes,
        lambda found: F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0).cast("long")).otherwise(
            bind(bind(located(found), starts), covered)
        ),
    )


def measures(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Counts over each whole text; a null text has no words.

    ``word_chars``: code points in words. ``n_symbols``: characters of ``SYMBOLS``.
    ``n_dup_lines``: lines with a word that equal an earlier line. ``n_repeat_words``:
    words in three-word windows found twice or more.
    """
    text = text_or_empty(text_column)
    stop = list(dict.fromkeys(STOP_WORDS))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = bind(
        _words(text),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            _repeated_words(words).alias("n_repeat_words"),
            F.size(F.filter(words, lambda w: w.isin(stop))).cast("long").alias("n_stop_words"),
        ),
    )
    line_counts = bind(
        lines,
        lambda found: F.struct(
            F.size(found).cast("long").alias("n_lines"),
            (F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
        ),
    )
    return docs.select(
        F.col(id_column).alias("doc_id"),
        counted.alias("w"),
        line_counts.alias("l"),
        (F.length(text) - F.regexp_count(text, F.lit(r"[\x20\x09-\x0D]"))).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
    ).select(
        "doc_id", "w.n_words", "word_chars", "n_symbols", "l.n_dup_lines", "w.n_repeat_words", "w.n_stop_words", "l.n_lines"
    )


def _share(part: str, whole: str) -> Column:
    return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))


def _verdicts(thresholds) -> tuple[Column, Column]:
    """``base_failed`` and ``kept`` from the measures' columns."""
    derived = {
        "mean_word_chars": _share("word_chars", "n_words"),
        "symbol_share": _share("n_symbols", "word_chars"),
        "stop_word_share": _share("n_stop_words", "n_words"),
        "dup_line_share": _share("n_dup_lines", "n_lines"),
    }
    passed = F.lit(True)
    for rule in thresholds:
        value = derived[rule.measure]
        if rule.least is not None:
            passed &= value >= rule.least
        if rule.most is not None:
            passed &= value <= rule.most
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return failed, ~failed & passed


def judge(docs: DataFrame, thresholds=THRESHOLDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``measures`` with ``base_failed`` and ``kept``, one row per input row.

    The base rule rejects texts of under 50 words and texts more than half of which lies
    in repeated windows; so null, empty and blank texts are rejected. The others are kept
    when every threshold holds. Other columns are ignored. No rows give no rows.
    """
    failed, kept = _verdicts(thresholds)
    return measures(docs, id_column, text_column).select("*", failed.alias("base_failed"), kept.alias("kept"))


def keep_good(docs: DataFrame, thresholds=THRESHOLDS, text_column: str = "text") -> DataFrame:
    """The documents ``judge`` keeps, with all their columns."""
    row = F.struct(*[docs[c] for c in docs.columns])
    judged = measures(docs.select(row.alias("row"), F.col(text_column).alias("text")), "row", "text")
    return judged.where(_verdicts(thresholds)[1]).select("doc_id.*")
