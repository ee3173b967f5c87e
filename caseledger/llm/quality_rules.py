"""Readable quality rules learned from labelled texts.

Rules are found one after another: each grows by the threshold that best
separates the texts still unexplained, loses conditions that other texts don't
support, and takes the texts it covers away.  The result is an ordered list,
given as one conditional expression.  Everything is DataFrame code.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseledger.llm.tables import store

_SPACE = r"[\x20\x09-\x0D]+"
#: Columns that rules may use, all comparable between short and long texts.
FEATURES = {
    "words": "n_words",
    "word_length": "word_chars / greatest(1, n_words)",
    "symbols_per_word": "n_symbols / greatest(1, n_words)",
    "marks_per_word": "n_marks / greatest(1, n_words)",
    "capitals": "n_capitals / greatest(1, word_chars)",
    "repeated_lines": "n_dup_lines / greatest(1, n_lines)",
    "repeated_words": "n_repeat_words / greatest(1, n_words)",
}


@dataclass(frozen=True)
class Rule:
    """Conditions (feature, ``<`` or ``>=``, threshold) that must all hold."""

    conditions: tuple[tuple[str, str, float], ...]

    def column(self) -> Column:
        return F.expr(" AND ".join(f"{f} {o} {v!r}D" for f, o, v in self.conditions) or "true")


def text_statistics(documents: DataFrame) -> DataFrame:
    """doc_id and counts over every whole text; null counts as empty.

    Words are separated by ASCII white space.  n_repeat_words are the words in
    three-word windows that occur at least twice in the text, n_dup_lines the
    lines with a word that equal an earlier line.  Other columns are dropped.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.filter(F.split("text", _SPACE), lambda w: w != "")
    lines = F.filter(F.split("text", "\n"), lambda x: F.length(F.translate(x, " \t\x0b\x0c\r", "")) > 0)
    # Windows are sorted as numbers whose high bits are a hash and low bits the place.
    window = "xxhash64(words[i], words[i + 1], words[i + 2])"
    covered = "aggregate(places, struct(0L AS end, 0L AS n), (a, p) -> struct(p + 3 AS end, a.n + p + 3 - greatest(p, a.end) AS n), a -> a.n)"
    return (
        documents.select(F.col("doc_id").cast("long"), text.alias("text"))
        .select(
            "doc_id",
            words.alias("words"),
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            F.regexp_count("text", F.lit(r"[!-/:-@\[-`{-~]")).cast("long").alias("n_marks"),
            F.regexp_count("text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        )
        .selectExpr("*", "CAST(ceil(log2(size(words) + 2)) AS int) AS bits")
        .selectExpr("*", f"IF(size(words) < 3, array(), sort_array(transform(sequence(0, size(words) - 3), i -> shiftleft({window}, bits) | i))) AS sorted")
        .selectExpr(
            "* EXCEPT (sorted)",
            "sort_array(filter(transform(sorted, (x, i) -> if(shiftright(x, bits) <=> shiftright(get(sorted, i - 1), bits)"
            " OR shiftright(x, bits) <=> shiftright(get(sorted, i + 1), bits), x & (shiftleft(1L, bits) - 1), -1L)), p -> p >= 0)) AS places",
        )
        .selectExpr(
            "doc_id",
            "CAST(size(words) AS long) AS n_words",
            "CAST(length(array_join(words, '')) AS long) AS word_chars",
            "n_symbols",
            "n_marks",
            "n_capitals",
            "n_lines",
            "n_dup_lines",
            f"{covered} AS n_repeat_words",
        )
    )


def learn_rules(statistics: DataFrame, most: int = 12, conditions: int = 3, cuts: int = 32, precision: float = 0.9) -> list[Rule]:
    """Rules that recognise the texts with label 0 among rows with label 0 or 1.

    ``statistics`` are columns of ``text_statistics`` with ``label``; other
    labels are left out.  Every step counts all labelled rows in Spark, by
    feature and quantile, and only these counts reach the driver.  A third of
    the rows is kept from growing rules and used to prune them; a rule below
    the given precision there ends the list.  Without rows of both labels
    there are no rules.
    """
    features = statistics.select("doc_id", "label", *(F.expr(e).cast("double").alias(f) for f, e in FEATURES.items())).where("label IN (0, 1)")
    rows = store(features.withColumn("prune", F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0), "labelled")
    quantiles = rows.approxQuantile(list(FEATURES), [k / cuts for k in range(1, cuts)], 0.003)
    steps = {f: sorted(set(q)) for f, q in zip(FEATURES, quantiles, strict=True)}

    def counts(where: Column) -> dict[tuple[bool, str, int], tuple[int, int]]:
        """Bad and good rows by prune, feature and the number of its cuts that are not above the value."""
        cells = [F.struct(F.lit(f).alias("f"), sum((F.when(F.col(f) >= c, 1).otherwise(0) for c in steps[f]), F.lit(0)).alias("bin")) for f in FEATURES]
        found = rows.where(where).select("prune", "label", F.explode(F.array(*cells)).alias("c")).groupBy("prune", "c.f", "c.bin")
        return {(r["prune"], r["f"], r["bin"]): (r["bad"], r["all"] - r["bad"]) for r in found.agg(F.sum(1 - F.col("label")).alias("bad"), F.count("*").alias("all")).collect()}

    rules: list[Rule] = []
    left = F.lit(True)
    while len(rules) < most:
        grown: list[tuple[str, str, float]] = []
        worth: list[tuple[int, int]] = []  # bad and good rows kept for pruning, after each condition
        for _ in range(conditions):
            seen = counts(left & Rule(tuple(grown)).column())
            total = [sum(v[k] for (p, f, _), v in seen.items() if not p and f == "words") for k in (0, 1)]
            if not total[0] or not total[1]:
                break
            best = (0.0, None, None)
            for f, values in steps.items():
                for k, cut in enumerate(values, 1):
                    for sign in ("<", ">="):
                        inside = lambda b, k=k, sign=sign: b < k if sign == "<" else b >= k
                        both = [[sum(v[j] for (p, g, b), v in seen.items() if p == part and g == f and inside(b)) for j in (0, 1)] for part in (False, True)]
                        bad, good = both[0]
                        gain = bad * (math.log2(bad / (bad + good)) - math.log2(total[0] / sum(total))) if bad else 0.0
                        if gain > best[0] + 1e-9:
                            best = (gain, (f, sign, float(cut)), tuple(both[1]))
            if best[1] is None:
                break
            grown.append(best[1])
            worth.append(best[2])
        if not grown:
            break
        value = [(bad - good) / max(1, bad + good) for bad, good in worth]
        keep = value.index(max(value))
        bad, good = worth[keep]
        if bad + good == 0 or bad < precision * (bad + good):
            break
        rules.append(Rule(tuple(grown[: keep + 1])))
        left = left & ~rules[-1].column()
    return rules


def keep_column(rules: list[Rule]) -> Column:
    """True for texts that no rule rejects; the rules as one ordered conditional expression."""
    verdict = None
    for rule in rules:
        verdict = (F if verdict is None else verdict).when(rule.column(), F.lit(False))
    return F.lit(True) if verdict is None else verdict.otherwise(F.lit(True))


def apply_rules(statistics: DataFrame, rules: list[Rule]) -> DataFrame:
    """The statistics with ``kept``."""
    named = statistics.select("*", *(F.expr(e).cast("double").alias(f) for f, e in FEATURES.items()))
    return named.withColumn("kept", keep_column(rules)).select(*statistics.columns, "kept")
