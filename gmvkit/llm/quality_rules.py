"""Document quality by a learned decision list over text statistics.

``text_statistics`` counts words, symbols and repeats in whole texts with
built-in functions.  ``learn_rules`` grows a list of threshold conjunctions by
sequential covering: each rule is grown on two thirds of the labelled rows to
cover low-quality documents only, pruned on the rest, and the rows it covers
are set aside before the next one.  The list becomes one ordered conditional
expression (``rules_expression``).

Null texts have no words: all counts are 0.  Documents without a label are
judged but not learned from; without any labelled row the list is empty and
keeps every document that passes the base limits.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from gmvkit.llm.tables import read_table, staged

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 8
MAX_RULES, MAX_CONDITIONS = 8, 3
#: A rule must be right on this share of the pruning rows that it covers.
MIN_PRECISION = 0.9
BINS = 64
FEATURES = ["n_words", "word_length", "symbol_share", "symbol_word_share", "upper_share", "digit_share",
            "punctuation_share", "bar_share", "line_words", "dup_line_share", "repeat_share"]


class Condition(NamedTuple):
    feature: str
    above: bool  # feature >= threshold, else feature < threshold
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value >= self.threshold if self.above else value < self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.above else '<'} {self.threshold:g}"


Rule = tuple[Condition, ...]


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once per row and use it in ``body`` several times."""
    return F.element_at(F.transform(F.array(value), body), 1)


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """How many words lie in runs of ``window`` words that occur twice or more."""
    def covered(hashes: Column) -> Column:
        pairs = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = _let(pairs, lambda p: F.array_sort(F.transform(F.filter(
            p, lambda x, i: (x["h"] == F.get(p, i - 1)["h"]) | (x["h"] == F.get(p, i + 1)["h"])),
            lambda x: x["i"])))
        return _let(starts, lambda s: F.aggregate(
            F.transform(s, lambda x, i: F.least(F.lit(window), F.coalesce(F.get(s, i + 1) - x, F.lit(window)))),
            F.lit(0).cast("long"), lambda total, x: total + x))

    def of_hashes(hashes: Column) -> Column:
        distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(distinct, F.lit(0).cast("long")).otherwise(covered(hashes))

    def of_words(found: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(found) - (window - 1))
        return F.when(F.size(found) > window, _let(F.transform(
            starts, lambda i: F.xxhash64(F.slice(found, i, window))), of_hashes)).otherwise(F.lit(0).cast("long"))

    return _let(words, of_words)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts and shares of every whole text, with its doc_id."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))

    def matches(pattern: str) -> Column:
        return F.regexp_count("text", F.lit(pattern)).cast("long")

    def lines(found: Column) -> Column:
        return F.struct(F.size(found).alias("n_lines"),
                        (F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"))

    def words(found: Column) -> Column:
        return F.struct(F.size(found).cast("long").alias("n_words"),
                        F.length(F.array_join(found, "")).cast("long").alias("word_chars"),
                        repeated_words(found).alias("n_repeat_words"))

    with_word = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.select("doc_id", text.alias("text")).select(
        "doc_id", _let(F.array_remove(F.split("text", SPACE), ""), words).alias("w"), _let(with_word, lines).alias("l"),
        matches(r"[#*$%&|<>]").alias("n_symbols"), matches(r"[#*$%&|<>!]{2,}").alias("symbol_runs"),
        matches(r"\|").alias("bars"), matches("[A-Z]").alias("upper"), matches("[0-9]").alias("digits"),
        matches("[.,;:!?]").alias("punctuation")).select("doc_id", "w.*", "l.*", "n_symbols", "symbol_runs",
                                                         "bars", "upper", "digits", "punctuation")
    chars, n_words = F.greatest("word_chars", F.lit(1)), F.greatest("n_words", F.lit(1))
    return counted.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (F.col("word_chars") / n_words).alias("word_length"), (F.col("n_symbols") / chars).alias("symbol_share"),
        (F.col("symbol_runs") / n_words).alias("symbol_word_share"), (F.col("upper") / chars).alias("upper_share"),
        (F.col("digits") / chars).alias("digit_share"), (F.col("punctuation") / n_words).alias("punctuation_share"),
        (F.col("bars") / n_words).alias("bar_share"),
        (F.col("n_words") / F.greatest("n_lines", F.lit(1))).alias("line_words"),
        (F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))).alias("dup_line_share"),
        (F.col("n_repeat_words") / n_words).alias("repeat_share"))


def _covers(rule: Rule) -> Column:
    out = F.lit(True)
    for condition in rule:
        out = out & condition.column()
    return out


def _bin(feature: str, edges: list[float]) -> Column:
    """How many edges a row's value reaches."""
    return F.size(F.filter(F.array(*map(F.lit, edges)), lambda edge: edge <= F.col(feature)))


def _best_condition(rows: DataFrame, edges: dict[str, list[float]], rule: Rule) -> Condition | None:
    """The condition that, added to the rule, covers low rows most exclusively.

    One aggregate counts low and other rows per feature and bin; the result has
    at most ``len(FEATURES) * BINS`` rows.
    """
    values = [F.struct(F.lit(f).alias("feature"), _bin(f, edges[f]).alias("bin")) for f in FEATURES if edges[f]]
    counts: dict[str, dict[int, tuple[int, int]]] = {}
    for r in rows.where(_covers(rule)).select("low", F.explode(F.array(*values)).alias("v")) \
            .groupBy("v.feature", "v.bin").agg(F.sum("low").alias("low"), F.count("*").alias("n")).collect():
        counts.setdefault(r["feature"], {})[r["bin"]] = (r["low"], r["n"] - r["low"])
    best, gained = None, 0.0
    for feature, bins in counts.items():
        low, other = (sum(x[k] for x in bins.values()) for k in (0, 1))
        under_low = under_other = 0
        for k, edge in enumerate(edges[feature]):
            under_low += bins.get(k, (0, 0))[0]
            under_other += bins.get(k, (0, 0))[1]
            for above, p, n in ((False, under_low, under_other), (True, low - under_low, other - under_other)):
                # covered low rows, times how much purer they are than before
                gain = p * ((p + 1) / (p + n + 2) - (low + 1) / (low + other + 2))
                if gain > gained:
                    best, gained = Condition(feature, above, edge), gain
    return best


def learn_rules(labelled: DataFrame) -> list[Rule]:
    """Rules that cover rows with ``low`` = 1; ``labelled`` holds doc_id, low and the features."""
    rows = staged(labelled.select("low", *FEATURES, (F.pmod(F.xxhash64("doc_id"), F.lit(3)) < 2).alias("grow")),
                  "labelled-statistics")
    cuts = rows.agg(*(F.percentile_approx(f, [k / BINS for k in range(1, BINS)], 10_000).alias(f)
                      for f in FEATURES)).first()
    edges = {f: sorted({float(x) for x in cuts[f] or []}) for f in FEATURES}
    rules: list[Rule] = []
    if not any(edges.values()):
        return rules
    while len(rules) < MAX_RULES:
        rest = rows.where(~F.coalesce(_any(rules), F.lit(False)))
        rule: Rule = ()
        while len(rule) < MAX_CONDITIONS:
            condition = _best_condition(rest.where("grow"), edges, rule)
            if condition is None or condition in rule:
                break
            rule += (condition,)
        if not rule:
            break
        # prune: keep the beginning of the rule that does best on the rows held back
        heads = [rule[:k] for k in range(1, len(rule) + 1)]
        held = rest.where("not grow").agg(*(F.sum(F.when(_covers(h), x)).alias(f"{name}{k}") for k, h in enumerate(heads)
                                            for name, x in (("low", F.col("low")), ("all", F.lit(1))))).first()
        scored = [((held[f"low{k}"] or 0), (held[f"all{k}"] or 0), head) for k, head in enumerate(heads)]
        good = [(2 * low - n, -len(head), head) for low, n, head in scored if (low + 1) / (n + 2) >= MIN_PRECISION]
        if not good:
            break
        rules.append(max(good)[2])
    return rules


def _any(rules: list[Rule]) -> Column:
    out = F.lit(False)
    for rule in rules:
        out = out | _covers(rule)
    return out


def rules_expression(rules: list[Rule]) -> Column:
    """The first rule that covers a row, as text; null when none does."""
    out = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        out = out.when(_covers(rule), F.lit(" and ".join(map(str, rule))))
    return out


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics of every document, whether it fails the base limits, and whether to keep it.

    ``labels`` holds (doc_id, quality) with quality 0 for documents to drop.
    """
    statistics = staged(text_statistics(docs), "text-statistics")
    known = labels.where("quality is not null").groupBy("doc_id").agg((1 - F.min("quality")).alias("low"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rules = learn_rules(statistics.where(~failed).join(known, "doc_id"))
    return statistics.withColumn("base_failed", failed).withColumn("low_rule", rules_expression(rules)) \
        .withColumn("kept", ~F.col("base_failed") & F.col("low_rule").isNull())


def kept_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality verdict on every document, with the counts behind it."""
    judged = judge_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "low_rule")
