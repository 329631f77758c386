"""Quality rules whose cutoffs are certified on labelled documents.

Each rule rejects documents in which one measure exceeds a cutoff. The cutoffs tighten in a fixed
series of steps, one rule at a time. Per stratum, a step is taken only if the labelled good documents
prove, by the exact binomial tail, that all rules together still reject at most a given share of good
documents. As the first step that fails ends the series, each step is tested at the whole error level
of its stratum; only the strata share the level, so all guarantees hold at once.

Everything is built from Spark's own expressions and runs without Python in the tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .shared_folder import stored

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Measure and cutoffs tried, in shares, five for each rule
RULES = {
    "symbols": ("n_symbols / word_chars", [0.01, 0.02, 0.05, 0.1, 0.2]),
    "marks": ("n_marks / n_words", [0.05, 0.1, 0.2, 0.4, 0.8]),
    "repeats": ("n_repeat_words / n_words", [0.1, 0.15, 0.2, 0.3, 0.4]),
    "lines": ("n_dup_lines / n_lines", [0.1, 0.2, 0.3, 0.5, 0.7]),
}
#: (rule, cutoff) in the order of testing: every rule's loosest cutoff, then every rule's next
STEPS = [(name, cuts[-k]) for k in range(1, 6) for name, (_, cuts) in RULES.items()]
FALSE_REJECTION = 0.02
ERROR_LEVEL = 0.05

# Equal windows are brought together by a sort of their places. In all but very long texts a place fits under
# the upper bits of its window's hash, so plain numbers are sorted; the whole hashes are then compared.
PLACE = 0xFFFF
_REPEATS = f"""
transform(array(transform(slice(w, 1, size(w) - 2), (x, i) -> xxhash64(x, w[i + 1], w[i + 2]))), k ->
 transform(array(if(size(k) <= {PLACE},
     transform(sort_array(transform(k, (x, i) -> (x & ~{PLACE}L) | i)), p -> cast(p & {PLACE}L as int)),
     transform(sort_array(transform(k, (x, i) -> named_struct('x', x, 'i', i))), p -> p.i))), s ->
  transform(array(sort_array(filter(s, (p, j) ->
     (j > 0 and k[p] = k[s[greatest(j - 1, 0)]]) or (j < size(s) - 1 and k[p] = k[s[least(j + 1, size(s) - 1)]])))), r ->
   aggregate(r, named_struct('n', 0L, 'upto', 0L), (acc, p) ->
     named_struct('n', acc.n + p + 3L - greatest(p, acc.upto), 'upto', p + 3L), acc -> acc.n))[0])[0])[0]"""


def _let(value: str, name: str, body: str) -> str:
    """SQL that computes a value once and uses it in body under a name."""
    return f"transform(array({value}), {name} -> {body})[0]"


def measures(text_col: str = "text") -> dict[str, Column]:
    """Counts over a whole text; words are runs without ASCII white space, and a null text has none."""
    text = f"coalesce(`{text_col}`, '')"
    blank = r"[\\x20\\x09-\\x0D]+"
    bare = f"regexp_replace({text}, '^{blank}|{blank}\\\\z', '')"
    words = f"split({bare}, '{blank}')"
    lines = rf"filter(split({text}, '\\n'), l -> l rlike '[^\\x20\\x09-\\x0D]')"
    counts = _let(words, "w", "named_struct("
                  "'n_words', if(size(w) = 1 and w[0] = '', 0L, cast(size(w) as bigint)), "
                  "'word_chars', cast(length(array_join(w, '')) as bigint), "
                  f"'n_repeat_words', if(size(w) < 4, 0L, {_REPEATS}))")
    return {
        "words": F.expr(counts),
        "n_symbols": F.expr(f"cast(length({text}) - length(translate({text}, '#*$%&|<>', '')) as bigint)"),
        "n_marks": F.expr(f"cast(length({text}) - length(replace({text}, '!', '')) as bigint)"),
        "lines": F.expr(_let(lines, "l", "named_struct('n_lines', cast(size(l) as bigint), "
                             "'n_dup_lines', cast(size(l) - size(array_distinct(l)) as bigint))")),
    }


def measured(documents: DataFrame, carried: Column, text_col: str, stratum_col: str) -> DataFrame:
    """`carried` of each document, as column carried, with its stratum, its measures and base_failed."""
    columns = [c.alias(name) for name, c in measures(text_col).items()]
    found = documents.select(carried.alias("carried"), F.coalesce(F.col(stratum_col).cast("string"), F.lit("")).alias("stratum"), *columns)
    return found.select("carried", "stratum", "words.*", "n_symbols", "n_marks", "lines.*").withColumn(
        "base_failed", F.expr(f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"))


def binomial_tail(k: str, n: str, p: str) -> str:
    """SQL for the chance of at most k successes in n trials of chance p."""
    first = f"({n} * ln(1 - {p}))"
    step = f"a.t + ln(({n} - j + 1) / j * {p} / (1 - {p}))"
    return (f"aggregate(if({k} < 1, array(), sequence(1L, {k})), named_struct('t', {first}, 's', exp({first})), "
            f"(a, j) -> named_struct('t', {step}, 's', a.s + exp({step})), a -> a.s)")


def certified_cutoffs(good: DataFrame, false_rejection: float = FALSE_REJECTION, error_level: float = ERROR_LEVEL) -> DataFrame:
    """(stratum, one column per rule): the lowest certified cutoff, null where none is.

    `good` holds the measures of labelled good documents that pass the fixed rules. With four strata,
    one needs 217 of them for a first cutoff.
    """
    # each step rejects what those before it do and more, so a document counts from its first one on
    first = F.least(F.lit(len(STEPS)), *[F.expr(f"if({RULES[name][0]} > {cut}, {k}, null)") for k, (name, cut) in enumerate(STEPS)])
    counts = good.select("stratum", first.alias("first")).groupBy("stratum").agg(
        F.count("*").alias("n"), *[F.count_if(F.col("first") <= k).alias(f"step_{k}") for k in range(len(STEPS))])
    tried = counts.withColumn("strata", F.count("*").over(Window.partitionBy(F.lit(0))))
    # above the allowed share the tail cannot be small, so its sum is not worked out
    proven = ", ".join(f"step_{k} < {false_rejection} * n and {binomial_tail(f'step_{k}', 'n', str(false_rejection))} <= {error_level} / strata"
                       for k in range(len(STEPS)))
    taken = tried.select("stratum", F.expr(f"array_position(array({proven}, false), false) - 1").alias("taken"))
    return taken.select("stratum", *[
        F.expr("coalesce(" + ", ".join(f"if(taken > {STEPS.index((name, cut))}, {cut}D, null)" for cut in cuts) + ")").alias(name)
        for name, (_, cuts) in RULES.items()])


def _cutoffs(found: DataFrame, labels: DataFrame, id_col: str, good_col: str) -> DataFrame:
    good = labels.where(F.col(good_col) == 1).select(F.col(id_col).alias("carried")).distinct()
    return certified_cutoffs(found.where("not base_failed").join(good, "carried", "left_semi"))


def _with_verdict(found: DataFrame, cutoffs: DataFrame) -> DataFrame:
    exceeds = " or ".join(f"coalesce({measure} > {name}, false)" for name, (measure, _) in RULES.items())
    return found.join(cutoffs, "stratum", "left").withColumn("kept", F.expr(f"not base_failed and not ({exceeds})")).drop(*RULES)


def judged(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
           stratum_col: str = "lang", good_col: str = "quality") -> DataFrame:
    """Measures of every document, with base_failed and kept.

    A document is kept if it passes the fixed rules (MIN_WORDS, MAX_REPEAT_PERCENT) and no measure
    exceeds its stratum's certified cutoff. Null or empty texts fail. A null stratum is one of its
    own. Where labels are too few to prove a cutoff, that rule rejects nothing. Repeated label
    rows count once; repeated document rows are judged each. Other columns are ignored.
    """
    found = measured(documents, F.col(id_col), text_col, stratum_col).checkpoint()
    return _with_verdict(found, _cutoffs(found, labels, id_col, good_col)).withColumnRenamed("carried", id_col)


def keep_good(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              stratum_col: str = "lang", good_col: str = "quality") -> DataFrame:
    """The documents that judged() keeps, with all their columns. They are stored with their measures in between,
    so that texts are measured once."""
    found = stored(measured(documents, F.struct("*"), text_col, stratum_col), "measured")
    by_id = found.withColumn("carried", F.col("carried").getField(id_col))
    return _with_verdict(found, _cutoffs(by_id, labels, id_col, good_col)).where("kept").select("carried.*")


def judged_documents(spark, sf_dir: str) -> DataFrame:
    """Quality measures and verdict of all documents."""
    out = judged(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return out.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
