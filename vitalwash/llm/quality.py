"""Quality rules whose cutoffs come with a bound on good texts rejected.

Base signals are counted for every whole text.  Each *rule* rejects texts
whose share of something bad (symbols, repeated words, repeated lines, capital
letters) exceeds a cutoff.  Cutoffs are chosen per stratum (language) on a
labelled holdout, so that all rules together reject at most ``risk`` of its good
texts, in every stratum at once with confidence ``1 - error``.  A cutoff at the
r-th largest share among the good texts gives up r of the n + 1 equally likely
places of a new good text (a distribution-free tolerance limit).  The number of
places that a stratum can give up follows from the exact binomial test and is
dealt to the rules in turn, starting with what its bad texts have most of; this
order does not look at the good texts.  A stratum with too few labels to prove
anything keeps its texts.

Everything runs as Spark SQL expressions on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalwash.llm.staging import staged

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"

#: Rule name and the share it limits, between 0 and 1.
RULES = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "repeats": "n_repeat_words / greatest(n_words, 1)",
    "dup_lines": "n_dup_lines / greatest(n_lines, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
}
#: Cutoffs tried lie this far apart.
STEPS = 50


def _repeat_words(words: str) -> Column:
    """Words in 3-word windows that occur at least twice.

    ``transform(array(x), y -> ...)[0]`` gives ``x`` a name inside one
    expression, so that no optimizer rule can move it into an inner loop.
    """
    return F.expr(f"""
        transform(array({words}), w -> transform(array(
            CASE WHEN size(w) >= 3 THEN sort_array(transform(sequence(0, size(w) - 3),
                i -> struct(xxhash64(w[i], w[i + 1], w[i + 2]) AS h, i AS i))) END),
            s -> coalesce(aggregate(
                sort_array(transform(
                    filter(s, (x, k) -> x.h = get(s, k - 1).h OR x.h = get(s, k + 1).h), x -> x.i)),
                struct(-3 AS last, 0L AS n),
                (a, i) -> struct(i AS last, a.n + least(3, i - a.last) AS n),
                a -> a.n), 0L))[0])[0]""")


def text_signals(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the base signals of each text to the columns of ``docs``.

    ``n_words`` (words between ASCII white space), ``word_chars`` (code points
    in them), ``n_symbols``, ``n_capitals``, ``n_lines`` (lines with a word),
    ``n_dup_lines`` (those equal to an earlier one), ``n_repeat_words`` (words
    in 3-word windows found at least twice in the text) and ``base_failed``
    (under 50 words, or more than half of them repeated).  NULL text has no
    words.  Windows are compared by 64-bit hash within one text.  Signals
    replace input columns of the same names.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in SIGNALS]
    raw = F.coalesce(F.col(text), F.lit(""))
    step = docs.select(
        *kept,
        F.array_remove(F.split(raw, SPACE), "").alias("__words"),
        F.filter(F.split(raw, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("__lines"),
        F.regexp_count(raw, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.regexp_count(raw, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"))
    rest = [F.col(f"`{c}`") for c in step.columns if c not in ("__words", "__lines")]
    step = step.select(
        *rest, _repeat_words("__words").alias("n_repeat_words"),
        F.size("__words").cast("long").alias("n_words"),
        F.length(F.array_join("__words", "")).cast("long").alias("word_chars"),
        F.size("__lines").cast("long").alias("n_lines"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"))
    return step.withColumn("base_failed", F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words"))


SIGNALS = ("n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines", "n_repeat_words",
           "base_failed", "__words", "__lines")


def _places(risk: float) -> Column:
    """The largest r for which P(under r of ``good`` texts rejected) is at most
    ``level`` if each is with probability ``risk``."""
    return F.expr(f"""
        aggregate(sequence(0L, cast(good * {risk}D AS long)),
            struct(good * ln(1 - {risk}D) AS term, 0D AS total, 0L AS r),
            (s, i) -> struct(s.term + ln(greatest(good - i, 1L) / (i + 1D) * {risk / (1 - risk)}D) AS term,
                             s.total + exp(s.term) AS total,
                             s.r + if(s.total + exp(s.term) <= level, 1L, 0L) AS r),
            s -> s.r)""")


def safe_cutoffs(holdout: DataFrame, stratum: str, *, risk: float = 0.02, error: float = 0.05) -> DataFrame:
    """The strictest proven cutoffs of every stratum.

    ``holdout`` has the signals, the stratum and ``good`` (true for texts that
    should stay).  Returns one row per stratum: ``stratum`` and ``cutoffs``, a
    map from rule to cutoff; rules without a proven cutoff are absent.
    """
    shares = F.array(*(F.struct(F.lit(k).alias("rule"), F.expr(v).alias("share")) for k, v in RULES.items()))
    bins = (holdout.where("NOT base_failed").select(F.col(stratum).alias("stratum"), "good", F.inline(shares))
            # A text of bin c is rejected by every cutoff below c / STEPS.
            .groupBy("stratum", "rule", F.ceil(F.least("share", F.lit(1.0)) * STEPS).cast("int").alias("bin"))
            .agg(F.count_if("good").alias("count"), F.count_if(~F.col("good")).alias("bad"),
                 F.sum(F.when(~F.col("good"), F.col("share")).otherwise(0.0)).alias("bad_share")))
    # One row for each stratum and rule, whatever the number of labels.
    counts = bins.groupBy("stratum", "rule").agg(
        F.sum("count").alias("good"), F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias("by_bin"),
        (F.sum("bad_share") / F.nullif(F.sum("bad"), F.lit(0))).alias("own"),
        F.sum("bad").alias("bad"), F.sum("bad_share").alias("bad_share"))
    level = counts.agg((F.lit(error * len(RULES)) / F.greatest(F.count_if(F.col("good") > 0), F.lit(1))).alias("level"))
    # A stratum without bad texts goes by those of all strata.
    rule = Window.partitionBy("rule")
    every = F.sum("bad_share").over(rule) / F.nullif(F.sum("bad").over(rule), F.lit(0))
    ranked = counts.withColumn("weight", F.coalesce("own", every, F.lit(0.0))).withColumn(
        "turn", F.row_number().over(Window.partitionBy("stratum").orderBy(F.desc("weight"), "rule")))
    dealt = ranked.crossJoin(F.broadcast(level)).withColumn("places", _places(risk)).withColumn(
        "places", F.expr(f"(places + {len(RULES)} - turn) DIV {len(RULES)}"))
    proven = dealt.withColumn("cut", F.expr(f"""get(filter(sequence(1, {STEPS - 1}), c ->
        aggregate(map_entries(by_bin), 0L, (n, e) -> n + if(e.key > c, e.value, 0L)) < places), 0)""")).where("cut IS NOT NULL")
    return proven.groupBy("stratum").agg(
        F.map_from_entries(F.collect_list(F.struct("rule", F.col("cut") / STEPS))).alias("cutoffs"))


def learned_cutoffs(signals: DataFrame, labels: DataFrame, *, key: str = "doc_id", stratum: str = "lang",
                    good: str = "quality", risk: float = 0.02, error: float = 0.05) -> DataFrame:
    """``safe_cutoffs`` from a table of signals and one of labels.

    ``labels`` holds ``key`` and the 0/1 column ``good``; a row whose label or
    key is NULL is no evidence, and keys labelled both ways count as not good.
    """
    marked = labels.where(F.col(good).isNotNull()).groupBy(key).agg((F.min(good) == 1).alias("good"))
    columns = [F.col(f"`{c}`") for c in signals.columns if c in SIGNALS or c in (key, stratum)]
    return staged(safe_cutoffs(signals.select(*columns).join(marked, key), stratum, risk=risk, error=error))


def judge(signals: DataFrame, cutoffs: DataFrame, *, stratum: str = "lang") -> DataFrame:
    """Add ``kept`` and ``failed_rules`` to a table of signals.

    A NULL stratum is a stratum of its own, and one without cutoffs has no
    rules.  Base failures are never kept.
    """
    broken = F.array_compact(F.array(*(
        F.when(F.expr(v) > F.col("cutoffs")[k], F.lit(k)) for k, v in RULES.items())))
    signals = signals.drop("cutoffs", "failed_rules", "kept")
    joined = signals.join(cutoffs, signals[stratum].eqNullSafe(cutoffs["stratum"]), "left").drop(cutoffs["stratum"])
    return (joined.withColumn("failed_rules", broken).drop("cutoffs")
            .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signals and verdict of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    signals = staged(text_signals(docs.select("doc_id", "lang", "text")).drop("text"))
    verdict = judge(signals, learned_cutoffs(signals, spark.read.parquet(f"{data_dir}/labels.parquet")))
    return verdict.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          "base_failed", "kept", "failed_rules")
