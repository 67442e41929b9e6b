"""Quality rules with host-level verdicts: figures of each text, and hosts whose documents mostly fail.

Failures are counted per host, and each host's rate is shrunk towards the corpus by a beta prior fitted to the spread of
rates between hosts, so that a host with few documents isn't judged on them alone. All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examforge.sources.sinks import materialize

_SPACE = r"[\x20\x09-\x0D]+"
_WINDOW = 5


def _repeated_words(windows: Column, n_words: Column) -> Column:
    """How many words lie in windows that occur twice or more; ``windows`` are (hash, position), sorted."""
    before = F.concat(F.array(F.lit(None).cast("long")), F.transform(windows, lambda w: w["hash"]))
    after = F.concat(F.transform(F.slice(windows, 2, n_words), lambda w: w["hash"]), F.array(F.lit(None).cast("long")))
    marked = F.zip_with(F.zip_with(windows, before, lambda w, b: F.struct(
        w["hash"].alias("hash"), w["position"].alias("position"), F.coalesce(w["hash"] == b, F.lit(False)).alias("same"))),
        after, lambda w, a: F.when(w["same"] | (w["hash"] == a), w["position"]))
    positions = F.array_sort(F.filter(marked, lambda p: p.isNotNull()))
    start = F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).alias("end"))
    return F.aggregate(positions, start, lambda s, p: F.struct(
        (s["total"] + p + _WINDOW - F.greatest(s["end"], p)).alias("total"), (p + _WINDOW).alias("end")), lambda s: s["total"])


def text_figures(documents: DataFrame, host: str = "source") -> DataFrame:
    """``doc_id``, ``host`` and the counts on each whole text that the rules use; a null text has no words."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split("text", "\n"), lambda line: F.regexp_like(line, F.lit(r"[^\x20\x09-\x0D]")))
    split = (documents.select("doc_id", F.col(host).alias("host"), text.alias("text"))
             .select("doc_id", "host", F.array_remove(F.split("text", _SPACE), "").alias("words"), lines.alias("lines"),
                     F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols")))
    word = "words[i{}]"
    hashes = F.expr(f"""if(size(words) < {_WINDOW}, cast(array() as array<bigint>), transform(
        sequence(0, size(words) - {_WINDOW}), i -> xxhash64({', '.join(word.format(f' + {k}') for k in range(_WINDOW))})))""")
    counted = split.select(
        "doc_id", "host", "n_symbols", F.size("words").cast("long").alias("n_words"),
        F.aggregate("words", F.lit(0).cast("long"), lambda n, w: n + F.length(w)).alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), hashes.alias("hashes"))
    # Only texts with a repeated window need their windows sorted.
    repeats = F.size(F.array_distinct("hashes")) < F.size("hashes")
    pairs = F.transform("hashes", lambda h, i: F.struct(h.alias("hash"), i.alias("position")))
    windows = counted.withColumn("windows", F.when(repeats, F.sort_array(pairs))).drop("hashes")
    repeated = F.coalesce(_repeated_words(F.col("windows"), F.size("windows")), F.lit(0)).cast("long")
    return windows.withColumn("n_repeat_words", repeated).drop("windows")


def host_rates(judged: DataFrame) -> DataFrame:
    """Per ``host``, the rate of ``failed`` documents, shrunk by a beta prior that all hosts' rates determine."""
    hosts = judged.groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("failed").cast("long")).alias("failures"))
    rate = F.col("failures") / F.col("n")
    moments = hosts.agg((F.sum("failures") / F.sum("n")).alias("mean"), F.coalesce(F.var_samp(rate), F.lit(0.0)).alias("spread"))
    mean = F.col("mean")
    strength = F.greatest(F.lit(1.0), F.least(F.lit(1000.0), mean * (1 - mean) / F.greatest("spread", F.lit(1e-9)) - 1))
    prior = moments.select(mean, strength.alias("strength"))
    return hosts.join(F.broadcast(prior)).select(  # the prior is one row
        "host", ((F.col("failures") + mean * F.col("strength")) / (F.col("n") + F.col("strength"))).alias("host_rate"))


def judge_documents(documents: DataFrame, host: str = "source", least_words: int = 10, most_repeated: int = 20,
                    most_symbols: int = 50, most_host_rate: float = 0.5) -> DataFrame:
    """The figures of every text with ``base_failed``, ``failed``, the host's rate, and whether the document is ``kept``.

    A document fails by itself (``base_failed``) with too few words or over ``most_repeated`` percent of repeated ones.
    Symbols beyond ``most_symbols`` per 100 words count as ``failed`` for its host too. It is
    kept unless it fails by itself or its host's rate is over ``most_host_rate``. Documents without a host (null) are one
    host; repeated rows count each; an empty table gives an empty result; other columns aren't used.
    """
    n = F.col("n_words")
    base = (n < least_words) | (100 * F.col("n_repeat_words") > most_repeated * n)
    figures = text_figures(documents, host).withColumn("base_failed", base)
    failed = F.col("base_failed") | (100 * F.col("n_symbols") > most_symbols * n)
    judged = materialize(figures.withColumn("failed", failed), "text-figures")
    rates = host_rates(judged).withColumnRenamed("host", "rated_host")
    kept = ~F.col("base_failed") & (F.col("host_rate") <= most_host_rate)
    return (judged.join(rates, F.col("host").eqNullSafe(F.col("rated_host")), "left").drop("rated_host")
            .withColumn("kept", kept))
