"""Rule-based document quality with a verdict on whole hosts.

Every text is counted once with built-in column functions. Documents that
break a base rule go. The share of broken documents per host is shrunk
towards the share of all hosts with a beta prior fitted to the hosts
themselves, so a host with few documents is not condemned by one bad page,
and documents of hosts whose shrunk rate is above the limit go too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MAX_HOST_FAILURE_RATE = 0.5


def _covered_words(starts: Column) -> Column:
    """How many words windows at these ascending starts cover together."""
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    return F.aggregate(
        starts,
        zero,
        lambda acc, s: F.struct(
            (acc["n"] + s + WINDOW - F.greatest(s, acc["end"])).alias("n"), (s + WINDOW).alias("end")
        ),
        lambda acc: acc["n"],
    )


def document_counts(docs: DataFrame) -> DataFrame:
    """Word, symbol, repeated-line and repeated-window counts of each text.

    Returns doc_id, source, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words and base_failed. A null text has no words.
    """
    text = F.coalesce("text", F.lit(""))
    trimmed = F.trim(text, F.lit(BLANKS))
    # Each step is its own projection: later steps use its columns several
    # times, and they must not be evaluated again for every use.
    split = docs.select(
        "doc_id",
        "source",
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANK_RUN)).alias("words"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(BLANKS)) != "").alias("lines"),
    )
    hashed = split.select(
        "doc_id",
        "source",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    base = ("doc_id", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines")
    at = F.when(F.col("n_words") >= WINDOW, F.sequence(F.lit(0), (F.col("n_words") - WINDOW).cast("int")))
    windows = hashed.select(
        *base,
        F.transform(at, lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(WINDOW)])).alias("windows"),
    )
    # Only texts with a repeated window pay for sorting their windows.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = windows.select(
        *base,
        F.when(
            repeats,
            F.sort_array(F.transform("windows", lambda w, i: F.struct(w.alias("w"), i.cast("long").alias("i")))),
        ).alias("ordered"),
    )
    repeated = F.filter(
        "ordered",
        lambda x, i: F.get("ordered", i - 1)["w"].eqNullSafe(x["w"]) | F.get("ordered", i + 1)["w"].eqNullSafe(x["w"]),
    )
    starts = F.sort_array(F.transform(repeated, lambda x: x["i"]))
    counted = ordered.select(*base, F.coalesce(_covered_words(starts), F.lit(0)).cast("long").alias("n_repeat_words"))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    return counted.withColumn("base_failed", failed)


def host_rates(counts: DataFrame) -> DataFrame:
    """Documents, failures and shrunk failure rate of each host.

    The prior's mean is the overall failure rate; its strength comes from how
    much more the hosts' rates vary than chance alone would make them
    (method of moments). Hosts that vary no more than that get the overall
    rate. A null source is no host.
    """
    hosts = (
        counts.where(F.col("source").isNotNull())
        .groupBy("source")
        .agg(F.count("*").alias("host_docs"), F.count_if("base_failed").alias("host_failed"))
    )
    rate = F.col("host_failed") / F.col("host_docs")
    total = hosts.agg(
        F.count("*").alias("hosts"),
        F.sum("host_docs").alias("docs"),
        F.sum("host_failed").alias("failed"),
        F.sum(F.col("host_docs") * rate * rate).alias("squares"),
    ).first()
    docs = total["docs"] or 1
    mean = (total["failed"] or 0) / docs
    spread = (total["squares"] or 0.0) / docs - mean * mean
    chance = mean * (1 - mean) * total["hosts"] / docs
    excess = max(spread - chance, 0.0)
    strength = min(mean * (1 - mean) / excess, docs) if excess > 0 else docs
    shrunk = (F.col("host_failed") + strength * mean) / (F.col("host_docs") + strength)
    return hosts.withColumn("host_failure_rate", shrunk)


def judge_documents(docs: DataFrame, max_host_failure_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """Counts and verdict for each document.

    ``docs`` needs doc_id, text and source; other columns are ignored.
    Returns one row per input row: the counts of :func:`document_counts`,
    host_failure_rate (null without a host) and kept. Repeated rows are
    judged alike and count each time towards their host. The counts are
    checkpointed, so texts are read once for both the host rates and the
    verdicts.
    """
    counts = document_counts(docs).checkpoint()
    hosts = host_rates(counts).select("source", "host_failure_rate")
    good_host = F.coalesce(F.col("host_failure_rate") <= max_host_failure_rate, F.lit(True))
    return (
        counts.join(hosts, "source", "left")
        .withColumn("kept", ~F.col("base_failed") & good_host)
        .select(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
            "source",
            "host_failure_rate",
        )
    )
