"""Find credentials in texts and tell live-looking ones from copied examples.

Patterns find candidates.  Over the whole corpus, each candidate's value is
then counted by the distinct owners and repositories it appears at: an example
from a manual is copied by many, a live credential stays with its owner.  A
value that a pattern found somewhere is also found where it stands bare.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdrlake.sources.staging import stored

#: Kinds in the order in which spans with the same start are listed.  Each has a
#: pattern, the group that holds the value, and the value's least length.
KINDS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
#: A value that stands alone: as KINDS finds them, without what marks it there.
BARE = "bare"
BARE_PATTERN = r"(?<![A-Za-z0-9+/_.=-])(?=[A-Za-z+/_.=-]*[0-9])[A-Za-z0-9+/_.=-]{12,}"

#: A value at more owners than this is a widely copied example.
MOST_OWNERS = 3

_SPAN = "array<struct<start:int,rank:int,end:int,value:string>>"


def _spans(text: Column, rank: int, pattern: str, group: int, least: int) -> Column:
    """Spans of the non-overlapping matches from the left, in characters, end exclusive.

    Their places follow from the lengths of the matches and of what lies between.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(whole.alias("whole"), F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
                         F.slice(F.split(text, pattern, -1), F.lit(1), F.size(whole)).alias("gap"))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["whole"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), part["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(F.length(part["value"]) >= least, F.concat(state["found"], F.array(span)))
                        .otherwise(state["found"]).alias("found"))

    empty = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("found"))
    return F.when(text.rlike(pattern), F.aggregate(parts, empty, step, lambda state: state["found"])).otherwise(
        F.array().cast(_SPAN))


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, [*KINDS, BARE]))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_candidates(documents: DataFrame) -> DataFrame:
    """``documents`` with ``base``, the spans of ``KINDS``, and ``loose``, those of bare values."""
    text = F.coalesce(F.col("text"), F.lit(""))
    every = [_spans(text, rank, *kind) for rank, kind in enumerate(KINDS.values())]
    return documents.withColumns({
        "base": F.array_sort(reduce(F.concat, every)),
        "loose": _spans(text, len(KINDS), BARE_PATTERN, 0, 12)})


def value_owners(candidates: DataFrame) -> DataFrame:
    """Each base value with the numbers of distinct owners and repositories that hold it, bare places included."""
    held = (candidates.where((F.size("base") > 0) | (F.size("loose") > 0))
            .select("owner", "repository", F.explode(F.concat("base.value", "loose.value")).alias("value")).distinct())
    count = lambda column: (held.select("value", column).distinct().groupBy("value")
                            .agg(F.count(column).alias(f"{column}_count")))
    marked = candidates.where(F.size("base") > 0).select(F.explode("base.value").alias("value")).distinct()
    return marked.join(count("owner"), "value").join(count("repository"), "value")


def scan_secrets(documents: DataFrame, owner: str = "source", repository: str = "source",
                 most_owners: int = MOST_OWNERS) -> DataFrame:
    """One row per document: its spans, and which of them look live.

    Returns doc_id, text_key (a digest of the text), base (spans by KINDS),
    spans (base and bare ones) and live (spans whose value has at most
    ``most_owners`` owners).  Values without a known owner look live.  Rows with
    the same text get the same spans.  No credential itself is stored: values
    are kept as digests.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = find_candidates(documents.select(
        "doc_id", "text", F.col(owner).alias("owner"), F.col(repository).alias("repository"),
        F.md5(text.cast("binary")).alias("text_key")))
    digest = lambda column: F.transform(column, lambda s: F.struct(
        s["start"].alias("start"), s["rank"].alias("rank"), s["end"].alias("end"),
        F.sha2(s["value"], 256).alias("value")))
    found = stored(found.select("doc_id", "text_key", "owner", "repository", digest("base").alias("base"),
                                digest("loose").alias("loose")), "secrets")
    # One row for each text and span; a value that many texts hold is joined after that reduction.
    spans = (found.where((F.size("base") > 0) | (F.size("loose") > 0))
             .select("text_key", F.explode(F.concat("base", "loose")).alias("span")).distinct()
             .join(value_owners(found), F.col("span.value") == F.col("value"))
             .groupBy("text_key").agg(
                 F.array_sort(F.collect_set("span")).alias("known"),
                 F.array_sort(F.collect_set(F.when(
                     F.greatest("owner_count", "repository_count") <= most_owners, F.col("span")))).alias("live")))
    nothing = F.array().cast(_SPAN)
    # Texts without candidates, often copies, are spread by document instead of meeting under one key.
    own = F.when((F.size("base") > 0) | (F.size("loose") > 0), F.col("text_key")).otherwise(
        F.concat(F.lit("-"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))))
    joined = found.join(spans.withColumnRenamed("text_key", "__key"), own == F.col("__key"), "left")
    # A bare value inside a span of KINDS is that span's own value.
    bare = F.filter(F.coalesce("known", nothing), lambda s: (s["rank"] == len(KINDS)) & ~F.exists(
        "base", lambda b: (b["start"] <= s["start"]) & (b["end"] >= s["end"])))
    return joined.select("doc_id", "text_key", "base", F.array_sort(F.concat("base", bare)).alias("spans"),
                         F.coalesce("live", nothing).alias("live"))


def secret_spans(documents: DataFrame) -> DataFrame:
    """Counts by kind, a checksum of the base spans, all spans as text, and how many look live."""
    count = lambda rank: F.size(F.filter("base", lambda s: s["rank"] == rank)).cast("long")
    return scan_secrets(documents).select(
        "doc_id", *(count(rank).alias(f"n_{name}") for rank, name in enumerate(KINDS)),
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"),
        F.size("live").cast("long").alias("n_live"))


def mask_live_secrets(documents: DataFrame, mask: str = "[REDACTED]") -> DataFrame:
    """``documents`` with each live-looking span replaced by ``mask``; other texts stay as they are.

    Overlapping spans get one mask.  ``n_chars``, if there is one, follows the new text.
    """
    live = (scan_secrets(documents).where(F.size("live") > 0).groupBy("text_key")
            .agg(F.first("live").alias("live")))  # equal for equal texts

    def step(state: Column, span: Column) -> Column:
        gap = F.when(span["start"] >= state["at"], F.concat(
            F.substring(F.col("text"), state["at"] + 1, span["start"] - state["at"]), F.lit(mask))).otherwise(F.lit(""))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["made"], gap).alias("made"))

    masked = F.aggregate("live", F.struct(F.lit(0).alias("at"), F.lit("").alias("made")), step, lambda state: F.concat(
        state["made"], F.substring(F.col("text"), state["at"] + 1, F.length("text"))))
    joined = documents.select(F.struct("*").alias("document"), "text",
                              F.md5(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_key")).join(live, "text_key", "left")
    changed = F.col("document").withField("text", masked)
    if "n_chars" in documents.columns:
        changed = changed.withField("n_chars", F.length(masked).cast(documents.schema["n_chars"].dataType))
    return joined.select(F.when(F.col("live").isNotNull(), changed).otherwise(F.col("document")).alias("document")).select("document.*")
