"""Secrets in texts, told apart by who else holds them.

Candidates are found by pattern and hashed.  A hash is counted over the whole
corpus by distinct repositories (documents) and owners (sources): a value that
many owners hold was copied from an example, one that only a few hold looks like
a live credential, as a single copy of a document gives its secrets a second owner.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.storage import stored
from tallyhouse.llm.text import text_key, with_computed
from tallyhouse.sources.tables import read_table

#: Per kind: pattern, and the least characters of the secret, which is what follows the pattern's first group.
#: ``access``, ``hex`` and ``key`` search for runs of the least length at once, as shorter runs never count.
PATTERNS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)[A-Za-z0-9+/_.=-]+""", 12),
    "access": (r"()AKIA[A-Z0-9]{14,}+", 18),
    "hex": (r"()[0-9a-f]{16,}+", 16),
    "key": (r"()(?<![A-Za-z0-9_-])(?=[a-z0-9_-]*+[A-Z])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{20,}+", 20),
}
BASE_KINDS = ("assign", "access", "hex")
#: From this many owners on, a value counts as a copied example; with fewer it looks live.
EXAMPLE_OWNERS = 3


def _spans(kind: str, matches: Column, prefixes: Column) -> Column:
    """Place and hash of each match that is long enough; positions count code points."""
    pattern, least = PATTERNS[kind]
    gaps = F.split("text", pattern, -1)
    steps = F.zip_with(gaps, matches, lambda gap, match: F.length(gap) + F.coalesce(F.length(match), F.lit(0)))
    total = lambda at: F.aggregate(F.slice(steps, 1, at), F.lit(0), lambda a, b: a + b)
    found = F.transform(
        matches,
        lambda match, at: F.struct(
            (total(at + 1) - F.length(match)).alias("start"),
            F.lit(list(PATTERNS).index(kind)).alias("rank"),
            total(at + 1).alias("end"),
            F.xxhash64(F.substr(match, F.length(F.get(prefixes, at)) + 1)).alias("value"),
            (F.length(match) - F.length(F.get(prefixes, at))).alias("chars"),
        ),
    )
    return F.when(F.size(matches) > 0, F.filter(found, lambda span: span["chars"] >= least))


def find_candidates(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, source, spans): every candidate of each text, by start, then kind."""
    texts = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), "source", F.coalesce("text", F.lit("")).alias("text"))
    matched = with_computed(texts, **{kind: F.regexp_extract_all("text", F.lit(pattern), F.lit(0)) for kind, (pattern, _) in PATTERNS.items()})
    assign = PATTERNS["assign"][0]
    matched = with_computed(matched, prefixes=F.when(F.size("assign") > 0, F.regexp_extract_all("text", F.lit(assign), F.lit(1))))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,value:bigint,chars:int>>")
    spans = [
        F.coalesce(_spans(kind, F.col(kind), F.col("prefixes") if kind == "assign" else F.transform(kind, lambda _: F.lit(""))), none)
        for kind in PATTERNS
    ]
    return matched.select("doc_id", "text_key", "source", F.array_sort(F.concat(*spans)).alias("spans"))


def ownership(candidates: DataFrame) -> DataFrame:
    """(value, repositories, owners): how many distinct documents and sources hold each secret."""
    holders = candidates.select("doc_id", "source", F.explode("spans.value").alias("value")).distinct()
    return (
        holders.groupBy("value", "source")
        .agg(F.count("*").alias("repositories"))
        .groupBy("value")
        .agg(F.sum("repositories").alias("repositories"), F.count("*").alias("owners"))
    )


def _listed(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    names = F.array(*(F.lit(kind) for kind in PATTERNS))
    one = lambda span: F.concat_ws(":", F.get(names, span["rank"]), span["start"].cast("string"), span["end"].cast("string"))
    return F.array_join(F.transform(spans, one), ",")


def scan_documents(docs: DataFrame) -> DataFrame:
    """Secrets per document, with those that look live and those that are copied examples.

    Assignments, access keys and hex strings are always reported.  A mixed-case
    key without such a context is reported only where it looks live.
    NULL and empty texts hold none; a NULL source is an owner of its own; rows
    that repeat a document count once.
    """
    candidates = stored(find_candidates(docs), "secret-candidates")
    owned = ownership(candidates)
    per_document = (
        candidates.select("doc_id", "text_key", F.explode(F.array_distinct("spans.value")).alias("value"))
        .join(owned, "value")
        .groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
        .agg(
            F.collect_set(F.when(F.col("owners") < EXAMPLE_OWNERS, F.col("value"))).alias("live"),
            F.collect_set(F.when(F.col("owners") >= EXAMPLE_OWNERS, F.col("value"))).alias("examples"),
        )
    )
    base = F.filter("spans", lambda span: span["rank"] < len(BASE_KINDS))
    shown = F.filter("spans", lambda span: (span["rank"] < len(BASE_KINDS)) | F.coalesce(F.array_contains("live", span["value"]), F.lit(False)))
    of_kind = lambda rank: F.filter("spans", lambda span: span["rank"] == rank)
    counts = [F.size(of_kind(rank)).cast("long").alias(f"n_{kind}") for rank, kind in enumerate(BASE_KINDS)]
    return candidates.join(
        per_document, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left"
    ).select(
        "doc_id",
        *counts,
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(shown).alias("spans"),
        F.coalesce(F.size("live"), F.lit(0)).alias("n_live"),
        F.coalesce(F.size("examples"), F.lit(0)).alias("n_examples"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every document."""
    return scan_documents(read_table(spark, data_dir, "documents").select("doc_id", "source", "text"))
