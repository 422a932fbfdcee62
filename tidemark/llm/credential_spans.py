"""Find credentials in texts and tell live ones from widely copied examples.

Three patterns find candidates: values assigned to names like ``password``,
cloud access keys, and long hexadecimal strings. A fourth, generic one finds
long tokens that mix upper case, lower case and digits; most are harmless.

What tells them apart is ownership across the whole corpus. The hash of every
candidate value is counted by the distinct repositories (documents) and owners
(sources) that hold it. A value under several owners is a documentation example
that people copied. A value that belongs to one owner looks live. Generic tokens
are only reported if they look live.

Everything runs in Spark SQL. Only hashes and positions are shuffled, never
texts or the secrets themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import new_work_dir
from tidemark.sources.tables import read_table, write_table

EXAMPLE_OWNERS = 2

ASSIGN = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
GENERIC = r"(?<![A-Za-z0-9+/_-])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{24,}"

# Kind, pattern, group that holds the value, its least length. The order breaks ties between equal starts.
KINDS = (("assign", ASSIGN, 2, 12), ("access", ACCESS, 0, 18), ("hex", HEX, 0, 16), ("generic", GENERIC, 0, 24))


def spans(text: Column, kind: int) -> Column:
    """The leftmost non-overlapping matches of a kind: its number, start, end (code points) and value hash.

    ``split`` returns what lies between the matches, so running lengths of the
    gaps and matches give the positions. Texts without a match skip that.
    """
    _, pattern, group, least = KINDS[kind]
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else matches

    def advance(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.length(piece["match"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"),
                        F.xxhash64(piece["value"]).alias("value"))
        return F.struct(end.alias("at"), F.when(F.length(piece["value"]) >= least,
                                                F.array_append(state["found"], span))
                        .otherwise(state["found"]).alias("found"))

    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("match"), values.alias("value"))
    pieces = F.transform(pieces, lambda p: F.struct(p["gap"].alias("gap"), p["match"].alias("match"),
                                                    p["value"].alias("value")))
    none = F.array().cast("array<struct<start:int,kind:int,end:int,value:bigint>>")
    walked = F.aggregate(F.filter(pieces, lambda p: p["match"].isNotNull()),
                         F.struct(F.lit(0).alias("at"), none.alias("found")), advance)
    return F.when(F.regexp_like(text, F.lit(pattern)), walked["found"]).otherwise(none)


def _listed(found: Column) -> Column:
    """Spans as kind:start:end, in order, joined by commas."""
    names = F.array(*[F.lit(kind) for kind, *_ in KINDS])
    return F.array_join(F.transform(found, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_credentials(docs: DataFrame, repository_col: str, owner_col: str, text_col: str = "text",
                     example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """The columns of ``docs`` other than its text, as ``row``, with ``found``: every span and its owners.

    A span has its kind, start, end, and the number of ``repositories`` and
    ``owners`` that hold its value. Generic tokens are left out if they overlap
    another kind or have ``example_owners`` or more. A null text has no spans.
    A null owner or repository counts as one of its own. Repeated rows are all
    returned and count as one repository.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rest = F.struct(*[F.col(c) for c in docs.columns if c != text_col])
    located = docs.select(rest.alias("row"), F.coalesce(F.col(repository_col).cast("string"), F.lit("")).alias("repository"),
                          F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"),
                          F.array_sort(F.concat(*[spans(text, k) for k in range(len(KINDS))])).alias("spans"),
                          F.monotonically_increasing_id().alias("id"))
    # Written once: ids must not change between the uses below, and texts are searched a single time.
    spark = docs.sparkSession
    path = new_work_dir(spark, "credential-spans") + "/spans"
    write_table(located, path)
    located = spark.read.parquet(path)
    each = located.where(F.size("spans") > 0).select("id", "repository", "owner", F.explode("spans").alias("span"))
    holders = (each.select(F.col("span.value").alias("value"), "repository", "owner").distinct()
               .groupBy("value", "owner").agg(F.count("*").alias("repositories"))
               .groupBy("value").agg(F.sum("repositories").alias("repositories"), F.count("*").alias("owners")))
    known = (each.withColumn("value", F.col("span.value")).join(holders, "value")
             .groupBy("id").agg(F.array_sort(F.collect_list(F.struct(
                 F.col("span.start").alias("start"), F.col("span.kind").alias("kind"), F.col("span.end").alias("end"),
                 "repositories", "owners"))).alias("found")))
    generic = len(KINDS) - 1
    found = F.coalesce("found", F.array().cast(known.schema["found"].dataType))
    base = F.filter(found, lambda s: s["kind"] < generic)
    live = F.filter(found, lambda s: (s["kind"] == generic) & (s["owners"] < example_owners) & ~F.exists(
        base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    return located.join(known, "id", "left").select("row", F.array_sort(F.concat(base, live)).alias("found"))


def credential_spans(spark: SparkSession, root: str) -> DataFrame:
    """Per document: where its credentials are, and how many look live or are copied examples."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    found = find_credentials(docs, "doc_id", "source")
    kinds = F.col("found.kind")
    of_kind = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("bigint") for k in range(3)]
    base = _listed(F.filter("found", lambda s: s["kind"] < 3))
    return found.select(
        F.col("row.doc_id").alias("doc_id"), of_kind[0].alias("n_assign"), of_kind[1].alias("n_access"),
        of_kind[2].alias("n_hex"), F.sha2(base.cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("found")).alias("spans"),
        F.size(F.filter("found", lambda s: s["owners"] < EXAMPLE_OWNERS)).cast("bigint").alias("n_live"),
        F.size(F.filter("found", lambda s: s["owners"] >= EXAMPLE_OWNERS)).cast("bigint").alias("n_examples"))
