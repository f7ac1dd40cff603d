"""Secret scan with corpus-wide ownership frequency.

Candidates are found by patterns in every text.  The same value in the
repositories of several owners is a widely copied example; a value that one
owner alone has looks like a live credential.  Unlabelled mixed strings
(kind ``blob``) are too common to report by pattern alone, so they are added
only where the ownership count says live.

A document's ``source`` is its owner, and the owner's documents in one
language are a repository.

Nulls and odd rows: a null text has no secrets; a null source is an owner of
its own; repeated rows are reported each and count as one owner; an empty
table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.tables import stored
from clickflow.sources.tables import read_table


class Kind(NamedTuple):
    """Pattern of a kind; the secret is one group of it and has a least length."""

    name: str
    pattern: str
    value_group: int
    least: int
    base: bool


KINDS = (
    Kind(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2, 6, True,
    ),
    Kind("access", r"AKIA[A-Z0-9]{16,}", 0, 20, True),
    Kind("hex", r"[0-9a-f]{24,}", 0, 24, True),
    Kind("blob", r"[A-Za-z0-9+/_-]{32,}", 0, 32, False),
)
#: Owners from which on a value counts as a copied example.
EXAMPLE_OWNERS = 3
_RUN = 256


def running_sum(numbers: Column) -> Column:
    """Inclusive running sums of an array, in runs of 256 so that the work
    stays near linear in very long arrays."""

    def scan(part: Column) -> Column:
        return F.aggregate(
            part, F.array(F.lit(0).cast("long")),
            lambda done, x: F.concat(done, F.array(F.element_at(done, -1) + x)),
        )

    runs = F.transform(
        F.sequence(F.lit(0), F.floor((F.size(numbers) - 1) / _RUN).cast("int")),
        lambda r: scan(F.slice(numbers, r * _RUN + 1, F.lit(_RUN))),
    )
    starts = scan(F.transform(runs, lambda r: F.element_at(r, -1)))
    return F.flatten(
        F.zip_with(
            runs, F.slice(starts, F.lit(1), F.size(runs)),
            lambda run, start: F.transform(F.slice(run, F.lit(2), F.size(run) - 1), lambda x: x + start),
        )
    )


def _matches(text: Column, rank: int, kind: Kind) -> Column:
    """Array of the kind's matches with their place in code points.

    The text between matches, from splitting at the pattern, and the matches
    themselves alternate; their running lengths are the places.
    """
    pattern = F.lit(kind.pattern)
    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    value = F.regexp_extract_all(text, pattern, F.lit(kind.value_group)) if kind.value_group else whole
    between = F.slice(F.split(text, kind.pattern, -1), F.lit(1), F.size(whole))
    ends = running_sum(
        F.zip_with(between, whole, lambda a, b: (F.char_length(a) + F.char_length(b)).cast("long"))
    )
    spans = F.transform(
        F.arrays_zip(whole.alias("whole"), value.alias("value"), ends.alias("stop")),
        lambda m: F.struct(
            (m["stop"] - F.char_length(m["whole"])).alias("start"),
            F.lit(rank).alias("kind"),
            m["stop"].alias("stop"),
            m["value"].alias("value"),
        ),
    )
    kept = F.filter(spans, lambda m: F.char_length(m["value"]) >= kind.least)
    if not kind.base:
        kept = F.filter(kept, lambda m: looks_random(m["value"]))
    none = F.array().cast("array<struct<start:bigint,kind:int,stop:bigint,value:string>>")
    return F.when(text.rlike(kind.pattern), kept).otherwise(none)


def looks_random(value: Column) -> Column:
    """Digits, capitals and small letters all occur."""
    return value.rlike("[0-9]") & value.rlike("[A-Z]") & value.rlike("[a-z]")


def candidates(documents: DataFrame, owner: str, repository: list[str]) -> DataFrame:
    """One row per document with the array ``found`` of candidate spans,
    their values replaced by hashes."""
    text = F.coalesce(F.col("text"), F.lit(""))
    found = F.concat(*[_matches(text, i, k) for i, k in enumerate(KINDS)])
    return documents.select(
        F.monotonically_increasing_id().alias("row_id"), "doc_id",
        F.struct(owner).alias("owner"), F.struct(*repository).alias("repository"),
        F.transform(
            found,
            lambda m: F.struct(
                m["start"].alias("start"), m["kind"].alias("kind"), m["stop"].alias("stop"),
                F.sha2(m["value"], 256).alias("hash"),
            ),
        ).alias("found"),
    )


def ownership(found: DataFrame) -> DataFrame:
    """How many distinct repositories and owners hold each candidate value."""
    held = found.select(F.explode("found.hash").alias("hash"), "owner", "repository").distinct()
    owners = held.groupBy("hash", "owner").agg(F.count("*").alias("repositories"))
    return owners.groupBy("hash").agg(
        F.sum("repositories").alias("repositories"), F.count("*").alias("owners")
    )


def scan(documents: DataFrame, owner: str = "source", repository: tuple[str, ...] = ("source", "lang")) -> DataFrame:
    """One row per document with ``spans``: sorted (start, kind, stop, owners,
    repositories, live); base kinds always, others only where live."""
    found = stored(candidates(documents, owner, list(repository)), "secret_candidates")
    each = found.where(F.size("found") > 0).select("row_id", F.explode("found").alias("m"))
    each = each.select("row_id", "m.*")
    live = F.col("owners") < EXAMPLE_OWNERS
    always = F.array(*[F.lit(k.base) for k in KINDS])
    judged = each.join(ownership(found), "hash").where(live | F.get(always, F.col("kind")))
    spans = judged.groupBy("row_id").agg(
        F.sort_array(
            F.collect_list(
                F.struct("start", "kind", "stop", "owners", "repositories", live.alias("live"))
            )
        ).alias("spans")
    )
    return found.select("row_id", "doc_id").join(spans, "row_id", "left").drop("row_id")


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the pattern
    finds, all spans as text, and how many look live or copied."""
    names = F.array(*[F.lit(k.name) for k in KINDS])
    base = sum(k.base for k in KINDS)
    none = F.array().cast(
        "array<struct<start:bigint,kind:int,stop:bigint,owners:bigint,repositories:bigint,live:boolean>>"
    )
    found = scan(read_table(spark, tables_dir, "documents")).withColumn("spans", F.coalesce("spans", none))

    def text(spans: Column) -> Column:
        return F.array_join(
            F.transform(spans, lambda m: F.concat_ws(":", F.get(names, m["kind"]), m["start"], m["stop"])), ","
        )

    def count(test: Callable[[Column], Column]) -> Column:
        return F.size(F.filter("spans", test)).cast("long")

    def is_kind(i: int) -> Callable[[Column], Column]:
        return lambda m: m["kind"] == i

    return found.select(
        "doc_id",
        *[
            count(is_kind(i)).alias(f"n_{k.name}")
            for i, k in enumerate(KINDS) if k.base
        ],
        F.sha2(text(F.filter("spans", lambda m: m["kind"] < base)), 256).alias("base_sha256"),
        text(F.col("spans")).alias("spans"),
        count(lambda m: m["live"]).alias("n_live"),
        count(lambda m: ~m["live"]).alias("n_example"),
    )
