"""Credentials in documents, judged by who else has them.

A pattern alone cannot tell a live key from one copied out of a manual.  Every
candidate's hash is counted over the corpus by distinct repositories and
owners: a value that many owners share is a published example, one that stays
with its owner looks live.  Bare tokens, which no keyword marks as secret, are
reported only when they pass that test.

Values never leave the scan in clear; only their positions and hashes do.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.texts import documents
from sluice.session import checkpoint_root, tidy_phases
from sluice.sources.tables import read_table

# Kind, pattern, the group that holds the value, and its least length.
PATTERNS = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}"), 0, 16),
]
# Long tokens that mix capitals, small letters and digits.
BARE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[A-Z0-9+/_=-]*[a-z])(?=[a-z0-9+/_=-]*[A-Z])[A-Za-z0-9+/_=-]{20,}")
KINDS = ["assign", "access", "hex", "bare"]
# A value with at least this many distinct owners is a copied example.
EXAMPLE_OWNERS = 3
FOUND = "array<struct<start: int, kind: int, end: int, value: binary>>"


def candidates(text: str) -> list[dict]:
    """Candidate credentials of one text by start, then kind; positions in characters, values as hashes."""
    found = [(m.start(), kind, m.end(), m[group])
             for kind, (_, pattern, group, least) in enumerate(PATTERNS)
             for m in pattern.finditer(text) if len(m[group]) >= least]
    covered = [(start, end) for start, _, end, _ in found]
    found += [(m.start(), len(PATTERNS), m.end(), m[0]) for m in BARE.finditer(text)
              if not any(start < m.end() and m.start() < end for start, end in covered)]
    return [{"start": start, "kind": kind, "end": end, "value": hashlib.blake2b(value.encode(), digest_size=16).digest()}
            for start, kind, end, value in sorted(found)]


def find_candidates(docs: DataFrame, owner: Column, repository: Column) -> DataFrame:
    """``row, doc_id, owner, repository, found`` for every row; a null text has no candidates."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("value", pa.binary())]))
        for batch in batches:
            found = pa.array([candidates(text.as_py() or "") for text in batch.column("text")], kind)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "owner", "repository")), found],
                                             names=["doc_id", "owner", "repository", "found"])
    rows = documents(docs, owner=owner.cast("string"), repository=repository.cast("string"))
    return (rows.mapInArrow(scan, f"doc_id long, owner string, repository string, found {FOUND}")
            .withColumn("row", F.monotonically_increasing_id()))


def ownership(found: DataFrame) -> DataFrame:
    """``value, owners, repositories``: how widely each candidate value is spread; unknown owners count as one."""
    places = (found.select(F.explode("found.value").alias("value"), F.coalesce("owner", F.lit("")).alias("owner"),
                           F.coalesce("repository", F.lit("")).alias("repository")).distinct())
    # Two plain counts instead of one double distinct count, which would copy every row.
    owners = places.select("value", "owner").distinct().groupBy("value").agg(F.count(F.lit(1)).alias("owners"))
    return places.groupBy("value").agg(F.count(F.lit(1)).alias("repositories")).join(owners, "value")


def scan_secrets(docs: DataFrame, owner: Column, repository: Column, example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """``doc_id, spans`` for every row; each span has ``start, kind, end, owners, repositories, live``.

    ``kind`` is a position in ``KINDS``.  Bare tokens appear only where they
    look live; everything a pattern names stays, examples included.
    """
    checkpoint_root(docs.sparkSession)
    with tidy_phases(docs.sparkSession):
        found = find_candidates(docs, owner, repository).checkpoint()
        spread = ownership(found)
        judged = (found.select("row", F.explode("found").alias("s")).select("row", "s.*").join(spread, "value")
                  .withColumn("live", F.col("owners") < example_owners).where(f"kind < {len(PATTERNS)} or live")
                  .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end", "owners", "repositories", "live"))).alias("spans"))
                  .checkpoint())
    return found.select("row", "doc_id").join(judged, "row", "left").select("doc_id", F.coalesce("spans", F.array()).alias("spans"))


def secret_spans_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document.  A ``source`` is taken as the owner, and its part in one language as a repository."""
    spans = scan_secrets(read_table(spark, base_dir, "documents"), F.col("source"), F.concat_ws("/", "source", "lang"))

    def text(kept: Column) -> Column:
        names = F.array(*map(F.lit, KINDS))
        return F.array_join(F.transform(kept, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    kinds = F.col("spans.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}") for k, (name, *_) in enumerate(PATTERNS)]
    base = text(F.filter("spans", lambda s: s["kind"] < len(PATTERNS)))
    return spans.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), text(F.col("spans")).alias("spans"),
                        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"))
