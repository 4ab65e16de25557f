"""Vectors compressed to one byte per part, with codebooks fitted by ball k-means.

The vectors assigned to an entry of a codebook form a ball around it.  Only
entries within twice the ball's radius can be nearer to any of its members: these
are its neighbours.  A ball that has stayed in place, as have its neighbours, keeps
its members without a look at them.  In other balls, half the distance to each
neighbour cuts the ball into a stable core and rings: a member of the core stays,
and one in a ring is compared with the neighbours inside that ring only.  The
result is that of comparing every part with every entry.

Each round is one pass of all executors over the stored vectors.  It writes the
new codes together with the sums of those parts that changed their entry, so the
only data that reach the driver are one row per entry.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.executors import ship_by_value
from tallyhouse.llm import vectors
from tallyhouse.llm.storage import stored
from tallyhouse.sources.tables import read_table

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6

ship_by_value(__name__)
ship_by_value(vectors.__name__)


class Balls(NamedTuple):
    """The codebooks of one round, and what is known about the balls of the round before."""

    entries: np.ndarray  # part, entry, component
    radii: np.ndarray  # part, entry: no member is farther from the entry
    moved: np.ndarray  # part, entry: whether the entry has moved since the members were assigned

    def neighbours(self, part: int, entry: int) -> tuple[np.ndarray, np.ndarray]:
        """The entries that can be nearest to a member, nearest first, and their squared distances."""
        apart = ((self.entries[part] - self.entries[part, entry]) ** 2).sum(axis=1)
        near = np.flatnonzero(apart <= 4 * self.radii[part, entry] ** 2)
        near = near[near != entry]
        near = near[np.argsort(apart[near], kind="stable")]
        return near, apart[near]


def reassign(balls: Balls, parts: np.ndarray, codes: np.ndarray, errors: np.ndarray) -> None:
    """Move every part (vector, part, component) to its nearest entry, ties to the lower one.

    ``codes`` and ``errors`` (vector, part) hold the entries and squared distances, and are updated.
    """
    for part in range(parts.shape[1]):
        former = codes[:, part].copy()
        for entry in range(balls.entries.shape[1]):
            others, apart = balls.neighbours(part, entry)
            if not balls.moved[part, entry] and not balls.moved[part, others].any():
                continue
            members = np.flatnonzero(former == entry)
            values = parts[members, part]
            best = ((values - balls.entries[part, entry]) ** 2).sum(axis=1)
            chosen = np.full(len(members), entry)
            rings = np.searchsorted(apart, 4 * best, side="right")
            for inside, other in enumerate(others):
                asked = np.flatnonzero(rings > inside)
                if not len(asked):
                    break
                distance = ((values[asked] - balls.entries[part, other]) ** 2).sum(axis=1)
                nearer = (distance < best[asked]) | ((distance == best[asked]) & (other < chosen[asked]))
                best[asked[nearer]] = distance[nearer]
                chosen[asked[nearer]] = other
            codes[members, part] = chosen
            errors[members, part] = best


def _round(balls: Balls, first: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A pass over stored vectors: each with its new codes, then one row per entry with what changed in its ball."""
    count, size, width = balls.entries.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        changes = np.zeros((count * size, 1 + width), np.int64)
        reach = np.zeros(count * size, np.int64)
        offsets = np.arange(count) * size
        names = None
        for batch in batches:
            names = batch.schema
            parts = vectors.to_matrix(batch["components"]).reshape(-1, count, width)
            codes = vectors.to_matrix(batch["codes"]).astype(np.int64)
            errors = vectors.to_matrix(batch["errors"]).copy()
            former = codes.copy()
            reassign(balls, parts, codes, errors)
            joined = np.ones_like(codes, bool) if first else codes != former
            rows = np.insert(parts[joined], 0, 1, axis=1)
            np.add.at(changes, (codes + offsets)[joined], rows)
            if not first:
                np.subtract.at(changes, (former + offsets)[joined], rows)
            np.maximum.at(reach, codes + offsets, errors)
            columns = {name: batch[name] for name in ("kept", "components")}
            columns["codes"] = vectors.to_lists(codes, pa.int32())
            columns["errors"] = vectors.to_lists(errors, pa.int64())
            yield _filled(columns, batch.schema)
        if names is not None:
            columns = {
                "entry": pa.array(np.arange(count * size), pa.int32()),
                "changes": vectors.to_lists(changes, pa.int64()),
                "reach": pa.array(reach),
            }
            yield _filled(columns, names)

    return run


def _filled(columns: dict[str, pa.Array], schema: pa.Schema) -> pa.RecordBatch:
    """A batch of the given columns, the others NULL."""
    rows = len(next(iter(columns.values())))
    arrays = [columns.get(field.name, pa.nulls(rows, field.type)) for field in schema]
    return pa.RecordBatch.from_arrays([array.cast(field.type) for array, field in zip(arrays, schema)], schema=schema)


def _first_entries(rows: DataFrame) -> np.ndarray:
    """(part, entry, component): the parts of the vectors with the smallest ids."""
    ids = rows.select("kept.vec_id").where("vec_id is not null").distinct().orderBy("vec_id").limit(ENTRIES).collect()
    if not ids:
        return np.empty((PARTS, 0, 0), np.int64)
    first = rows.where(F.col("kept.vec_id").isin([row["vec_id"] for row in ids])).groupBy("kept.vec_id").agg(F.min("components")).collect()
    return np.array([row[1] for row in sorted(first)], np.int64).reshape(len(ids), PARTS, -1).transpose(1, 0, 2)


def compress_vectors(rows: DataFrame, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (part, entry, component).

    ``rows`` have ``vec_id``, ``embedding`` and any other columns.  The result has
    all but the embedding as the struct ``kept``, with ``codes`` and ``errors`` per
    part.  Components become floor(4096 * c), exact up to 65,536 in size; their number
    must be a multiple of 8.

    Vectors that are NULL, empty or not finite, or of another length than that of
    the smallest id, are left out; without any others there are no rows and no
    entries.  The codebooks start from the 16 smallest ids, or as many as there
    are; a repeated id counts once there, with its smallest vector, and a NULL id
    not at all.  Repeated rows count each, and all have codes.
    """
    others = F.struct(*(F.col(f"`{name}`") for name in rows.columns if name != "embedding"))
    none = F.array_repeat(F.lit(0), PARTS)
    usable = vectors.usable_vectors(rows, "embedding").select(
        others.alias("kept"),
        vectors.whole_numbers("embedding", SCALE).alias("components"),
        none.alias("codes"),
        none.cast("array<bigint>").alias("errors"),
        F.lit(None).cast("int").alias("entry"),
        F.lit(None).cast("array<bigint>").alias("changes"),
        F.lit(None).cast("bigint").alias("reach"),
    )
    state = stored(usable, "vector-parts")
    entries = _first_entries(state)
    if not entries.size:
        return state.select("kept", "codes", "errors").limit(0), entries
    balls = Balls(entries, np.full(entries.shape[:2], np.inf), np.ones(entries.shape[:2], bool))
    members = np.zeros((entries.shape[0] * entries.shape[1], 1 + entries.shape[2]), np.int64)
    for number in range(rounds + 1):
        state = stored(state.where("entry is null").mapInArrow(_round(balls, number == 0), state.schema), "vector-codes")
        if number == rounds:
            break
        balls = _moved(balls, members, state)
        if not balls.moved.any():
            break
    return state.where("entry is null").select("kept", "codes", "errors"), balls.entries


def _moved(balls: Balls, members: np.ndarray, state: DataFrame) -> Balls:
    """The balls after each entry has moved to the mean of its members; ``members`` (count, sums) are updated."""
    sums = [F.sum(F.get("changes", F.lit(at))).alias(f"sum_{at}") for at in range(members.shape[1])]
    reach = np.zeros(len(members))
    for row in state.where("entry is not null").groupBy("entry").agg(F.max("reach"), *sums).collect():
        reach[row[0]] = row[1]
        members[row[0]] += np.array(row[2:], np.int64)
    filled = members[:, 0] > 0
    entries = balls.entries.reshape(len(members), -1).copy()
    entries[filled] = members[filled, 1:] // members[filled, :1]
    entries = entries.reshape(balls.entries.shape)
    steps = np.sqrt(((entries - balls.entries) ** 2).sum(axis=2))
    radii = np.sqrt(reach).reshape(steps.shape) + steps
    return Balls(entries, radii * (1 + 1e-9) + 1e-9, steps > 0)


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of every embedding, its error, that of all embeddings with its label, and a digest of the codebooks."""
    rows = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label")
    coded, codebooks = compress_vectors(rows)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()
    digits = F.transform("codes", lambda code: F.lpad(F.lower(F.hex(code)), 2, "0"))
    error = F.aggregate("errors", F.lit(0).cast("bigint"), lambda total, part: total + part)
    codes = coded.select("kept.vec_id", "kept.label", F.array_join(digits, "").alias("code"), error.alias("error"))
    labels = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(labels, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
