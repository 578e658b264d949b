"""Repair conversations whose turns are lost, blank, repeated, cut off or out of order.

A turn's first fault counts: it is *blank* without a character that is not white space, *duplicate* if an earlier
turn of the conversation has the same role and text, and *truncated* if its last such character is not one of ``.!?``.
:func:`repair` finds the cheapest edits (see :mod:`.turn_edits`) and returns the repaired turns;
:func:`repair_report` returns one row per conversation with its faults, its edits and a checksum.

Turns are numbered across tasks and searched in runs of ``RUN`` turns, so that a conversation holding
much of the table is spread over the cluster; only its row of edits, and the checksum that reads its turns one after
another, meet in a task.

Odd input: a null role or text counts as one space, null turns come first, turns with equal numbers are ordered by
role and text, a null ``conv_id`` is a conversation of its own, and an empty table gives an empty result.  Further columns
are left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.sequence import running_sum
from .common import python_ready, stored
from .turn_edits import applied, joined, runs

BLANKS = " \t\n\x0b\x0c\r"
RUN = 16
NO_ID = "none"

_FOUND = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("letters", pa.string())]))
_PLACES = pa.list_(pa.struct([("position", pa.int64()), ("new_role", pa.string())]))


def _numbered(turns: DataFrame) -> DataFrame:
    """Clean columns, each turn's ``position`` in its conversation (from 1), and its ``fault``."""
    one_space = [F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")]
    rows = turns.select(F.coalesce(F.col("conv_id").cast("long").cast("string"), F.lit(NO_ID)).alias("conversation"),
                        F.col("turn").cast("long"), *one_space)
    rows = rows.withColumn("digest", F.sha2("text", 256)).withColumn("one", F.lit(1).cast("long"))
    rows = running_sum(rows, ["conversation"], ["turn", "role", "digest"], "one", "position").drop("one")
    first = (rows.groupBy("conversation", "role", "digest").agg(F.min("position").alias("position"))
             .select("conversation", "position", F.lit(True).alias("first")))
    end = F.rtrim("text", F.lit(BLANKS))
    fault = (F.when(end == "", "blank").when(F.col("first").isNull(), "duplicate")
             .when(~F.substring(end, -1, 1).isin(".", "!", "?"), "truncated"))
    return rows.join(first, ["conversation", "position"], "left").select(
        "conversation", "position", "turn", "role", "text", fault.alias("fault"))


def _code(role: Column, fault: Column) -> Column:
    """The letter that :func:`.turn_edits.cheapest` reads."""
    initial = F.when(role.isin("s", "u", "a"), role).otherwise("-")
    return (F.when(fault.isin("blank", "duplicate"), "x")
            .when(fault == "truncated", F.translate(F.upper(initial), "-", "_")).otherwise(initial))


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [runs(c, r == 0) for r, c in zip(batch.column("run").to_pylist(), batch.column("codes").to_pylist())]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, _FOUND)], names=[*batch.schema.names, "found"])


def _choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        costs, audits, illegal, places = [], [], [], []
        for parts in batch.column("parts").to_pylist():
            cost, letters = joined([[tuple(f.values()) for f in p["found"]] for p in parts])
            roles = "".join(p["roles"] for p in parts)
            costs.append(cost)
            audits.append(letters)
            illegal.append(sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])))
            places.append([(None if i is None else i + 1, role) for i, role in applied("".join(p["codes"] for p in parts), letters)])
        yield pa.RecordBatch.from_arrays([batch.column("conversation"), pa.array(illegal, pa.int64()), pa.array(costs, pa.int64()),
                                          pa.array(audits, pa.string()), pa.array(places, _PLACES)],
                                         names=["conversation", "illegal", "cost", "audit", "places"])


def _plans(rows: DataFrame) -> DataFrame:
    """One row per conversation: the cost and letters of its edits, and the turns that they leave."""
    initial = F.substring("role", 1, 1)
    turn = F.struct("position", _code(initial, F.col("fault")).alias("code"),
                    F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("role"))
    ordered = F.sort_array(F.collect_list(turn))
    parts = (rows.groupBy("conversation", F.expr(f"(position - 1) div {RUN}").alias("run")).agg(ordered.alias("turns"))
             .select("conversation", "run", F.array_join("turns.code", "").alias("codes"), F.array_join("turns.role", "").alias("roles")))
    found = python_ready(parts).mapInArrow(_search, "conversation string, run long, codes string, roles string, "
                                           "found array<struct<begin int, end int, cost long, letters string>>")
    whole = found.groupBy("conversation").agg(F.sort_array(F.collect_list(F.struct("run", "codes", "roles", "found"))).alias("parts"))
    return whole.mapInArrow(_choose, "conversation string, illegal long, cost long, audit string, "
                            "places array<struct<position long, new_role string>>")


def _edited(rows: DataFrame, plans: DataFrame) -> DataFrame:
    places = plans.select("conversation", F.posexplode("places").alias("place", "edit")).select("conversation", "place", "edit.*")
    return places.join(rows, ["conversation", "position"], "left").select(
        "conversation", "place", "turn", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def _conv_id() -> Column:
    return F.when(F.col("conversation") != NO_ID, F.col("conversation")).cast("long").alias("conv_id")


def repair(turns: DataFrame) -> DataFrame:
    """The repaired turns: ``conv_id``, ``place`` (from 0), ``turn`` (null if inserted), ``role`` and ``text``."""
    rows = stored(_numbered(turns), "turns")
    return _edited(rows, _plans(rows)).select(_conv_id(), "place", "turn", "role", "text")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's ``role:text`` lines, read turn by turn."""
    last, digest = None, hashlib.sha256()

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"conversation": [last], "repaired_sha256": [digest.hexdigest()]})

    for batch in batches:
        for conversation, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if conversation != last:
                if last is not None:
                    yield row()
                last, digest = conversation, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
    if last is not None:
        yield row()


def repair_report(turns: DataFrame) -> DataFrame:
    """Per conversation: ``gaps`` (turn numbers that are missing), its faults, and the edits that repair it.

    ``illegal`` counts neighbours that are not system-user, user-assistant or assistant-user, ``audit`` has the edits'
    letters, and ``repaired_sha256`` covers the repaired ``role:text`` lines.
    """
    rows = stored(_numbered(turns), "turns")
    plans = stored(_plans(rows), "repairs")
    faults = rows.groupBy("conversation").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")])
    lines = _edited(rows, plans).repartition("conversation").sortWithinPartitions("conversation", "place")
    sums = python_ready(lines.select("conversation", "role", "text")).mapInArrow(_checksums, "conversation string, repaired_sha256 string")
    return (plans.join(faults, "conversation").join(sums, "conversation", "left")
            .select(_conv_id(), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
                    F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))
