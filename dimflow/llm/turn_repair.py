"""Repair of conversations whose turns are damaged, by the cheapest list of edits.

A sound conversation has an optional system turn and then pairs of a user and an
assistant turn, or no turn at all. Every row is first judged: *blank* (no sign but
ASCII white space), *duplicate* (role and text occurred earlier in the
conversation) or *truncated* (its last sign is none of ``. ! ?``). Edits:

====== ==== ====================================================
Keep   0    not for blank or duplicate rows
Rerole 2    the row becomes a user or assistant turn; not for blank or duplicate rows
Delete 3
Insert 2    an empty user or assistant turn, anywhere
====== ==== ====================================================

A truncated row that stays costs 1 more. Of equally cheap lists the one whose
initials come first in ASCII order is taken.

The search is Knuth's lightest derivation. An item says that the first ``i`` rows
are repaired and which role came last; an edit deduces an item from another. An
edit's cost and initial are appended to the item's ``(cost, audit)``, so values
never fall along a derivation, and an item is final when the agenda pops it.
The agenda runs on stretches of ``STRETCH`` rows, from every role that may come
before them; stretches combine by a deduction with two parts. Very long
conversations are cut into segments that different tasks summarise and repair.

Defined cases: a null text is blank, a null role is no role that may stay; rows
of one turn are taken by role, then text; null turns come first. Repeated rows are
duplicates of their first. A null conversation id is a conversation of its own.
Further columns of the input are left out.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.llm.row_batches import arrow_schema, batches_of, rows_of
from dimflow.operators.sequence import found_cuts, with_segments

STRETCH = 64  # rows per run of the agenda
SEGMENT_TURNS = 1 << 16  # mean rows per segment of a very long conversation
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1

# What came last: nothing, a system turn, a user turn, an assistant turn.
BEGIN, SYSTEM, USER, ASSISTANT = range(4)
SOUND_ENDS = (BEGIN, ASSISTANT)
KEPT_AFTER = {(BEGIN, "s"): SYSTEM, (BEGIN, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
MADE_AFTER = {BEGIN: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}

_BLANKS = " \t\n\x0b\f\r"
# For a part of a conversation: per role before it and role at its end the lightest (cost, audit).
Ways = dict[int, dict[int, tuple[int, object]]]


def fault_of(role: str, text: str, seen: set[bytes], seen_before: bool = False) -> str | None:
    """The first fault of a row, given what its conversation held before; notes the row in ``seen``."""
    digest = hashlib.md5(f"{len(role)}:{role}{text}".encode("utf-8", "surrogatepass")).digest()
    again = seen_before or digest in seen
    seen.add(digest)
    signs = text.rstrip(_BLANKS)
    if not signs:
        return "blank"
    if again:
        return "duplicate"
    return None if signs[-1] in ".!?" else "truncated"


@lru_cache(maxsize=1 << 14)
def lightest_edits(rows: tuple[tuple[str, str | None], ...], before: int, last: bool) -> dict[int, tuple[int, str]]:
    """Per role that may come last after ``rows`` its lightest ``(cost, audit)``, from the role ``before`` them.

    ``rows`` are initials of roles with their faults. Turns are inserted before
    rows, behind them only if ``last`` is set; then the search ends with the
    first sound end. Short conversations are much alike, so results are kept.
    """
    agenda: list[tuple[int, str, int, int]] = [(0, "", 0, before)]
    final: dict[tuple[int, int], tuple[int, str]] = {}
    while agenda:
        cost, audit, i, role = heapq.heappop(agenda)
        if (i, role) in final:
            continue
        final[i, role] = cost, audit
        if i == len(rows):
            if last and role in SOUND_ENDS:
                return {role: (cost, audit)}
            if last:
                heapq.heappush(agenda, (cost + INSERT, audit + "I", i, MADE_AFTER[role]))
            continue
        initial, fault = rows[i]
        heapq.heappush(agenda, (cost + INSERT, audit + "I", i, MADE_AFTER[role]))
        heapq.heappush(agenda, (cost + DELETE, audit + "D", i + 1, role))
        if fault not in ("blank", "duplicate"):
            extra = TRUNCATED if fault else 0
            heapq.heappush(agenda, (cost + REROLE + extra, audit + "R", i + 1, MADE_AFTER[role]))
            if (role, initial) in KEPT_AFTER:
                heapq.heappush(agenda, (cost + KEEP + extra, audit + "K", i + 1, KEPT_AFTER[role, initial]))
    return {role: value for (i, role), value in final.items() if i == len(rows)}


def combine(parts: list[Ways], before: int) -> tuple[dict[int, tuple[int, int]], list[dict[int, int]]]:
    """The lightest way through consecutive parts, from the role ``before`` them.

    Returns per last role its cost and its rank among the audits, and for every part
    which role came before it. Within one part no audit begins another one of
    equal beginnings, since turns are inserted before rows only; so audits
    compare part by part, and ranks stand for what came before.
    """
    best, steps = {before: (0, 0)}, []
    for ways in parts:
        found: dict[int, tuple[int, int, object, int]] = {}
        for role, (cost, rank) in best.items():
            for end, (more, audit) in ways[role].items():
                value = (cost + more, rank, audit, role)
                if end not in found or value[:3] < found[end][:3]:
                    found[end] = value
        ranks = {v: n for n, v in enumerate(sorted({v[1:3] for v in found.values()}))}
        best = {end: (v[0], ranks[v[1:3]]) for end, v in found.items()}
        steps.append({end: v[3] for end, v in found.items()})
    return best, steps


def way_back(steps: list[dict[int, int]], end: int) -> list[tuple[int, int]]:
    """Per part the roles before and after it, on the way that leads to ``end``."""
    out = []
    for step in reversed(steps):
        out.append((step[end], end))
        end = step[end]
    return out[::-1]


def _stretches(rows: list[tuple[str, str | None]], last: bool) -> list[Ways]:
    cuts = range(0, max(len(rows), 1), STRETCH)
    return [{role: lightest_edits(tuple(rows[i:i + STRETCH]), role, last and i == cuts[-1]) for role in range(4)} for i in cuts]


def sound_end(best: dict[int, tuple[int, int]]) -> int:
    return min((value, end) for end, value in best.items() if end in SOUND_ENDS)[1]


def cheapest_audit(rows: list[tuple[str, str | None]], before: int = BEGIN, end: int | None = None) -> str:
    """Initials of the cheapest edits between two roles; without ``end``, to a sound end."""
    if end is None and len(rows) <= STRETCH:
        return next(iter(lightest_edits(tuple(rows), before, True).values()))[1]
    parts = _stretches(rows, end is None)
    best, steps = combine(parts, before)
    return "".join(ways[a][b][1] for ways, (a, b) in zip(parts, way_back(steps, sound_end(best) if end is None else end)))


# ------------------------------------------------------------ over Spark

_EDIT = ("seg int, place long, turn long, fault string, edit string, cost int, given_role string, role string, text string")
_REPORT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")
_READ = ["conv_id", "seg", "before", "end", "seen_before", "turn", "role", "text"]


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[tuple], list[str | None], list[tuple[str, str | None]]]]:
    """Rows of each segment in order, their faults, and initials with faults."""
    for _, group in groupby(rows_of(batches), itemgetter(0, 1)):
        rows, seen = list(group), set()
        faults = [fault_of(r[6] or "", r[7] or "", seen, r[4]) for r in rows]
        yield rows, faults, [((r[6] or "")[:1], f) for r, f in zip(rows, faults)]


def _segment_ways(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per segment: cost and rank of every way through it."""
    batches, kind = _with_id_type(batches)
    return batches_of(((rows[0][0], rows[0][1], role, end, cost, rank)
                       for rows, _, initials in _segments(batches) for parts in [_stretches(initials, False)]
                       for role in range(4) for end, (cost, rank) in combine(parts, role)[0].items()),
                      arrow_schema("seg int, before int, end int, cost long, rank long", conv_id=kind))


def _segment_borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The role before every segment and the one at its end; the last segment's end stays open."""
    batches, kind = _with_id_type(batches)

    def run() -> Iterator[tuple]:
        for conv, group in groupby(rows_of(batches), itemgetter(0)):
            segs: list[int] = []
            parts: list[Ways] = []
            for _, seg, before, end, cost, rank in group:
                if not segs or segs[-1] != seg:
                    segs.append(seg)
                    parts.append({role: {} for role in range(4)})
                parts[-1][before][end] = cost, rank
            best, steps = combine(parts, BEGIN)
            # What a sound end still lacks is inserted behind the last row.
            lacks = {end: 0 if end in SOUND_ENDS else INSERT * (1 + (end == SYSTEM)) for end in best}
            way = way_back(steps, min(best, key=lambda e: (best[e][0] + lacks[e], best[e][1])))
            for i, (before, end) in enumerate(way):
                yield conv, segs[i], before, end if i < len(way) - 1 else None
    return batches_of(run(), arrow_schema("seg int, before int, end int", conv_id=kind))


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batches, kind = _with_id_type(batches)

    def run() -> Iterator[tuple]:
        for rows, faults, initials in _segments(batches):
            conv, seg, last, end = rows[0][:4]
            i = 0
            for place, edit in enumerate(cheapest_audit(initials, last, end)):
                if edit == "I":
                    last = MADE_AFTER[last]
                    yield conv, seg, place, None, None, edit, INSERT, None, ROLES[last], ""
                    continue
                turn, given, text = rows[i][5:]
                fault, role, i = faults[i], given, i + 1
                cost = DELETE if edit == "D" else TRUNCATED if fault else 0
                if edit == "K":
                    last = KEPT_AFTER[last, role[:1]]
                elif edit == "R":
                    last = MADE_AFTER[last]
                    role, cost = ROLES[last], cost + REROLE
                yield conv, seg, place, turn, fault, edit, cost, given, role, text
    return batches_of(run(), arrow_schema(_EDIT, conv_id=kind))


def _with_id_type(batches: Iterator[pa.RecordBatch]) -> tuple[Iterator[pa.RecordBatch], pa.DataType]:
    """The batches, and the type of their first column (null if there are none)."""
    first = next(batches, None)
    return (iter(()), pa.null()) if first is None else (chain([first], batches), first.schema.types[0])


def repair_turns(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per edit of every conversation, in the order of ``seg`` and ``place``.

    Columns: ``conv_id, seg, place, turn, fault, edit, cost, given_role, role, text``.
    The repaired conversation is what remains without the rows whose ``edit`` is ``D``.
    """
    rows = turns.select(F.col(conv_id).alias("conv_id"), F.col(turn).cast("long").alias("turn"),
                        F.col(role).alias("role"), F.col(text).alias("text"))
    kind = dict(rows.dtypes)["conv_id"]
    cuts = found_cuts(rows, "conv_id", "turn", SEGMENT_TURNS)
    if cuts is False:  # no conversation is long enough to be cut
        placed = rows.withColumns({"seg": F.lit(0), "seen_before": F.lit(False), "before": F.lit(BEGIN), "end": F.lit(None).cast("int")})
        return _in_order(placed).mapInArrow(_edits, f"conv_id {kind}, {_EDIT}")
    same = F.md5(F.to_json(F.struct(F.coalesce("role", F.lit("")).alias("r"), F.coalesce("text", F.lit("")).alias("t"))))
    placed = (with_segments(rows, "conv_id", "turn", cuts).withColumnRenamed("_sq_seg", "seg")
              .withColumns({"seg": F.coalesce("seg", F.lit(0)).cast("int"), "same": same}))
    long = F.broadcast(cuts.select("conv_id"))
    firsts = (placed.join(long, "conv_id", "left_semi").groupBy("conv_id", "same")
              .agg(F.min("seg").alias("first"), F.max("seg").alias("most")).where("first < most").drop("most"))
    placed = (placed.join(firsts, ["conv_id", "same"], "left")
              .withColumn("seen_before", F.coalesce(F.col("first") < F.col("seg"), F.lit(False))))
    ways = (_in_order(placed.join(long, "conv_id", "left_semi").withColumns({"before": F.lit(None), "end": F.lit(None)}))
            .mapInArrow(_segment_ways, f"conv_id {kind}, seg int, before int, end int, cost long, rank long"))
    borders = (ways.repartition("conv_id").sortWithinPartitions("conv_id", "seg")
               .mapInArrow(_segment_borders, f"conv_id {kind}, seg int, before int, end int"))
    placed = placed.join(borders, ["conv_id", "seg"], "left").withColumn("before", F.coalesce("before", F.lit(BEGIN)))
    return _in_order(placed).mapInArrow(_edits, f"conv_id {kind}, {_EDIT}")


def _in_order(rows: DataFrame) -> DataFrame:
    """The columns that segments are read with; each segment whole and in order."""
    return (rows.repartition("conv_id", "seg").sortWithinPartitions("conv_id", "seg", "turn", "role", "text")
            .select(*_READ))


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batches, kind = _with_id_type(batches)

    def run() -> Iterator[tuple]:
        for conv, edits in groupby(rows_of(batches), itemgetter(0)):
            counts = dict.fromkeys(("blank", "duplicate", "truncated", None), 0)
            illegal = total = distinct = 0
            low = high = last = None
            audit, sha, between = [], hashlib.sha256(), b""
            for _, _, _, turn, fault, edit, cost, given, role, text in edits:
                audit.append(edit)
                total += cost
                if edit != "D":
                    sha.update(between + f"{role or ''}:{text or ''}".encode("utf-8", "surrogatepass"))
                    between = b"\n"
                if edit == "I":
                    continue
                counts[fault] += 1
                initial = (given or "")[:1]
                illegal += last is not None and last + initial not in ("su", "ua", "au")
                last = initial
                if turn is not None and turn != high:
                    low, high, distinct = turn if low is None else low, turn, distinct + 1
            yield (conv, 0 if low is None else high - low + 1 - distinct, counts["blank"], counts["duplicate"], counts["truncated"],
                   illegal, total, "".join(audit), sha.hexdigest())
    return batches_of(run(), arrow_schema(_REPORT, conv_id=kind))


def repair_report(edits: DataFrame) -> DataFrame:
    """Per conversation of :func:`repair_turns`: gaps between turns, faults, cost, edits and a digest of the result.

    ``illegal`` counts neighbours whose roles may not follow each other. A
    digest has to read its conversation in order, so one task streams each
    conversation; it holds one batch of rows and one character per edit.
    """
    kind = dict(edits.dtypes)["conv_id"]
    return (edits.repartition("conv_id").sortWithinPartitions("conv_id", "seg", "place")
            .mapInArrow(_summaries, f"conv_id {kind}, {_REPORT}"))
