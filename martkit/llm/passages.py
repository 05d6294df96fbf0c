"""Find passages that repeat across a corpus without comparing every window with every other.

A window is a fixed number of units (bytes or words).  Its anchor is the n-gram in it with the
smallest hash, so equal windows have equal anchors at equal places.  Neighbouring windows mostly share an anchor; such a run
is a segment.  Only anchors that occur in two places matter: their segments are
brought together by anchor, and a solver decides there which windows are equal.

A notice on very many pages has segments at its edges that share an anchor but differ in what stands beside the notice.  Segments
of an anchor in more than ``common`` texts are therefore cut into cells: neighbouring windows that lie alike around the anchor.  All windows
of a cell share a longer block, and that block takes the anchor's part, so different surroundings go to
different tasks while equal windows still meet.  Equal segments are put together before they leave their task.

Exact copies of a text are represented by the one with the smallest document id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm import text as tx

#: Segments are solved in batches of whole anchors with about this much content.
BATCH_BYTES = 1 << 18
#: Texts that may share an anchor before its segments are cut into cells.
COMMON = 4096


class Units(NamedTuple):
    """Units of consecutive documents: byte range and prefix sums of hashes; document i has units ``first[i]`` to ``first[i + 1] - 1``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    sums: np.ndarray


def byte_units(texts: tx.Texts) -> Units:
    at = np.arange(len(texts.data))
    return Units(at, at + 1, texts.offsets, tx.prefix_sums(texts.data.astype(np.uint64) + np.uint64(1)))


def word_units(texts: tx.Texts) -> Units:
    words = tx.find_words(texts)
    return Units(*words, tx.prefix_sums(tx.word_hashes(texts.data, words)))


class Windows(NamedTuple):
    """How windows are formed: their units, their length, and that of the n-grams that anchor them.

    An anchor in more than ``common`` texts has its segments cut into cells of up to ``cell`` windows.
    """

    units: Callable[[tx.Texts], Units]
    length: int
    gram: int
    cell: int
    common: int = COMMON


class Runs(NamedTuple):
    """Runs of neighbouring windows with one anchor: document, first window, number of windows, anchor and its place."""

    document: np.ndarray
    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    place: np.ndarray


def find_runs(units: Units, windows: Windows) -> Runs:
    length, gram = windows.length, windows.gram
    total = len(units.starts)
    if total < length:
        return Runs(*(np.zeros(0, np.int64),) * 3, np.zeros(0, np.uint64), np.zeros(0, np.int64))
    at = np.arange(total - gram + 1)
    grams = tx.range_hashes(units.sums, at, at + gram)
    # Hash above, place below: the smallest is the leftmost of the smallest hashes.
    low = (grams & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    span, wide = 1, length - gram + 1
    while 2 * span <= wide:
        low, span = np.minimum(low[:-span], low[span:]), 2 * span
    if span < wide:
        low = np.minimum(low[: len(low) - (wide - span)], low[wide - span :])
    size = np.diff(units.first)
    own = np.maximum(size - length + 1, 0)
    document = np.repeat(np.arange(len(size)), own)
    window = np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own) + np.repeat(units.first[:-1], own)
    place = (low[window] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    begins = np.flatnonzero(np.append(True, place[1:] != place[:-1])) if len(place) else np.zeros(0, np.int64)
    return Runs(document[begins], window[begins], np.diff(np.append(begins, len(place))), grams[place[begins]], place[begins])


def cut_cells(units: Units, windows: Windows, runs: Runs) -> Runs:
    """Cut runs where the distance from window to anchor enters another cell; what all possible windows of a cell share is its anchor."""
    far, near = runs.place - runs.start, runs.place - runs.start - runs.count + 1
    cells = far // windows.cell - near // windows.cell + 1
    of = np.repeat(np.arange(len(cells)), cells)
    cell = far[of] // windows.cell - (np.arange(len(of)) - np.repeat(np.cumsum(cells) - cells, cells))
    low = cell * windows.cell
    high = np.minimum(low + windows.cell, windows.length - windows.gram + 1) - 1
    place = runs.place[of]
    shared = tx.range_hashes(units.sums, place - low, place - high + windows.length)
    first, last = np.minimum(far[of], high), np.maximum(near[of], low)
    return Runs(runs.document[of], place - first, first - last + 1, tx.mix(shared + cell.astype(np.uint64)), place)


def _repeated_anchors(docs: DataFrame, windows: Windows) -> DataFrame:
    """(digest, anchors, common): the anchors of each text that also occur in another text, or twice in this one, and the common ones."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for part, texts in tx.slices(batch, "text"):
                digest = part.column("digest").to_numpy()
                runs = find_runs(windows.units(texts), windows)
                new = np.array([d not in seen and not seen.add(d) for d in digest.tolist()], bool)[runs.document]
                of, anchor = runs.document[new], runs.anchor[new].view(np.int64)
                order = np.lexsort((anchor, of))
                of, anchor = of[order], anchor[order]
                again = np.append(False, (of[1:] == of[:-1]) & (anchor[1:] == anchor[:-1]))[: len(of)]
                third = np.append(False, again[:-1])[: len(of)] & again
                # A second place in the same text counts as another text.
                yield pa.RecordBatch.from_arrays([pa.array(anchor[~third]), pa.array((digest[of] ^ again)[~third])], ["anchor", "digest"])

    anchors = docs.select("digest", "text").mapInArrow(emit, "anchor long, digest long")
    same = Window.partitionBy("anchor")
    spread = anchors.withColumns({"low": F.min("digest").over(same), "high": F.max("digest").over(same), "texts": F.count("*").over(same)})
    common = F.collect_set(F.when(F.col("texts") > windows.common, F.col("anchor")))
    return spread.where("low != high").groupBy("digest").agg(F.collect_set("anchor").alias("anchors"), common.alias("common"))


SEGMENT = "anchor long, doc_id {}, digest long, start long, count long, twice boolean, content binary"


def _has(part: pa.RecordBatch, column: str, runs: Runs) -> np.ndarray:
    """Whether each run's anchor is in its document's list."""
    wanted = part.column(column)
    of = np.repeat(np.arange(part.num_rows), np.diff(wanted.offsets.to_numpy()))
    return np.isin(tx.mix(runs.anchor) + runs.document.astype(np.uint64), tx.mix(wanted.flatten().to_numpy().view(np.uint64)) + of.astype(np.uint64))


def _segments(units: Units, windows: Windows, part: pa.RecordBatch) -> Runs:
    runs = find_runs(units, windows)
    runs = Runs(*(x[_has(part, "anchors", runs)] for x in runs))
    common = _has(part, "common", runs)
    if not common.any():
        return runs
    cells = cut_cells(units, windows, Runs(*(x[common] for x in runs)))
    return Runs(*(np.concatenate([x[~common], y]) for x, y in zip(runs, cells, strict=True)))


def _cut(docs: DataFrame, windows: Windows) -> DataFrame:
    """Segments of repeated anchors.  Of equal segments that a task meets, the first stands for all; the rest have no content.

    ``twice`` tells that a segment stands for several.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Earliest place so far of segments that some slice held more than once.
        earliest: dict[int, tuple] = {}
        for batch in batches:
            for part, texts in tx.slices(batch, "text"):
                units = windows.units(texts)
                document, start, count, anchor, _ = _segments(units, windows, part)
                last = start + count + windows.length - 1
                content = tx.mix(tx.range_hashes(units.sums, start, last) + anchor)
                rank = pc.rank(part.column("doc_id"), sort_keys="ascending", null_placement="at_start", tiebreaker="dense").to_numpy()
                digest = part.column("digest").to_numpy()
                order = np.lexsort((start - units.first[document], digest[document], rank[document], content))
                document, start, count, anchor, last, content = (x[order] for x in (document, start, count, anchor, last, content))
                own, at = digest[document], start - units.first[document]
                lead = np.append(True, content[1:] != content[:-1])[: len(content)]
                head = np.flatnonzero(lead)
                group = np.cumsum(lead) - 1
                # Rows that repeat a whole document are the same place.
                other = (own != own[head[group]]) | (at != at[head[group]]) if len(head) else lead
                twice = np.bincount(group, other, len(head))[group] > 0 if len(head) else lead
                stands = lead.copy()
                ids = part.column("doc_id")
                known = np.fromiter(earliest, np.uint64, len(earliest))
                for i in np.flatnonzero(lead & (twice | np.isin(content, known))).tolist():
                    name = ids[int(document[i])].as_py()
                    place = (name is not None, name if name is not None else 0, int(own[i]), int(at[i]))
                    before = earliest.get(int(content[i]))
                    if before is None or place < before:
                        earliest[int(content[i])] = place
                    elif place > before:
                        stands[i] = False
                raw = texts.data.tobytes()
                use = np.flatnonzero(lead | other)
                document, start, count, anchor, last, at, twice, stands = (x[use] for x in (document, start, count, anchor, last, at, twice, stands))
                spans = zip(units.starts[start].tolist(), units.ends[last - 1].tolist() if len(last) else [], stands.tolist(), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(anchor.view(np.int64)),
                        ids.take(pa.array(document)),
                        part.column("digest").take(pa.array(document)),
                        pa.array(at),
                        pa.array(count),
                        pa.array(twice),
                        pa.array([raw[a:b] if whole else None for a, b, whole in spans], pa.binary()),
                    ],
                    names=["anchor", "doc_id", "digest", "start", "count", "twice", "content"],
                )

    return docs.where("anchors is not null").select("doc_id", "digest", "text", "anchors", "common").mapInArrow(run, SEGMENT.format(kind))


def _whole_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted rows in tables of about ``BATCH_BYTES`` that never split an anchor."""
    held, size = [], 0
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            anchor = part.column("anchor").to_numpy()
            if size >= BATCH_BYTES:
                before = held[-1].column("anchor")[-1].as_py()
                new = np.flatnonzero(anchor != before)
                if len(new):
                    yield pa.Table.from_batches([*held, part.slice(0, new[0])])
                    held, size, part = [], 0, part.slice(new[0])
            held.append(part)
            size += len(tx.text_of(part.column("content")).data)
    if held:
        yield pa.Table.from_batches(held)


def _ranges(windows: Windows, start: np.ndarray, count: np.ndarray, covered: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Segment, start and end of the units under covered windows; ``covered`` has the windows of all segments in turn."""
    of = np.repeat(np.arange(len(count)), count)
    at = np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count) + start[of]
    of, at = of[covered], at[covered]
    begins = np.append(True, (of[1:] != of[:-1]) | (at[1:] != at[:-1] + 1))[: len(of)]
    ends = np.append(begins[1:], True)[: len(of)]
    return of[begins], at[begins], at[ends] + windows.length


def _solve(windows: Windows, classify: Callable[[tx.Texts, np.ndarray], np.ndarray], later_only: bool):
    """Decide which windows repeat.  Rows come by anchor, then in the order of their documents and places."""

    def solve(table: pa.Table) -> pa.RecordBatch:
        digest, start, count, anchor = (table.column(c).to_numpy() for c in ("digest", "start", "count", "anchor"))
        twice = table.column("twice").to_numpy()
        texts = tx.text_of(table.column("content"))
        units = windows.units(texts)
        content = tx.range_hashes(units.sums, units.first[:-1], units.first[1:])
        once = np.append(True, (digest[1:] != digest[:-1]) | (start[1:] != start[:-1]))
        _, first, same = np.unique(content, return_index=True, return_inverse=True)
        times = np.bincount(same, weights=once * (1 + twice), minlength=len(first))[same]
        lead = first[same] == np.arange(len(same))
        if not later_only:
            covered_whole = times > 1
        else:
            # Equal rows of one place repeat the first; they are no earlier text.
            covered_whole = ~lead & ((digest != digest[first[same]]) | (start != start[first[same]]))
        lead &= np.isin(anchor, anchor[lead][1:][anchor[lead][1:] == anchor[lead][:-1]])
        covered = np.repeat(covered_whole, count)
        rows = np.flatnonzero(lead)
        if len(rows):
            inside = np.repeat(lead, np.diff(texts.offsets))
            chosen = tx.Texts(texts.data[inside], np.concatenate([[0], np.cumsum(np.diff(texts.offsets)[rows])]))
            of = classify(chosen, count[rows])
            owner = np.repeat(np.arange(len(rows)), count[rows])
            if later_only:
                least = np.full(of.max() + 1, len(rows))
                np.minimum.at(least, of, owner)
                repeats = owner > least[of]
            else:
                repeats = np.bincount(of, weights=times[rows][owner])[of] > 1
            covered[np.repeat(lead, count)] |= repeats
        segment, a, b = _ranges(windows, start, count, covered)
        return pa.RecordBatch.from_arrays([pa.array(digest[segment]), pa.array(a), pa.array(b)], ["digest", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(solve, _whole_anchors(batches))

    return run


def mark_repeats(
    docs: DataFrame, windows: Windows, classify: Callable[[tx.Texts, np.ndarray], np.ndarray], *, later_only: bool, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Add ``copies`` and ``repeats`` to (doc_id, text).

    ``repeats`` lists unit ranges under windows that occur elsewhere, with ``later_only`` under those that also occur earlier:
    in a document with a smaller id, or before in the same one.  It is set for the first document of each text,
    where ``copies`` counts the text's documents; both are null for other copies.
    ``classify`` gets segments and their numbers of windows and returns a class for each window, equal for equal windows.
    """
    keyed = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("digest"), F.col(text).alias("text"))
    firsts = keyed.groupBy("digest").agg(F.min(F.struct("doc_id")).alias("first"), F.count_distinct("doc_id").alias("ids"), F.count_if(F.col("doc_id").isNull()).alias("nulls"))
    firsts = firsts.select("digest", "first.doc_id", (F.col("ids") + (F.col("nulls") > 0).cast("int")).alias("copies"))

    def beside(found: DataFrame) -> DataFrame:
        own = firsts.join(found, "digest", "left").alias("f")
        same = (F.col("k.digest") == F.col("f.digest")) & F.col("k.doc_id").eqNullSafe(F.col("f.doc_id"))
        return keyed.alias("k").join(own, same, "left").select("k.*", "f.copies", *(f"f.{c}" for c in found.columns if c != "digest"))

    segments = _cut(beside(_repeated_anchors(keyed, windows)), windows)
    inner = segments.where("content is null").select("digest", "start", (F.col("start") + F.col("count") + (windows.length - 1)).alias("end"))
    lead = segments.where("content is not null").repartition("anchor").sortWithinPartitions("anchor", "doc_id", "digest", "start")
    solved = lead.mapInArrow(_solve(windows, classify, later_only), "digest long, start long, end long")
    ranges = solved.unionByName(inner).groupBy("digest").agg(F.collect_list(F.struct("start", "end")).alias("repeats"))
    return beside(ranges)
