"""Removal of long passages that occur anywhere else, byte for byte.

A suffix sort would show every repeated string as neighbours, but most
suffixes of a corpus are unlike any other.  So the text is first cut into
segments: neighbouring 200-byte windows that have their smallest 24-byte hash
at the same place.  Equal windows lie in segments that share the hashed part,
and equal segments are repeated as a whole.  Where segments agree in part, the
suffixes that start at the shared part are sorted: tasks exchange sorted,
front-coded runs, and a merge that knows common prefixes tells how far any two
agree behind the part; the bytes before it are compared directly.  When very
many segments share a part, those of their windows whose hash occurs again
are sorted as suffixes instead, which spreads over tasks and needs no pairs.
"""

from __future__ import annotations

import hashlib
import zlib
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import selection
from feedlens.llm.selection import few_or_joined
from feedlens.llm.suffix_runs import front_coded, merge_runs, prefix_lengths
from feedlens.llm.words import prefix_hashes, slices, span_hashes
from feedlens.session import work_path
from feedlens.sources.tables import read_table

#: Length of the repeated strings, and of the hashed parts that place segments.
WINDOW, PART = 200, 24
_PLACE_BITS = 28
#: Suffixes sorted into one run, and suffixes merged in one task, about.
RUN_ROWS, MERGE_ROWS = 20_000, 50_000
#: Hashes of windows sorted into one run, or merged in one task, about.
CODES = 1 << 20
#: Most segments with a common part that are compared in pairs.
GROUP = 256


def segments(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Segments of each text as arrays: text number, first window, number of
    windows, bytes before the part they share, its hash, hash of the segment."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    if len(data) < WINDOW:
        return tuple(np.zeros(0, t) for t in (int, int, int, int, np.uint64, np.uint64))
    prefix = prefix_hashes(data)
    starts = np.arange(len(data) - PART + 1)
    parts = span_hashes(prefix, starts, starts + PART)
    low = np.uint64((1 << _PLACE_BITS) - 1)
    least = (parts & ~low) | starts.astype(np.uint64)  # of equal hashes, the first place
    reach, goal = 1, WINDOW - PART + 1
    while reach < goal:  # least of `reach` neighbours, doubled until it spans a window
        step = min(reach, goal - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    place = (least & low).astype(np.int64)
    owner = np.searchsorted(ends, np.arange(len(place)), "right")
    inside = np.arange(len(place)) + WINDOW <= ends[owner]
    change = np.ones(len(place) + 1, bool)
    change[1:-1] = (place[1:] != place[:-1]) | (owner[1:] != owner[:-1]) | (inside[1:] != inside[:-1])
    cuts = np.flatnonzero(change)
    begin, width = cuts[:-1], np.diff(cuts)
    begin, width = begin[inside[begin]], width[inside[begin]]
    text_starts = ends - [len(t) for t in texts]
    return (owner[begin], begin - text_starts[owner[begin]], width, place[begin] - begin, parts[place[begin]],
            span_hashes(prefix, begin, begin + width + WINDOW - 1))


def _all_segments(docs: DataFrame) -> DataFrame:
    def cut(batches):
        for batch in batches:
            keys = np.array(batch.column(0).to_pylist(), np.int64)
            for begin, texts in slices(batch.column(1), 1 << 18):
                text, start, width, before, part, code = segments(texts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part.view(np.int64)), pa.array(code.view(np.int64)),
                     pa.array(keys[begin + text]), pa.array(start, pa.int32()), pa.array(width, pa.int32()),
                     pa.array(before, pa.int32())],
                    names=["part", "segment", "key", "start", "width", "before"])
    return docs.select("key", "text").mapInArrow(
        cut, "part long, segment long, key long, start int, width int, before int")


def _with_lists(docs: DataFrame, lists: DataFrame) -> DataFrame:
    """``docs`` joined by key with ``lists``, whose column ``found`` is an array.
    Texts without a list do not travel, and none do when the lists are short."""
    size = lists.agg(F.sum(F.size("found"))).first()[0] or 0
    if size <= selection.FEW:
        return docs.join(F.broadcast(lists), "key")
    return docs.join(few_or_joined(lists.select("key")), "key", "left_semi").join(lists, "key")


#: Bits of the values in a packed list entry; the first takes the rest.
_FIELDS = (8, 8, 1, 1)


def _packed(first, *others) -> Column:
    """Several small numbers as one, so that lists of them stay short."""
    value = F.col(first).cast("long")
    for column, bits in zip(others, _FIELDS):
        value = F.shiftleft(value, bits).bitwiseOR(F.col(column) if isinstance(column, str) else column)
    return value


def _unpacked(value: int) -> list[int]:
    out = []
    for bits in reversed(_FIELDS):
        out.append(value & ((1 << bits) - 1))
        value >>= bits
    return [value, *reversed(out)]


def _ranges(keys: np.ndarray, starts: np.ndarray, widths: np.ndarray) -> list[tuple[int, int, int]]:
    """(key, start, width) with ranges that touch or overlap made one."""
    order = np.lexsort((starts, keys))
    keys, starts, ends = keys[order], starts[order], (starts + widths)[order]
    out: list[list[int]] = []
    for key, start, end in zip(keys.tolist(), starts.tolist(), ends.tolist()):
        if out and out[-1][0] == key and start <= out[-1][2]:
            out[-1][2] = max(end, out[-1][2])
        else:
            out.append([key, start, end])
    return [(key, start, end - start) for key, start, end in out]


_RUN = pa.schema([("key", pa.int64()), ("start", pa.int32()), ("width", pa.int32()), ("merge", pa.int32()),
                  ("keys", pa.binary()), ("places", pa.binary()), ("left", pa.binary()), ("shared", pa.binary()), ("rest", pa.binary())])
_RUN_SQL = ("key long, start int, width int, merge int, keys binary, places binary, left binary, "
            "shared binary, rest binary")


def _window_runs(windows: list[tuple[bytes, int, int]], merges: int) -> list[dict]:
    """Sort windows (string, key, start) into a run for each merge task.

    Equal windows of a run are answered here (rows without a run) and only one
    goes on, so a passage that fills a third of the corpus is one string per
    run.  A start of -1 needs no answer: its segment is known to be repeated.
    """
    out, runs, answered = [], {}, [(np.zeros(0, int), np.zeros(0, int))]
    for window in windows:
        runs.setdefault(zlib.crc32(window[0]) % merges, []).append(window)
    for merge, run in runs.items():
        run.sort()
        strings = [w[0] for w in run]
        shared = prefix_lengths(strings)
        keys, starts = np.array([w[1] for w in run]), np.array([w[2] for w in run], np.int32)
        again = shared == WINDOW
        twin = again | np.append(again[1:], False)
        found = twin & (starts >= 0)
        answered.append((keys[found], starts[found].astype(int)))
        starts[twin] = -1
        first = np.flatnonzero(~again)
        out.append({"merge": merge, "keys": keys[first].tobytes(), "places": starts[first].tobytes(),
                    "shared": shared[first].astype(np.uint8).tobytes(),
                    "rest": pa.compress(front_coded([strings[k] for k in first], shared[first]), "zstd",
                                        asbytes=True)})
    keys, starts = map(np.concatenate, zip(*answered))
    return out + [{"key": key, "start": start, "width": width, "merge": key % merges}
                  for key, start, width in _ranges(keys, starts, np.ones(len(starts), int))]


def _suffix_runs(suffixes: list[tuple], merges: int) -> list[dict]:
    """Sort suffixes (string, bytes before it, key, place) into a run for each
    merge task; those with the same part go to the same one, numbered below 0."""
    out, runs = [], {}
    for suffix in suffixes:
        runs.setdefault(-1 - zlib.crc32(suffix[0][:PART]) % merges, []).append(suffix)
    for merge, run in runs.items():
        run.sort()
        strings = [s[0] for s in run]
        shared = prefix_lengths(strings)
        out.append({"merge": merge, "keys": np.array([s[2] for s in run]).tobytes(),
                    "places": np.array([s[3] for s in run], np.int32).tobytes(),
                    "left": b"".join([s[1] for s in run]), "shared": shared.astype(np.uint8).tobytes(),
                    "rest": pa.compress(front_coded(strings, shared), "zstd", asbytes=True)})
    return out


def _sorted_runs(docs: DataFrame, wanted: DataFrame, window_merges: int, suffix_merges: int) -> DataFrame:
    """Runs of the suffixes and windows of the wanted segments."""
    def sort(batches):
        windows, suffixes = [], []
        for batch in batches:
            for key, text, found in zip(*[batch.column(c) for c in range(3)]):
                raw, key = text.as_py().encode("utf-8", "replace"), key.as_py()
                for start, width, before, lone, many in map(_unpacked, found.as_py()):
                    if many:
                        windows += [(raw[at:at + WINDOW], key, at if lone else -1)
                                    for at in range(start, start + width)]
                    else:
                        right = raw[start + before:start + before + WINDOW]
                        suffixes.append((right.ljust(WINDOW, b"\0"), raw[start:start + before][::-1], key,
                                         (start, width, before, len(right), lone)))
                    if len(windows) >= RUN_ROWS:
                        yield pa.RecordBatch.from_pylist(_window_runs(windows, window_merges), _RUN)
                        windows = []
                    if len(suffixes) >= RUN_ROWS:
                        yield pa.RecordBatch.from_pylist(_suffix_runs(suffixes, suffix_merges), _RUN)
                        suffixes = []
        yield pa.RecordBatch.from_pylist(
            _window_runs(windows, window_merges) + _suffix_runs(suffixes, suffix_merges), _RUN)

    return _with_lists(docs, wanted).select("key", "text", "found").mapInArrow(sort, _RUN_SQL)


def _coded(run: dict) -> tuple[list[int], bytes]:
    """A run as its merge reads it."""
    shared = list(run["shared"])
    size = WINDOW * len(shared) - sum(shared)
    return shared, pa.decompress(run["rest"], size, "zstd", asbytes=True)


def _equal_windows(runs: list[dict]) -> list[tuple[int, int, int]]:
    """(key, start, 1) of the windows that occur in more than one run."""
    keys = [np.frombuffer(r["keys"], np.int64) for r in runs]
    starts = [np.frombuffer(r["places"], np.int32) for r in runs]
    found, before = [], None
    for run, index, shared in merge_runs(WINDOW, list(map(_coded, runs))):
        if shared == WINDOW:
            found += [before, (run, index)] if before else [(run, index)]
            before = None
        else:
            before = (run, index)
    return [(int(keys[r][i]), int(starts[r][i]), 1) for r, i in found if starts[r][i] >= 0]


def _agreeing(shared: list[int], places: np.ndarray, left: list[bytes]) -> list[tuple[int, int, int]]:
    """(member, start, width) for windows that one of a group of segments has
    in common with another.  ``shared`` has what each suffix shares with the one
    sorted before it, ``left`` the bytes before the suffixes, backwards."""
    m = len(places)
    deep = max(map(len, left))
    table = np.zeros((m, deep + 1), np.int16)
    for k, bytes_ in enumerate(left):  # a row's end differs from everything
        table[k, :len(bytes_)] = np.frombuffer(bytes_, np.uint8)
        table[k, len(bytes_):] = -1 - k
    shared = np.array(shared)
    out = []
    for k in range(m):
        start, width, before, right, lone = places[k].tolist()
        if not lone:
            continue
        behind = np.concatenate([np.minimum.accumulate(shared[k:0:-1])[::-1], [0],
                                 np.minimum.accumulate(shared[k + 1:])])
        behind = np.minimum(behind, np.minimum(places[:, 3], right))
        ahead = (table != table[k]).argmax(1)
        ahead[k] = 0
        # A window that begins i bytes before the part needs i bytes ahead, the rest behind.
        most, least = np.minimum(ahead, before), np.maximum(WINDOW - behind, before - width + 1)
        fits = (least <= most) & (np.arange(m) != k)
        marks = np.zeros(width + 1, int)
        np.add.at(marks, before - most[fits], 1)
        np.add.at(marks, before - least[fits] + 1, -1)
        inside = np.concatenate([[0], np.cumsum(marks[:-1]) > 0, [0]])
        edges = np.flatnonzero(np.diff(inside))
        out += [(k, start + a, b - a) for a, b in zip(edges[::2].tolist(), edges[1::2].tolist())]
    return out


def _partly_equal(runs: list[dict]) -> list[tuple[int, int, int]]:
    """(key, start, width) of the windows that segments with a common part share."""
    keys = [np.frombuffer(r["keys"], np.int64) for r in runs]
    places = [np.frombuffer(r["places"], np.int32).reshape(-1, 5) for r in runs]
    ends = [np.cumsum(p[:, 2]) for p in places]
    out, group, shared_ = [], [], []

    def settle():
        if len(group) > 1:
            left = [runs[r]["left"][ends[r][i] - places[r][i, 2]:ends[r][i]] for r, i in group]
            found = _agreeing(shared_, np.array([places[r][i] for r, i in group]), left)
            out.extend((int(keys[group[k][0]][group[k][1]]), start, width) for k, start, width in found)

    for run, index, shared in merge_runs(WINDOW, list(map(_coded, runs))):
        if shared < PART:
            settle()
            group, shared_ = [], []
        group.append((run, index))
        shared_.append(shared)
    settle()
    return out


def _merged(table: pa.Table) -> pa.Table:
    """Repeated windows that the runs of one merge task show."""
    rows = table.to_pylist()
    runs = [r for r in rows if r["keys"] is not None]
    found = [(r["key"], r["start"], r["width"]) for r in rows if r["keys"] is None]
    if runs:
        found += _equal_windows(runs) if runs[0]["merge"] >= 0 else _partly_equal(runs)
    found = _ranges(*np.array(found, np.int64).reshape(-1, 3).T)
    return pa.table({"key": pa.array([f[0] for f in found], pa.int64()),
                     "start": pa.array([f[1] for f in found], pa.int32()),
                     "width": pa.array([f[2] for f in found], pa.int32())})


def _window_codes(text: pa.Scalar, found: pa.Scalar) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and start of every window of a text's listed segments, and whether
    it needs an answer."""
    raw, parts = np.frombuffer(text.as_py().encode("utf-8", "replace"), np.uint8), []
    for start, width, _, lone, _ in map(_unpacked, found.as_py()):
        prefix, at = prefix_hashes(raw[start:start + width + WINDOW - 1]), np.arange(width)
        parts.append((span_hashes(prefix, at, at + WINDOW).view(np.int64), start + at, np.full(width, lone)))
    return tuple(map(np.concatenate, zip(*parts)))


def _repeated_codes(listed: DataFrame, merges: int) -> DataFrame:
    """``code``: hashes that several windows of the listed segments (key, text,
    found) have.  Tasks exchange sorted runs of their different hashes."""
    schema = pa.schema([("merge", pa.int32()), ("codes", pa.binary()), ("again", pa.binary())])

    def runs(batches):
        held, size = [], 0

        def run():
            codes, n = np.unique(np.concatenate(held), return_counts=True)
            merge = codes % merges
            return pa.RecordBatch.from_pylist(
                [{"merge": m, "codes": codes[merge == m].tobytes(), "again": codes[(merge == m) & (n > 1)].tobytes()}
                 for m in np.unique(merge).tolist()], schema)

        for batch in batches:
            for text, found in zip(batch.column(0), batch.column(1)):
                held.append(_window_codes(text, found)[0])
                size += len(held[-1])
                if size >= CODES:
                    yield run()
                    held, size = [], 0
        if size:
            yield run()

    def merged(table: pa.Table) -> pa.Table:
        codes, again = (np.frombuffer(b"".join(table[c].to_pylist()), np.int64) for c in ("codes", "again"))
        codes, n = np.unique(codes, return_counts=True)
        return pa.table({"code": np.union1d(codes[n > 1], again)})

    return listed.select("text", "found").mapInArrow(runs, "merge int, codes binary, again binary").groupBy(
        "merge").applyInArrow(merged, "code long")


def _crowded_windows(docs: DataFrame, crowded: DataFrame, stored) -> DataFrame:
    """``key, found``: the windows of ``crowded`` segments (key, start, width,
    lone) whose hash occurs again, listed as segments of one window.  No other
    window has an equal, so its string need not be exchanged.  The repeated
    hashes go to the tasks in parts of a bounded size."""
    lists = stored(crowded.groupBy("key").agg(
        F.collect_list(_packed("start", "width", F.lit(0), F.col("lone").cast("int"), F.lit(1))).alias("found"),
        F.sum("width").alias("windows")), "crowded")
    merges = 1 + (lists.agg(F.sum("windows")).first()[0] or 0) // CODES
    listed = _with_lists(docs, lists.select("key", "found")).select("key", "text", "found")
    again = stored(_repeated_codes(listed, merges), "again")
    parts = 1 + again.count() // max(1, selection.FEW)

    def chosen(part: int) -> DataFrame:
        codes = again.where(F.pmod("code", F.lit(parts)) == part).orderBy("code").toArrow()["code"].to_numpy()
        shared = docs.sparkSession.sparkContext.broadcast(codes)

        def choose(batches):
            codes = np.append(shared.value, 0)
            for batch in batches:
                out = []
                for key, text, found in zip(*[batch.column(c) for c in range(3)]):
                    own, starts, lone = _window_codes(text, found)
                    place = np.searchsorted(codes[:-1], own)
                    hit = (codes[place] == own) & (place < len(codes) - 1)
                    if hit.any():  # packed like the lists of segments
                        packed = (((starts[hit] << _FIELDS[0] | 1) << _FIELDS[1]) << 1 | lone[hit]) << 1 | 1
                        out.append({"key": key.as_py(), "found": packed})
                yield pa.RecordBatch.from_pylist(out, pa.schema([("key", pa.int64()), ("found", pa.list_(pa.int64()))]))

        return listed.mapInArrow(choose, "key long, found array<long>")

    return reduce(DataFrame.union, map(chosen, range(parts)))


def repeated_windows(docs: DataFrame, folder: str) -> DataFrame:
    """(key, start, width): runs of windows of ``docs`` (key, text) whose
    string starts anywhere else too."""
    spark = docs.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    cut = _all_segments(docs)
    common = stored(cut.groupBy("part").count().where("count > 1").select("part"), "common")
    likely = stored(cut.join(common, "part"), "likely")
    kinds = stored(likely.groupBy("part", "segment").agg(
        F.count("*").alias("n"), F.min(F.struct("key", "start", "width", "before")).alias("one")), "kinds")
    whole = likely.join(kinds.where("n > 1").select("part", "segment"), ["part", "segment"], "left_semi")
    mixed = kinds.groupBy("part").agg((F.count("*") > GROUP).alias("many"), F.count("*").alias("kinds"))
    unsure = kinds.join(mixed.where("kinds > 1"), "part").select("one.*", (F.col("n") == 1).alias("lone"), "many")
    crowded = _crowded_windows(docs, unsure.where("many"), stored)
    sparse = unsure.where("NOT many").groupBy("key").agg(F.collect_list(
        _packed("start", "width", "before", F.col("lone").cast("int"), F.lit(0))).alias("found"))
    lists = sparse.withColumn("suffixes", F.size("found")).unionByName(
        crowded.withColumn("windows", F.size("found")), allowMissingColumns=True)
    wanted = stored(lists.groupBy("key").agg(
        F.flatten(F.collect_list("found")).alias("found"), F.sum("windows").alias("windows"),
        F.sum("suffixes").alias("suffixes")), "wanted")
    rows = wanted.agg(F.sum("windows"), F.sum("suffixes")).first()
    merges = [1 + (n or 0) // MERGE_ROWS for n in rows]
    runs = _sorted_runs(docs, wanted.select("key", "found"), *merges)
    return whole.select("key", "start", "width").union(
        runs.groupBy("merge").applyInArrow(_merged, "key long, start int, width int"))


def remove_repeats(docs: DataFrame, with_text: bool = True) -> DataFrame:
    """Cut repeated 200-byte strings out of every text of ``docs`` (doc_id, text).

    Returns doc_id, n_bytes, n_removed, n_spans, kept_sha256 (of the bytes that
    are left) and, ``with_text``, text without characters that a cut has split.
    Every occurrence goes, the first included; strings are judged on the input.  A
    null text is empty.  Repeated rows are copies of each other.
    """
    folder = work_path(docs.sparkSession, "repeated_text")
    text = F.coalesce(docs["text"], F.lit(""))
    docs = docs.select(docs["doc_id"].cast("long"), text.alias("text"),
                       F.xxhash64(docs["doc_id"], text).alias("key"))

    def joined(batches):
        schema = pa.schema([("key", pa.int64()), ("found", pa.list_(pa.int64()))])
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                starts, widths = (np.array([f[c] for f in row["found"]]) for c in ("start", "width"))
                ranges = _ranges(np.full(len(starts), row["key"]), starts, widths)
                out.append({"key": row["key"], "found": [s << 32 | w for _, s, w in ranges]})
            yield pa.RecordBatch.from_pylist(out, schema)

    repeated_windows(docs.select("key", "text"), folder).groupBy("key").agg(
        F.collect_list(F.struct("start", "width")).alias("found")).mapInArrow(
        joined, "key long, found array<long>").write.parquet(f"{folder}/found")
    found = docs.sparkSession.read.parquet(f"{folder}/found")

    names = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    names += ", text string" if with_text else ""
    schema = pa.schema([(n.split()[0], pa.int64() if n.endswith("long") else pa.string())
                        for n in names.split(", ")])

    def without(raw: bytes, places: list[int]) -> tuple:
        edges = np.zeros(len(raw) + 1, np.int64)
        for start, width in [(p >> 32, p & (1 << 32) - 1) for p in places]:
            edges[min(start, len(raw))] += 1
            edges[min(start + width + WINDOW - 1, len(raw))] -= 1
        gone = np.cumsum(edges[:-1]) > 0
        kept = np.frombuffer(raw, np.uint8)[~gone].tobytes()
        spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        return (len(raw), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(),
                *([kept.decode("utf-8", "ignore")] if with_text else []))

    def cut(batches):
        for batch in batches:
            ids, places = batch.column(0).to_pylist(), batch.column(2)
            for begin, texts in slices(batch.column(1)):
                out = [(ids[k], *without(raw, places[k].as_py())) for k, raw in enumerate(texts, begin)]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)],
                                                 schema=schema)

    changed = _with_lists(docs, found).select("doc_id", "text", "found").mapInArrow(cut, names)
    same = docs.join(few_or_joined(found.select("key")), "key", "left_anti").select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"),
        F.lit(0).cast("long").alias("n_spans"), F.sha2("text", 256).alias("kept_sha256"),
        *(["text"] if with_text else []))
    return changed.union(same)


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document, as counts and a digest."""
    return remove_repeats(read_table(spark, root, "documents"), with_text=False)
