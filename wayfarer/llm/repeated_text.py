"""Removal of passages that occur more than once, found with suffix arrays over shards of candidate text."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfarer.llm.tables import returning_memory, saved, with_row_ids

GRAM = 40  # bytes of an anchor
SHARD_BYTES = 1_000_000  # of text in one suffix array
SHARD_REGIONS = 500  # regions of one anchor in one shard
SHARDS_PER_RANGE = 8  # shards whose windows meet in one task for each range of digests
_LETTERS = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_STEPS = np.random.default_rng(8).integers(1, 1 << 63, 8, dtype=np.uint64) | np.uint64(1)


def _gram_hashes(data: np.ndarray, gram: int = GRAM) -> np.ndarray:
    """A 64-bit hash of the ``gram`` bytes from each position, joined from halves of doubling length."""
    parts, h, size, step = [], _LETTERS[data], 1, 0
    while True:
        if gram & size:
            parts.append((size, h))
        if 2 * size > gram:
            break
        h = (h[:-size] * _STEPS[step]) ^ (h[size:] >> np.uint64(29)) + h[size:]
        size, step = 2 * size, step + 1
    total, at = np.zeros(len(data) - gram + 1, np.uint64), 0
    for size, h in parts:
        total = (total ^ (total >> np.uint64(32))) * _STEPS[7] + h[at : at + len(total)]
        at += size
    return (total ^ (total >> np.uint64(31))) * _STEPS[6]


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each window of ``width`` values."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[: n - width + 1], ahead[width - 1 : n])


def anchor_runs(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The anchor of each window of ``length`` bytes: the smallest hash among the grams inside it.

    Equal windows have equal anchors wherever they are. Returns runs of windows
    with one anchor (first window, number of windows, anchor) and the hashes
    of all grams.
    """
    if len(data) < length:
        none = np.empty(0, np.int64)
        return none, none, none.astype(np.uint64), none.astype(np.uint64)
    grams = _gram_hashes(np.frombuffer(data, np.uint8))
    least = _least(grams, length - GRAM + 1)
    starts = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
    return starts, np.diff(starts, append=len(least)), least[starts], grams


def _anchors(length: int):
    """Runs of windows with one anchor, and how often a gram with the anchor's hash occurs in the document."""

    def run(batches):
        marked = np.zeros(1 << 16, bool)
        low = np.uint64(0xFFFF)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("row_id").to_pylist(), batch.column("text")):
                starts, windows, values, grams = anchor_runs(text.as_py().encode(), length)
                if not len(values):
                    continue
                own = (values & low).astype(np.int64)
                marked[own] = True
                near = grams[marked[(grams & low).astype(np.int64)]]
                marked[own] = False
                near.sort()
                times = np.searchsorted(near, values, "right") - np.searchsorted(near, values, "left")
                rows.append((np.full(len(starts), doc), values.view(np.int64), starts, windows, times))
            if rows:
                names = ["row_id", "anchor", "start", "windows", "times"]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*rows)], names)

    return run


def _regions(length: int):
    """The text that each run of windows covers, with a digest of it."""

    def run(batches):
        for batch in batches:
            rows = []
            for doc, text, runs in zip(batch.column("row_id").to_pylist(), batch.column("text"), batch.column("runs").to_pylist()):
                data = text.as_py().encode()
                for x in runs:
                    # A run is long only in text that repeats itself; pieces keep the regions short.
                    for at in range(x["start"], x["start"] + x["windows"], 2 * length):
                        size = min(2 * length, x["start"] + x["windows"] - at)
                        region = data[at : at + size + length - 1]
                        content = hashlib.blake2b(region, digest_size=16).digest()
                        rows.append((x["anchor"], content, doc, at, size, region))
                if len(rows) > 20_000:
                    yield _region_batch(rows)
                    rows = []
            if rows:
                yield _region_batch(rows)

    return run


REGION_SCHEMA = "anchor long, content binary, row_id long, start long, windows long, region binary"


def _region_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays(
        [pa.array(x, k) for x, k in zip(zip(*rows), kinds)],
        ["anchor", "content", "row_id", "start", "windows", "region"],
    )


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix array and ranks by Larsson-Sadakane refinement.

    Symbols are bytes, and above them end marks of which no two are equal and
    each is greater than those before it. Suffixes sorted by their first h
    symbols form groups. Each step sorts only the groups with more than one
    suffix, by the group of the suffix h symbols on, which doubles h.
    """
    n, h = len(symbols), 6
    key, marked = np.zeros(n, np.int64), np.zeros(n, bool)
    for i in range(h):
        symbol = np.append(symbols[i:], np.zeros(min(i, n), np.int64))[:n]
        key = (key << 9) | np.where(marked, 0, np.minimum(symbol, 256))
        marked |= symbol >= 256
    order = np.argsort(key)
    ended = np.flatnonzero(marked[order])  # end marks rise with the position, which settles ties between them
    tied = order[ended]
    order[ended] = tied[np.lexsort((tied, key[tied]))]
    heads = np.ones(n, bool)
    heads[1:] = (key[order[1:]] != key[order[:-1]]) | marked[order[1:]]
    # A group's rank is the place of its last suffix, so that it stays right while the group is split.
    firsts = np.flatnonzero(heads)
    rank = np.empty(n, np.int64)
    rank[order] = np.repeat(np.append(firsts[1:], n) - 1, np.diff(np.append(firsts, n)))
    while True:
        single = heads & np.append(heads[1:], True)
        places = np.flatnonzero(~single)
        if not len(places):
            return order, rank
        suffixes = order[places]
        group = rank[suffixes]
        following = np.where(suffixes + h < n, rank[np.minimum(suffixes + h, n - 1)], -1)
        sort = np.argsort(group * (n + 1) + following + 1)
        suffixes, group, following = suffixes[sort], group[sort], following[sort]
        order[places] = suffixes
        fresh = np.concatenate([[True], (group[1:] != group[:-1]) | (following[1:] != following[:-1])])
        heads[places] = fresh
        firsts = np.flatnonzero(fresh)
        lasts = np.append(firsts[1:], len(places)) - 1
        rank[suffixes] = np.repeat(places[lasts], np.diff(np.append(firsts, len(places))))
        h *= 2


def common_prefixes(symbols: np.ndarray, order: np.ndarray, rank: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Length that each suffix shares with the one before it in the suffix array (Kasai).

    The length falls by one at most from a position to the next. Regions are
    independent chains, so all of them advance together.
    """
    n = len(symbols)
    before = np.full(n, n, np.int64)
    before[order[1:]] = order[:-1]
    padded = np.append(symbols, -1)
    shared = np.zeros(n, np.int64)
    held = np.zeros(len(starts), np.int64)
    for step in range(int(sizes.max(initial=0))):
        going = np.flatnonzero(step < sizes)
        at = starts[going] + step
        other = before[at]
        k = np.maximum(held[going] - 1, 0)
        active = np.flatnonzero(other < n)
        k[other == n] = 0
        while len(active):
            a, b = at[active] + k[active], other[active] + k[active]
            same = (padded[np.minimum(a, n)] == padded[np.minimum(b, n)]) & (a < n) & (b < n)
            active = active[same]
            k[active] += 1
        held[going] = k
        shared[at] = k
    return shared


def repeated_windows(regions: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each region starts in their joined text, and whether the window from each position occurs again in it."""
    sizes = np.array([len(r) + 1 for r in regions], np.int64)
    starts = np.cumsum(sizes) - sizes
    joined = np.frombuffer(b"\0".join(regions) + b"\0", np.uint8).astype(np.int64)
    joined[starts + sizes - 1] = 256 + np.arange(len(regions))  # no match runs past the end of a region
    order, rank = suffix_array(joined)
    with_last = common_prefixes(joined, order, rank, starts, sizes)[order] >= length
    again = np.empty(len(joined), bool)
    again[order] = with_last | np.append(with_last[1:], False)
    return starts, again


def _spans(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def _search_shards(length: int):
    """Windows that occur again within their shard; for anchors in several shards also the digests of its windows."""

    def search(table: pa.Table) -> pa.RecordBatch:
        regions = table["region"].to_pylist()
        starts, again = repeated_windows(regions, length)
        rows, split = [], {}
        columns = (table[c].to_pylist() for c in ("anchor", "row_id", "start", "windows", "copies", "shards"))
        for region, at, anchor, row, start, windows, copies, shards in zip(regions, starts.tolist(), *columns):
            flags = again[at : at + windows]
            if copies == 1:
                rows += [(row, start + a, b - a, None, None, None, None) for a, b in zip(*(x.tolist() for x in _spans(flags)))]
            if shards > 1:
                own = split.setdefault((anchor, -(-shards // SHARDS_PER_RANGE)), {})
                for i, known in enumerate(flags.tolist()):
                    # Of a window that is settled already, other shards need to know only that it exists.
                    key = hashlib.blake2b(region[i : i + length], digest_size=16).digest()
                    own[key] = (-1, 0) if known or copies > 1 else (row, start + i)
        for (anchor, ranges), own in split.items():
            keys = np.frombuffer(b"".join(own), "S16")
            places = np.array(list(own.values()), np.int64)
            part = np.frombuffer(b"".join(own), ">u8")[::2].astype(np.float64) * (ranges / 2**64)
            for r in np.unique(part.astype(np.int64)).tolist():
                one = part.astype(np.int64) == r
                rows.append((None, None, None, anchor, r, keys[one].tobytes(), places[one].tobytes()))
        return _window_batch(rows)

    def run(batches):
        held, size = [], 0
        for batch in batches:
            groups = batch.column("anchor").to_numpy(), batch.column("shard").to_numpy()
            cuts = [0, *(np.flatnonzero((groups[0][1:] != groups[0][:-1]) | (groups[1][1:] != groups[1][:-1])) + 1), len(groups[0])]
            sizes = np.cumsum([0, *(len(r) for r in batch.column("region").to_pylist())]) if len(groups[0]) else [0]
            for a, b in zip(cuts[:-1], cuts[1:]):
                part = batch.slice(a, b - a)
                same = held and held[-1]["anchor"][-1] == part["anchor"][0] and held[-1]["shard"][-1] == part["shard"][0]
                if size > SHARD_BYTES and not same:
                    yield search(pa.Table.from_batches(held))
                    held, size = [], 0
                held.append(part)
                size += int(sizes[b] - sizes[a])
        if held:
            yield search(pa.Table.from_batches(held))

    return run


WINDOW_SCHEMA = "row_id long, start long, windows long, anchor long, key_range long, keys binary, places binary"


def _window_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * 7
    kinds = [pa.int64()] * 5 + [pa.binary()] * 2
    names = ["row_id", "start", "windows", "anchor", "key_range", "keys", "places"]
    return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds)], names)


def _merge_shards(table: pa.Table) -> pa.Table:
    """Look up the windows of an anchor's shards among each other by binary search, for one range of digests."""
    keys = np.frombuffer(b"".join(table["keys"].to_pylist()), "S16")
    places = np.frombuffer(b"".join(table["places"].to_pylist()), np.int64).reshape(-1, 2)
    ordered = np.sort(keys)
    again = np.searchsorted(ordered, keys, "right") - np.searchsorted(ordered, keys, "left") > 1
    found = places[again & (places[:, 0] >= 0)]
    found = found[np.lexsort((found[:, 1], found[:, 0]))]
    first = np.ones(len(found), bool)
    first[1:] = (found[1:, 0] != found[:-1, 0]) | (found[1:, 1] != found[:-1, 1] + 1)
    heads = np.flatnonzero(first)
    return pa.table(
        {"row_id": found[heads, 0], "start": found[heads, 1], "windows": np.diff(np.append(heads, len(found)))}
    )


def _whole_characters(data: bytes, start: int, end: int) -> tuple[int, int]:
    """The stretch with all bytes of the UTF-8 characters at its edges."""
    while 0 < start < len(data) and data[start] & 0xC0 == 0x80:
        start -= 1
    while end < len(data) and data[end] & 0xC0 == 0x80:
        end += 1
    return start, end


def _cut(length: int, whole_characters: bool):
    """Remove the bytes that the given windows cover."""

    def run(batches):
        for batch in batches:
            out = []
            for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist()):
                data = text.as_py().encode()
                kept, at, removed, n = [], 0, 0, 0
                for start, end in _joined(spans or [], length):
                    if whole_characters:
                        start, end = _whole_characters(data, start, end)
                        if n and start <= at:  # only parts of characters lay between
                            removed, at = removed + end - at, end
                            continue
                    kept.append(data[at:start])
                    removed, n, at = removed + end - start, n + 1, end
                kept.append(data[at:])
                out.append((len(data), removed, n, b"".join(kept)))
            size, removed, n, rest = zip(*out) if out else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("named"), *(pa.array(x, pa.int64()) for x in (size, removed, n)), pa.array(rest, pa.binary())],
                ["named", "n_bytes", "n_removed", "n_spans", "rest"],
            )

    return run


def _joined(spans: list[dict], length: int):
    """Covered stretches of bytes in order, where they touch or overlap as one."""
    start = end = None
    for x in sorted(spans, key=lambda x: x["start"]):
        if end is None or x["start"] > end:
            if end is not None:
                yield start, end
            start, end = x["start"], 0
        end = max(end, x["start"] + x["windows"] + length - 1)
    if end is not None:
        yield start, end


def remove_repeats(
    docs: DataFrame,
    length: int = 200,
    id_col: str = "doc_id",
    text_col: str = "text",
    others: tuple[str, ...] = (),
    whole_characters: bool = False,
) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that starts anywhere else as well.

    Texts are taken as UTF-8 and judged as they came in; matches never cross
    documents but may lie in one document and overlap. Returns one row per row
    of ``docs``: the id under its own name, the columns named in ``others``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``rest``, the other bytes joined. Null and short texts stay as they are.
    Ids may be null or repeat; columns not named are ignored, and those named
    may have any name but that of a result column. With
    ``whole_characters``, a character that a cut would split is removed whole,
    so that ``rest`` is valid UTF-8.

    Only text that can repeat reaches a suffix array. Each window of ``length``
    bytes has an anchor, the smallest hash among the grams inside it, so equal
    windows share it. Anchors are counted first. The regions of text around
    repeated ones are compared by digest, and those that are equal as a whole
    are settled. The rest goes to shards by anchor, each with its own suffix
    array; an anchor with very many different regions gets several shards,
    whose windows are then looked up among each other.
    """
    clashing = {"n_bytes", "n_removed", "n_spans", "rest"}.intersection([id_col, *others])
    if clashing:
        raise ValueError(f"the result has columns of its own named {', '.join(sorted(clashing))}")
    own = with_row_ids(docs, id_col).select(
        "row_id",
        F.struct(*[F.col("row")[c].alias(c) for c in [id_col, *others]]).alias("named"),
        F.coalesce(F.col("row")[text_col], F.lit("")).alias("text"),
    )
    texts = own.select("row_id", "text")
    anchors = saved(
        texts.mapInArrow(returning_memory(_anchors(length)), "row_id long, anchor long, start long, windows long, times long"),
        "anchors",
    )
    repeated = anchors.groupBy("anchor").agg(F.sum("times").alias("n")).filter("n > 1").select("anchor")
    runs = anchors.join(repeated, "anchor").groupBy("row_id").agg(F.collect_list(F.struct("anchor", "start", "windows")).alias("runs"))
    regions = saved(texts.join(runs, "row_id").mapInArrow(returning_memory(_regions(length)), REGION_SCHEMA), "regions")

    contents = saved(
        regions.groupBy("anchor", "content").agg(F.count("*").alias("copies"), F.min(F.struct("row_id", "start")).alias("first")),
        "contents",
    )
    whole = regions.join(contents.filter("copies > 1").select("anchor", "content"), ["anchor", "content"]).select(
        "row_id", "start", "windows"
    )
    kinds = contents.groupBy("anchor").agg(F.count("*").alias("kinds"), F.max("copies").alias("most")).filter("kinds > 1 or most = 1")
    open_regions = (
        contents.join(kinds, "anchor")
        .withColumn("shards", F.ceil(F.col("kinds") / SHARD_REGIONS))
        .select("first.row_id", "first.start", "copies", "shards", F.pmod(F.xxhash64("content"), "shards").alias("shard"))
    )
    shards = (
        regions.select("anchor", "row_id", "start", "windows", "region")
        .join(open_regions, ["row_id", "start"])
        .repartition("anchor", "shard")
        .sortWithinPartitions("anchor", "shard")
    )
    found = saved(shards.mapInArrow(returning_memory(_search_shards(length)), WINDOW_SCHEMA), "windows")
    merged = (
        found.filter("keys is not null")
        .select("anchor", "key_range", "keys", "places")
        .groupBy("anchor", "key_range")
        .applyInArrow(_merge_shards, "row_id long, start long, windows long")
    )
    spans = (
        whole.unionAll(found.filter("keys is null").select("row_id", "start", "windows"))
        .unionAll(merged)
        .groupBy("row_id")
        .agg(F.collect_list(F.struct("start", "windows")).alias("spans"))
    )
    counts = [T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans")]
    schema = T.StructType([own.schema["named"], *counts, T.StructField("rest", T.BinaryType())])
    cut = own.join(spans, "row_id", "left").select("named", "text", "spans").mapInArrow(returning_memory(_cut(length, whole_characters)), schema)
    return cut.select("named.*", "n_bytes", "n_removed", "n_spans", "rest")
