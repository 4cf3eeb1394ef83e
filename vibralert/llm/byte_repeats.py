"""Removing long passages that an earlier document already holds.

A passage is a string of 50 bytes; it is removed wherever it also starts in a
document with a smaller id.  A suffix array would show this, but one over every
byte is far larger than the texts.  Here only some suffixes are sorted: in each
string of 50 bytes one place, its anchor, is picked by content alone (the
smallest hash of 24 bytes), so equal strings have equal anchors and neighbouring
strings mostly share one.

1. Anchors that no second document has are dropped, by exchanging short hashes.
2. Each block of documents sorts the suffixes at its other anchors, with what
   stands before them, into runs.  A run is front-coded: each suffix is sent as
   the length it shares with the one before and the rest.
3. Runs of all blocks are merged by loser trees that know how far each suffix
   agrees with the last one put out, and only compare what lies beyond.
4. Suffixes of one anchor end up side by side, so the smallest document that
   holds each string is read off; blocks get back which strings to remove.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vibralert.llm.row_keys import staged
from vibralert.llm.text_bytes import _BYTE_VALUES, _powers, byte_view, mix, small_slices
from vibralert.sources.tables import table_path
from vibralert.workers import ship_library

LENGTH, ANCHOR = 50, 24
SPREAD = LENGTH - ANCHOR + 1  # places in a string where its anchor can start
#: Sort key: the suffix, its length, what stands before it, that length.
WIDTH = LENGTH + 1 + SPREAD - 1 + 1
#: Bytes of text in one block of documents.
BLOCK_BYTES = 8_000_000


def anchors(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all strings of ``LENGTH`` bytes: (place, first and last string that has it, hash).

    Successive strings with the same anchor come as one entry; strings stay within a text.
    """
    none = np.zeros(0, np.int64)
    if len(raw) < LENGTH:
        return none, none, none, none.astype(np.uint64)
    up, down = _powers(len(raw) + 1)
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[raw] * up[: len(raw)], out=total[1:])
    count = len(raw) - ANCHOR + 1
    hashes = mix((total[ANCHOR:] - total[:count]) * down[:count])
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(count, dtype=np.uint64)  # ties: the first place
    width = 1
    while width * 2 <= SPREAD:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < SPREAD:
        least = np.minimum(least[: len(least) - (SPREAD - width)], least[SPREAD - width :])
    place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = np.ones(len(place), bool)
    for end in offsets[1:-1]:
        inside[max(0, end - LENGTH + 1) : end] = False
    strings = np.flatnonzero(inside)
    place = place[strings]
    new = np.ones(len(strings), bool)
    new[1:] = (place[1:] != place[:-1]) | (strings[1:] != strings[:-1] + 1)
    at = np.flatnonzero(new)
    last = np.concatenate([at[1:], [len(strings)]])[: len(at)] - 1
    return place[at], strings[at], strings[last], hashes[place[at]]


def _short(hashes: np.ndarray, ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """Range of each hash, and 31 further bits that tell hashes of a range apart."""
    return (hashes % np.uint64(ranges)).astype(np.int64), (mix(hashes) >> np.uint64(33)).astype(np.int64)


def _in_slices(raw: np.ndarray, offsets: np.ndarray, most: int = 1 << 20) -> Iterator[tuple]:
    """``anchors`` of many texts, some texts at a time so that its arrays stay small."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1)
        start = offsets[first]
        place, low, high, hashes = anchors(raw[start : offsets[end]], offsets[first : end + 1] - start)
        yield place + start, low + start, high + start, hashes
        first = end


def _send_hashes(ranges: int):
    """Per task and range: short hashes of the anchors of each document, with the document's block."""
    schema = pa.schema([("range", pa.int32()), ("blocks", pa.binary()), ("keys", pa.binary())])

    def packed(held: list) -> pa.RecordBatch:
        area, block, key = (np.concatenate(parts) for parts in zip(*held))
        order = np.lexsort(((block << 31) | key, area))
        area, block, key = area[order], block[order].astype(np.uint32), key[order].astype(np.uint32)
        cuts = np.flatnonzero(np.concatenate([[True], area[1:] != area[:-1]]))
        binary = lambda values: pa.array([v.tobytes() for v in np.split(values, cuts[1:])], pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(area[cuts], pa.int32()), binary(block), binary(key)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for part in small_slices(batches, most_bytes=1 << 20):
            raw, offsets = byte_view(part.column(part.schema.get_field_index("text")))
            place, _, _, hashes = anchors(raw, offsets)
            if not len(place):
                continue
            owner = np.searchsorted(offsets, place, side="right") - 1
            _, once = np.unique(hashes ^ mix(owner.astype(np.uint64)), return_index=True)
            area, key = _short(hashes[once], ranges)
            blocks = part.column(part.schema.get_field_index("block")).to_numpy(zero_copy_only=False).astype(np.int64)
            held.append((area, blocks[owner[once]], key))
            size += len(once)
            if size > 4_000_000:
                yield packed(held)
                held, size = [], 0
        if size:
            yield packed(held)

    return run


def _find_shared(key: tuple, rows: pa.Table) -> pa.Table:
    """Of one range: to each block, the hashes it has that a second document has too."""
    join = lambda name: np.concatenate([np.frombuffer(v.as_buffer(), np.uint32) for v in rows.column(name)])
    block, hashed = join("blocks"), join("keys")
    order = np.lexsort((block, hashed))
    block, hashed = block[order], hashed[order]
    same = hashed[1:] == hashed[:-1]
    shared = np.concatenate([same, [False]]) | np.concatenate([[False], same])
    pairs = np.unique((block[shared].astype(np.int64) << 32) | hashed[shared])
    block = pairs >> 32
    cuts = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1]])) if len(pairs) else pairs
    parts = np.split(pairs.astype(np.uint32), cuts[1:]) if len(pairs) else []
    number = len(parts)
    return pa.table(
        {
            "block": pa.array(block[cuts], pa.int64()), "range": pa.array([key[0].as_py()] * number, pa.int32()),
            "keys": pa.array([p.tobytes() for p in parts], pa.binary()), "masks": pa.nulls(number, pa.binary()),
        }
    )


class _Block:
    """Shared anchors of one block of documents, sorted by suffix within each range."""

    def __init__(self, documents: pa.Table, shared: pa.Table, ranges: int):
        self.raw, self.offsets = byte_view(documents.column("text"))
        ids = documents.column("doc_id").combine_chunks()
        self.ids = ids.fill_null(np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)
        known = [np.zeros(0, np.int64)]
        for area, keys in zip(shared.column("range").to_pylist(), shared.column("keys")):
            if keys.is_valid:
                known.append((np.int64(area) << 32) | np.frombuffer(keys.as_buffer(), np.uint32))
        known = np.sort(np.concatenate(known))
        found = []
        for place, low, high, hashes in _in_slices(self.raw, self.offsets):
            area, key = _short(hashes, ranges)
            wanted = (area << 32) | key
            at = np.minimum(np.searchsorted(known, wanted), max(len(known) - 1, 0))
            mine = known[at] == wanted if len(known) else np.zeros(len(wanted), bool)
            found.append(np.stack([place[mine], low[mine], high[mine], area[mine]]))
        self.place, self.low, high, self.area = np.concatenate(found, axis=1) if found else np.zeros((4, 0), np.int64)
        self.document = np.searchsorted(self.offsets, self.place, side="right") - 1
        keys = self._sort_keys(high + LENGTH)
        # By range, then suffix, then document; each step keeps the order of the ones before it.
        order = np.argsort(self.ids[self.document], kind="stable")
        order = order[np.argsort(keys[order], kind="stable")]
        order = order[np.argsort(self.area[order], kind="stable")]
        for name in ("place", "low", "area", "document"):
            setattr(self, name, getattr(self, name)[order])
        keys = keys[order]
        #: Equal suffixes of a range are one entry of its run; the first has the smallest document.
        self.first = np.ones(len(keys), bool)
        self.first[1:] = (keys[1:] != keys[:-1]) | (self.area[1:] != self.area[:-1])
        self.keys = keys[self.first]

    def _sort_keys(self, ends: np.ndarray) -> np.ndarray:
        """``WIDTH`` bytes for each anchor: its suffix and length, then what stands before it and that length."""
        keys = np.zeros((len(self.place), WIDTH), np.uint8)
        ahead, behind = ends - self.place, self.place - self.low
        for i in range(LENGTH):
            some = ahead > i
            keys[some, i] = self.raw[self.place[some] + i]
        for i in range(1, SPREAD):
            some = behind >= i
            keys[some, WIDTH - 1 - i] = self.raw[self.place[some] - i]
        keys[:, LENGTH], keys[:, WIDTH - 1] = ahead, behind
        return np.ascontiguousarray(keys).view(f"V{WIDTH}").ravel()


def _sorted_runs(ranges: int):
    """Of one block: a front-coded run of sorted suffixes for each range."""

    def run(key: tuple, documents: pa.Table, shared: pa.Table) -> pa.Table:
        columns = {name: [] for name in ("range", "block", "agree", "rest", "ids")}
        if documents.num_rows and shared.num_rows:
            block = _Block(documents, shared, ranges)
            area, ids = block.area[block.first], block.ids[block.document[block.first]]
            letters = block.keys.view(np.uint8).reshape(-1, WIDTH)
            for start, end in _stretches(area):
                own = letters[start:end]
                agree = np.zeros(end - start, np.uint8)
                agree[1:] = np.argmax(own[1:] != own[:-1], axis=1)
                columns["range"].append(int(area[start]))
                columns["block"].append(key[0].as_py())
                columns["agree"].append(agree.tobytes())
                columns["rest"].append(own[np.arange(WIDTH) >= agree[:, None]].tobytes())
                columns["ids"].append(ids[start:end].tobytes())
        types = [pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
        return pa.table({n: pa.array(v, t) for (n, v), t in zip(columns.items(), types)})

    return run


def _stretches(values: np.ndarray) -> list[tuple[int, int]]:
    """(start, end) of each stretch of equal values."""
    if not len(values):
        return []
    cuts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    return list(zip(cuts.tolist(), [*cuts[1:].tolist(), len(values)]))


def read_run(agree: bytes, rest: bytes) -> Iterator[tuple[int, bytes]]:
    """The keys of a front-coded run, each with the length it shares with the one before."""
    key, at = b"", 0
    for same in agree:
        end = at + WIDTH - same
        key = key[:same] + rest[at:end]
        at = end
        yield same, key


def merge_runs(runs: list[Iterator[tuple[int, bytes]]]) -> Iterator[tuple[int, bytes, int]]:
    """Merge sorted runs by a loser tree: (length shared with the key put out before, key, run).

    Each key in the tree carries how far it agrees with the last key put out.  Of
    two keys the one that agrees further is smaller; only when both agree equally
    far are they compared, from there on.
    """
    count = 1 << max(0, (len(runs) - 1).bit_length())
    losers: list = [None] * count
    winner = None

    def better(one, two):
        """The smaller of two entries, and the other with its agreement with the smaller one."""
        if one is None or two is None:
            return (two, one) if one is None else (one, two)
        if one[0] != two[0]:
            return (one, two) if one[0] > two[0] else (two, one)
        same = one[0]
        a, b = int.from_bytes(one[1][same:]), int.from_bytes(two[1][same:])
        agree = WIDTH - ((a ^ b).bit_length() + 7 >> 3)
        return (one, (agree, *two[1:])) if a <= b else (two, (agree, *one[1:]))

    def play(node: int):
        if node >= count:
            run = node - count
            head = next(runs[run], None) if run < len(runs) else None
            return head and (0, head[1], run)
        best, losers[node] = better(play(2 * node), play(2 * node + 1))
        return best

    winner = play(1)
    while winner is not None:
        yield winner
        run = winner[2]
        head = next(runs[run], None)
        entry, node = head and (*head, run), count + run >> 1
        while node:
            other = losers[node]
            if other is not None:
                if entry is None or other[0] > entry[0]:
                    entry, losers[node] = other, entry
                elif other[0] == entry[0]:
                    entry, losers[node] = better(entry, other)
            node >>= 1
        winner = entry


def _strings_to_remove(members: list[tuple[bytes, int]]) -> list[int]:
    """For suffixes of one anchor with their documents: which of their strings a smaller document has, as bits."""
    least: dict = {}
    if all(key == members[0][0] for key, _ in members):
        smallest = min(document for _, document in members)
        return [_all_strings(key) if smallest < document else 0 for key, document in members]
    strings = []
    for key, document in members:
        ahead, behind = key[LENGTH], key[-1]
        around = key[WIDTH - 1 - behind : WIDTH - 1] + key[:ahead]
        own = [around[i : i + LENGTH] for i in range(ahead + behind - LENGTH + 1)]
        strings.append(own)
        for string in own:
            if least.get(string, document) >= document:
                least[string] = document
    return [
        sum(1 << key[-1] - i for i, string in enumerate(own) if least[string] < document)
        for (key, document), own in zip(members, strings)
    ]


def _all_strings(key: bytes) -> int:
    """Bits of all strings of a suffix; bit i: the string that starts i bytes before the anchor."""
    return (1 << key[-1] + 1) - (1 << LENGTH - key[LENGTH])


def _merge_range(key: tuple, rows: pa.Table) -> pa.Table:
    """Merge the runs of one range; to each block, what to remove, in the order of its run."""
    blocks = rows.column("block").to_pylist()
    ids = [np.frombuffer(v.as_buffer(), np.int64).tolist() for v in rows.column("ids")]
    runs = [read_run(a.as_py(), r.as_py()) for a, r in zip(rows.column("agree"), rows.column("rest"))]
    masks: list[list[int]] = [[] for _ in blocks]
    members: list[tuple[bytes, int]] = []
    owners: list[int] = []

    def close() -> None:
        for run, mask in zip(owners, _strings_to_remove(members) if len(members) > 1 else [0]):
            masks[run].append(mask)
        members.clear()
        owners.clear()

    taken = [0] * len(blocks)
    for same, suffix, run in merge_runs(runs):
        if same < ANCHOR and members:
            close()
        members.append((suffix, ids[run][taken[run]]))
        owners.append(run)
        taken[run] += 1
    if members:
        close()
    return pa.table(
        {
            "block": pa.array(blocks, pa.int64()), "range": pa.array([key[0].as_py()] * len(blocks), pa.int32()),
            "keys": pa.nulls(len(blocks), pa.binary()), "masks": pa.array([np.array(m, np.uint32).tobytes() for m in masks], pa.binary()),
        }
    )


def _removed(ranges: int):
    """Of one block: each document's remaining bytes."""

    def run(key: tuple, documents: pa.Table, answers: pa.Table) -> pa.Table:
        raw, offsets = byte_view(documents.column("text"))
        change = np.zeros(len(raw) + 1, np.int32)
        if answers.num_rows:
            block = _Block(documents, answers, ranges)
            masks = {a: m.as_buffer() for a, m in zip(answers.column("range").to_pylist(), answers.column("masks")) if m.is_valid}
            area = block.area[block.first]
            mask = np.concatenate([np.frombuffer(masks[int(area[start])], np.uint32) for start, _ in _stretches(area)] or [np.zeros(0, np.uint32)])
            entry = np.cumsum(block.first) - 1
            ids = block.ids[block.document]
            letters = block.keys.view(np.uint8).reshape(-1, WIDTH)
            behind, ahead = letters[:, -1].astype(np.int64), letters[:, LENGTH].astype(np.int64)
            every = (1 << behind + 1) - (1 << LENGTH - ahead)
            own = np.where(ids > ids[np.flatnonzero(block.first)][entry], every[entry], mask[entry])
            starts = np.concatenate([block.place[(own >> before & 1) == 1] - before for before in range(SPREAD)])
            if len(starts):
                opened = np.bincount(starts, minlength=len(raw)).astype(np.int32)
                change[:-1] += opened
                change[LENGTH:] -= opened[: len(raw) + 1 - LENGTH]
        gone = np.cumsum(change[:-1]) > 0
        rows = []
        for start, end in zip(offsets[:-1], offsets[1:]):
            cut = gone[start:end]
            spans = int(cut[:1].sum() + (cut[1:] & ~cut[:-1]).sum())
            rows.append((int(end - start), int(cut.sum()), spans, raw[start:end][~cut].tobytes()))
        names = ["n_bytes", "n_removed", "n_spans", "kept"]
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        columns = {n: pa.array([row[i] for row in rows], t) for i, (n, t) in enumerate(zip(names, types))}
        return pa.table({"doc_id": documents.column("doc_id"), **columns})

    return run


def remove_repeats(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the remaining bytes ``kept`` of each row.

    ``doc_id`` is an integer; a null id counts as larger than all others, and rows with
    equal ids don't remove from each other.  Texts are judged as UTF-8 as they are
    given, so overlapping passages all go; a cut can fall inside a character, which is
    why ``kept`` is binary.  A null text is empty.
    """
    ship_library(documents.sparkSession)
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size) // BLOCK_BYTES + 1
    block = F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(blocks)).alias("block")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), block)

    answer = "block long, range int, keys binary, masks binary"
    hashes = texts.select("text", "block").mapInArrow(_send_hashes(blocks), "range int, blocks binary, keys binary")
    shared = staged(hashes.groupBy("range").applyInArrow(_find_shared, answer), "shared-anchors")
    runs = texts.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(
        _sorted_runs(blocks), "range int, block long, agree binary, rest binary, ids binary"
    )
    masks = runs.groupBy("range").applyInArrow(_merge_range, answer)
    result = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return texts.groupBy("block").cogroup(shared.union(masks).groupBy("block")).applyInArrow(_removed(blocks), result)


def repeat_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored document: bytes, bytes and spans removed, and the SHA-256 of what stays."""
    documents = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    return remove_repeats(documents).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
