"""The run-length index and the byte deduplication against brute-force versions."""

from __future__ import annotations

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from casavista.llm import run_dedup
from casavista.llm.run_index import RunIndex

FIELDS = "doc_id long, text string, id string, anchor int, runs int"
grouped = st.lists(st.tuples(st.text("ab", min_size=1, max_size=20), st.integers(0, 2)), min_size=1, max_size=8)


@settings(max_examples=200, deadline=None)
@given(grouped, grouped)
def test_matching_statistics_are_the_longest_matches(indexed, streamed):
    strings = [t.encode() for t, _ in indexed + streamed]
    group = np.array([g for _, g in indexed + streamed])
    data, length = np.frombuffer(b"".join(strings), np.uint8), np.array([len(s) for s in strings])
    start, k = np.cumsum(length) - length, len(indexed)
    found = RunIndex(data, start[:k], length[:k], group[:k]).match_lengths(data, start[k:], length[k:], group[k:])
    expected = [max(m for m in range(len(t) - i + 1) if not m or any(t[i:i + m] in s for s, h in indexed if h == g))
                for t, g in streamed for i in range(len(t))]
    assert found.tolist() == expected


def test_strings_with_equal_ends_are_matched_in_full():
    for seed in range(12):
        draw = random.Random(seed)
        strings = ["".join(draw.choices("ab", k=draw.choice([7, 7, 7, 3]))).encode() for _ in range(90)]
        data, length = np.frombuffer(b"".join(strings), np.uint8), np.array([len(s) for s in strings])
        start, group, held = np.cumsum(length) - length, np.zeros(90, np.int64), b"\n".join(strings[:30])
        index = RunIndex(data, start[:30], length[:30], group[:30])
        found = index.match_lengths(data, start[30:], length[30:], group[30:])
        assert found.tolist() == [max(m for m in range(len(t) - i + 1) if t[i:i + m] in held)
                                  for t in strings[30:] for i in range(len(t))]


def _texts() -> list[str | None]:
    draw = random.Random(8)
    words = [f"w{i}é" for i in range(60)]
    base = [" ".join(draw.choices(words, k=150)) for _ in range(5)]
    passage = " ".join(draw.choices(words, k=12))
    texts = [*base, base[0], base[1][30:400], base[2][:200] + "x" + base[2][200:], base[3][::-1]]
    texts += [" ".join(draw.choices(words, k=9)) + passage + " ".join(draw.choices(words, k=9)) for _ in range(40)]
    texts += ["ab" * 90, "ab" * 40 + "c", "a" * 300, "a" * 49, "a" * 50, "b" + "a" * 49, None, "", "short", "日本語" * 30]
    texts += [base[4][i:i + 70] for i in range(0, 200, 13)]
    return texts + [" ".join(draw.choices(words, k=30_000)), *draw.sample(texts, 20)]


def _brute_force(texts: dict) -> dict:
    first: dict = {}
    for i in sorted(texts):
        for k in range(len(texts[i]) - 49):
            first.setdefault(texts[i][k:k + 50], i)
    out = {}
    for i, t in texts.items():
        gone = np.zeros(len(t) + 2, int)
        for k in range(len(t) - 49):
            if first[t[k:k + 50]] < i:
                gone[k + 1:k + 51] = 1
        edge = np.diff(gone)
        ranges = list(zip(np.flatnonzero(edge == 1).tolist(), np.flatnonzero(edge == -1).tolist()))
        out[i] = (len(t), ranges, bytes(b for b, g in zip(t, gone[1:]) if not g))
    return out


def test_repeats_of_earlier_documents_go(spark):
    texts = _texts()
    random.Random(2).shuffle(texts)
    docs = spark.createDataFrame([(3 * i, t, "x", 1, 2) for i, t in enumerate(texts)], FIELDS).repartition(4)
    found = {r.doc_id: (r.n_bytes, [tuple(x) for x in r.repeats], bytes(r.kept))
             for r in run_dedup.remove_repeated_bytes(docs).collect()}
    assert found == _brute_force({3 * i: (t or "").encode() for i, t in enumerate(texts)})


def test_small_chunks_and_blocks_give_the_same_marks(monkeypatch):
    import pyarrow as pa

    texts = [t or "" for t in _texts()]
    order = list(range(len(texts)))
    words = np.full(1 << (run_dedup.FILTER_BITS - 6), 2**64 - 1, np.uint64)

    def marked() -> set:
        rows = [pa.Table.from_batches(run_dedup._open_segments(pa.array(order[i:i + 20]), pa.array(texts[i:i + 20]),
                                                               words, 50, 24)) for i in range(0, len(texts), 20)]
        table = pa.concat_tables(rows).sort_by([("anchor", "ascending"), ("id", "ascending")])
        return {(r["id"], r["at"] + k) for batch in run_dedup._settle(table.to_batches(500), 50)
                for r in batch.to_pylist() for k in range(r["n"])}

    whole = marked()
    monkeypatch.setattr(run_dedup, "CHUNK_BYTES", 700)
    assert marked() == whole


def test_empty_tables_and_null_ids(spark):
    assert run_dedup.remove_repeated_bytes(spark.createDataFrame([], FIELDS)).count() == 0
    same = "the same text in two rows, and long enough to be found again"
    rows = spark.createDataFrame([(None, same, "", 0, 0), (None, same, "", 0, 0)], FIELDS)
    assert [bytes(r.kept).decode() for r in run_dedup.remove_repeated_bytes(rows).collect()] == [same, same]


def test_the_filter_holds_back_anchors_of_single_documents():
    import pyarrow as pa

    draw = random.Random(3)
    alone = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz ", k=20_000)) for _ in range(40)]
    texts = pa.array([*alone, alone[0], alone[1][:9_000] + "-" + alone[1][9_000:]])
    keys = pa.Table.from_batches([run_dedup._anchor_keys(texts[:21], 50, 24), run_dedup._anchor_keys(texts[21:], 50, 24)])
    parts = pa.concat_tables([run_dedup._repeated_anchors(keys.filter(pa.array([p == part for p in keys["part"].to_pylist()])))
                              for part in set(keys["part"].to_pylist())])
    shared, varied = (run_dedup._joined_filter(parts["part"], parts[c]) for c in ("shared", "varied"))
    rows = pa.Table.from_batches(run_dedup._open_segments(pa.array(range(42)), texts, shared, 50, 24, varied))
    single = sum(1 < i < 40 for i in rows["id"].to_pylist())
    assert single < 0.1 * 38 * 20_000 / 14
    assert sum(len(s or b"") > 0 for s in rows["segment"].to_pylist()) < 0.1 * 42 * 20_000 / 14
