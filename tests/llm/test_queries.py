"""The corpus queries against plain Python over small tables, digests included."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from casavista.llm import merge_dropout, queries, token_files
from casavista.llm.words import mix

TEXTS = ["a <|endoftext|> b", "x  <|endoftext|>  y<|endoftext|>", None, "", "plain  text\nof two lines\nof two lines", "é 日本 😀",
         "# symbols & more $ < > | * %", " ".join(f"w{i % 7}" for i in range(60)), "same words " * 20, "one\none\n \n \none"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(3 * i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string") \
        .write.parquet(f"{folder}/documents.parquet")
    return folder


def test_token_files_hold_the_ids_of_the_library(spark, folder):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(token_files.tokenizer_file())
    start = 0
    for r, text in zip(queries.packed_token_ids(spark, folder).orderBy("doc_id").collect(), TEXTS, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    lengths = [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in TEXTS]
    assert {r.n_tokens for r in queries.token_length_totals(spark, folder).collect()} >= set(lengths)


def test_rule_measures_are_those_of_a_plain_count(spark, folder):
    for r in queries.rule_verdicts(spark, folder).collect():
        text = TEXTS[r.doc_id // 3] or ""
        words = [w for w in text.replace("\n", " ").split(" ") if w]
        windows = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        repeated = {j for k in range(len(words) - 7) if windows[tuple(words[k:k + 8])] > 1 for j in range(k, k + 8)}
        lines = [line for line in text.split("\n") if line.strip(" ")]
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
            len(repeated), failed)
        assert not (r.base_failed and r.kept)


def test_shards_state_the_size_and_digest_of_each_text(spark, folder):
    rows = queries.shard_assignment(spark, folder).collect()
    for r in rows:
        data = (TEXTS[r.doc_id // 3] or "").encode()
        assert (r.size, r.text_crc32, r.law) == (len(data) + 8, zlib.crc32(data), "rows")
    sizes = Counter(r.shard for r in rows)
    assert {(r.shard, r.slot) for r in rows} == {(s, k) for s, n in sizes.items() for k in range(n)}


def test_dropout_follows_a_plain_agenda():
    model = merge_dropout.MergeModel(merge_dropout.tokenizer_file("piece_bpe_32k.model"), dropout=0.3)
    words = ["internationalisation", "of", "the", "housekeeping", "é日本"] * 40
    keys = np.arange(len(words)).astype(np.uint64) * np.uint64(77)
    ids, first = model.encode(pa.array(words), keys)
    pairs = dict(zip(model.pair.tolist(), model.merged.tolist()))
    own = mix(keys ^ mix(np.zeros(len(keys), np.uint64) + np.uint64(model.seed)))
    for i, word in enumerate(words):
        symbols, _ = model._symbols([(" " + word).encode()])
        parts = [(at, s) for at, s in enumerate(symbols.tolist())]
        while True:
            merges = []
            for k in range(len(parts) - 1):
                result = pairs.get(parts[k][1] * model.size + parts[k + 1][1])
                if result is not None:
                    place = model._merge_hash(np.array([parts[k][0]]), np.array([result]))
                    if not model._skipped(own[i:i + 1], place)[0]:
                        merges.append((model.rank[result], k, result))
            if not merges:
                break
            _, k, result = min(merges)
            parts[k:k + 2] = [(parts[k][0], result)]
        assert ids[first[i]:first[i + 1]].tolist() == [s for _, s in parts]
