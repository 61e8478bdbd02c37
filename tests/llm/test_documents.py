"""Document operators on small made-up tables with nulls, empty texts, ties and repeated rows."""

import hashlib
import os
import random
import tracemalloc
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starlens.llm import packing, repeated_text
from starlens.llm.mixing import mix_sources
from starlens.llm.near_duplicates import likely, near_duplicates, with_ids
from starlens.llm.packing import pack_documents
from starlens.llm.quality import score_quality
from starlens.llm.repeated_text import without_repeats
from starlens.llm.sharding import interleaved_shards
from starlens.llm.toxicity import BUCKET_BITS, SIZES, score_toxicity, subwords

# The extra columns carry names that the operators use themselves.
SCHEMA = "doc_id long, text string, source string, size int, shard string, class_id long"


def _prose(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeéou", k=rng.randint(2, 8))) for _ in range(count))


@pytest.fixture(scope="module")
def rows():
    shared, near = _prose(1, 40), _prose(2, 300)
    texts = [None, "", "one", "one", near, near + " and more", _prose(3, 30) + " " + shared, shared + " " + _prose(4, 30),
             "la la " * 200, _prose(5, 5000), "\\ <|endoftext|> Ünï ٣", shared]
    return [(i, t, [None, "a", "b", "b"][i % 4], 1, "x", 9) for i, t in enumerate(texts)] + [(20, "one", "b", 1, "x", 9)] * 2


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_shards_have_equal_counts_and_gapless_slots(documents, rows):
    placed = interleaved_shards(documents, shards=4).collect()
    slots = [sorted(r.slot for r in placed if r.shard == s) for s in range(4)]
    assert all(s == list(range(len(s))) for s in slots) and max(map(len, slots)) - min(map(len, slots)) <= 1
    assert sorted(r.size for r in placed) == sorted(len((r[1] or "").encode()) + 1 for r in rows)


def test_mix_stays_within_three_copies_and_is_repeatable(documents):
    first, again = (sorted(mix_sources(documents).collect()) for _ in range(2))
    assert first == again and all(0 <= r["copies"] <= 3 for r in first)
    assert sum({r.target for r in first}) == pytest.approx(sum(r["size"] for r in first))


def test_small_and_large_sources_both_come_near_their_targets(spark):
    rng = random.Random(6)
    documents = spark.createDataFrame([(i, "w " * rng.randint(100, 500), "a" if i < 40 else "b") for i in range(110)],
                                      "doc_id long, text string, source string")
    mixed = mix_sources(documents, block=64).collect()
    taken = Counter()
    for r in mixed:
        taken[r.target] += r["size"] * r["copies"]
    assert len(mixed) == 110 and len(taken) == 2
    assert all(abs(words - target) <= 5 for target, words in taken.items())


def test_repeated_bytes_match_a_search_for_every_string(documents, rows):
    seen, expected = set(), {}
    for doc_id, text, *_ in rows[:12]:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = True
            seen.add(data[i:i + 100])
        expected[doc_id] = hashlib.sha256(np.frombuffer(data, np.uint8)[~gone].tobytes()).hexdigest()
    got = {r.doc_id: hashlib.sha256(bytes(r.kept)).hexdigest() for r in without_repeats(documents).collect()}
    assert {i: got[i] for i in expected} == expected


def test_near_duplicates_share_a_class(documents):
    classes = dict(near_duplicates(documents).collect())
    assert classes[4] == classes[5] == 4 and classes[2] == classes[3] == classes[20] == 2 and classes[0] == classes[1] == 0
    assert classes[6] == 6 and classes[7] == 7


def test_classes_of_edited_copies_match_a_comparison_of_all_pairs(spark):
    rng, original = random.Random(8), _prose(8, 150).lower().split()
    texts = []
    for i in range(90):
        words = list(original)
        for place in rng.sample(range(len(words)), i % 7):
            words[place] = f"edit{i}x{place}"
        texts.append(words)
    bags = [Counter(zip(*(words[k:] for k in range(5)))) for words in texts]
    expected = list(range(len(bags)))
    for a, b in combinations(range(len(bags)), 2):
        if (bags[a] & bags[b]).total() >= 0.8 * (bags[a] | bags[b]).total():
            low, high = sorted((expected[a], expected[b]))
            expected = [low if c == high else c for c in expected]
    documents = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    assert 1 < len(set(expected)) < len(bags)
    assert dict(near_duplicates(documents).collect()) == dict(enumerate(expected))


def test_rows_of_other_documents_are_dropped_before_the_join(spark):
    rows = spark.range(-20_000, 20_000).selectExpr("id AS doc_id", "CAST(id AS STRING) AS text")
    wanted = spark.range(-20_000, 20_000, 7).selectExpr("id AS doc_id")
    found = likely(rows, wanted.union(wanted)).collect()
    assert len(found) == len(set(found)) < 6_000
    expected = [(i, str(i)) for i in range(-20_000, 20_000, 7)]
    assert set(expected) <= set(found)
    kept = with_ids(rows, wanted)
    assert sorted(kept.collect()) == expected
    joins = [line for line in kept._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join " in line]
    assert ["strategy=broadcast" in line for line in joins] == [False, True]  # the last runs first


def test_packed_pieces_have_the_tokenizer_s_ids(documents, rows):
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    packed = pack_documents(documents, packing.default_tokenizer()).collect()
    texts = {r[0]: r[1] or "" for r in rows}
    for r in packed:
        ids = np.array(tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids + [0], "<u4")
        assert zlib.crc32(ids[r.start:r.start + r.length].tobytes()) == r.ids_crc32
    for sequence in {r.sequence_id for r in packed}:
        end = 0
        for r in sorted((r for r in packed if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 2048


def test_local_search_empties_a_bin_that_best_fit_leaves():
    lengths = np.array([6, 5, 5, 4, 3, 3, 2, 2])
    bins = packing.emptied(lengths, np.array([0, 1, 1, 2, 2, 2, 0, 3]), 10)
    assert len(set(bins)) == 3 and np.bincount(bins, lengths).max() <= 10


def test_local_search_sends_long_pieces_together_from_a_bin_with_many_short_ones():
    rest = [43, 306, 114, 234, 71, 294, 98, 271, 61, 291, 97, 266, 68, 310]
    lengths = np.array([2] * 41 + [50, 57, 29] + rest)
    bins = packing.emptied(lengths, np.array([0] * 44 + [i // 2 + 1 for i in range(14)]), 400)
    assert len(set(bins)) == 7 and np.bincount(bins, lengths).max() <= 400


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    for result in (interleaved_shards(none), mix_sources(none), near_duplicates(none), without_repeats(none),
                   pack_documents(none, packing.default_tokenizer())):
        assert result.isEmpty()


@pytest.mark.parametrize(("score", "label"), [(score_quality, "quality"), (score_toxicity, "toxic")])
def test_held_out_documents_have_half_the_errors_of_the_commoner_label(spark, data_root, score, label):
    documents, labels = (spark.read.parquet(os.path.join(data_root, "sf0.1", f"{t}.parquet")) for t in ("documents", "labels"))
    held = score(documents, labels).where("held_out").join(labels, "doc_id").select("predicted", label).collect()
    rare = min(np.mean([b == t for _, b in held]) for t in (0, 1))
    assert np.mean([a != b for a, b in held]) <= rare / 2


def test_quality_tells_texts_of_equal_shape_apart_by_their_wording(spark):
    # Made-up texts: lower-case words only, of two vocabularies.
    rng = random.Random(9)
    good, bad = ([f"{stem}{'abcdefghij'[i]}" for i in range(10)] for stem in ("clear", "spam"))
    rows = [(i, " ".join(rng.choices(bad if i % 2 else good, k=30)), 1 - i % 2) for i in range(400)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    held = score_quality(frame.select("doc_id", "text"), frame.select("doc_id", "quality")).where("held_out").collect()
    assert len(held) > 50 and all(r.predicted == 1 - r.doc_id % 2 for r in held)


def test_a_mix_with_very_long_documents_still_reaches_its_targets(spark, data_root):
    documents = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    taken = Counter()
    for r in mix_sources(documents).join(documents.select("doc_id", "source"), "doc_id").collect():
        taken[r.source, r.target] += r["size"] * r["copies"]
    assert len(taken) > 1 and all(abs(words - target) <= 0.005 * target for (_, target), words in taken.items())


def test_each_shard_has_the_mixture_of_the_corpus(spark):
    rows = [(i, "text", "a" if i % 3 == 0 else "b" if i % 7 else None) for i in range(1000)]
    placed = interleaved_shards(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    source, counts = {i: s for i, _, s in rows}, Counter()
    for r in placed:
        counts[source[r.doc_id], r.shard] += 1
    for name, total in Counter(source.values()).items():
        assert all(abs(counts[name, shard] - total / 8) <= 2 for shard in range(8))


def test_a_shard_of_repeated_passages_takes_little_memory():
    """Pairs of random pieces, made up for the test, that are equal but for their last byte."""
    size = repeated_text.SHARD_BYTES
    data = np.random.default_rng(1).integers(97, 123, size // 2, np.uint8).tobytes()
    rows = [(i // 1024, i // 1024 * 2 + twin, 0, data[i:i + 1024] + end, False)
            for i in range(0, len(data), 1024) for twin, end in enumerate((b"a", b"b"))]
    types = (pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.bool_())
    batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["anchor", "doc_id", "start", "bytes", "periodic"])
    tracemalloc.start()
    try:
        spans = [span for found in repeated_text._repeats(iter([batch])) for span in found.to_pylist()]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sorted(s["doc_id"] for s in spans) == list(range(1, len(rows), 2))
    assert {(s["begin"], s["end"]) for s in spans} == {(0, 1024)}
    assert peak < 80 * size


def test_subwords_are_distinct_in_each_text_and_sorted():
    # Made-up texts: none, empty, without words, repeated words, several bytes a letter, and more than is read in one run.
    texts = [None, "", " .,! ", "Ab ab AB abc", "na\u00efve caf\u00e9s", "one two-three  one", "longer text " * 30000, "x", None]
    expected = []
    for row, text in enumerate(texts):
        data = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in f" {(text or '').lower()} ".encode())
        grams = {data[i:i + n] for n in SIZES for i in range(len(data) - n + 1) if 32 not in data[i + 1:i + n - 1]}
        buckets = {(int.from_bytes(gram, "little") * 0x9E3779B97F4A7C15) % 2**64 >> 64 - BUCKET_BITS for gram in grams}
        expected += [(row, bucket) for bucket in sorted(buckets)]
    assert [*zip(*(x.tolist() for x in subwords(pa.array(texts))))] == expected
    assert [len(x) for x in subwords(pa.array([], pa.string()))] == [0, 0]
