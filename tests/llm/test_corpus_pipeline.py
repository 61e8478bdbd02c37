"""Stages from raw documents to training sequences, on made-up documents whose ids are null or repeated."""

import random
from collections import Counter

import corpus_pipeline
from starlens.llm.mixing import mix_sources

SCHEMA = "doc_id long, source string, text string, n_chars long"


def _documents(spark, rows):
    return spark.createDataFrame([(i, source, text, len(text)) for i, source, text in rows], SCHEMA)


def test_mix_takes_each_row_as_often_as_decided_for_it_whatever_its_id(spark):
    rows = [(None if i % 3 == 0 else i % 5, "ab"[i % 2], f"w{i} " * (i % 7 + 1)) for i in range(60)]
    documents = _documents(spark, rows)
    mixed = corpus_pipeline.mix_to_targets(spark, documents, "")
    taken = Counter()
    for r in mixed.collect():
        taken[r.source] += len(r.text.split())
    targets = {"ab"[k]: t for k, t in enumerate(sorted({r.target for r in mix_sources(documents).collect()}))}
    assert mixed.columns == documents.columns and mixed.where("doc_id is null").count() > 0
    assert all(abs(taken[s] - targets[s]) <= 1 for s in targets)


def test_only_near_duplicates_go_whatever_their_ids(spark):
    rng = random.Random(3)
    texts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(60)) for _ in range(5)]
    rows = [(None, "a", texts[0]), (None, "a", texts[1]), (7, "a", texts[2]), (7, "a", texts[3]), (7, "a", texts[3]),
            (9, "a", texts[2]), (None, "a", texts[3]), (8, "a", texts[4])]
    kept = corpus_pipeline.keep_one_of_each_group(spark, _documents(spark, rows), "").collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter(zip([None, None, 7, 7, 8], texts))


def test_passages_are_cut_from_the_row_that_has_them_whatever_its_id(spark):
    rng = random.Random(4)
    own = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(20)) for _ in range(5)]
    shared = "".join(rng.choices("abcdefgh", k=150))
    rows = [(1, "a", own[0] + "1" + shared), (2, "a", own[1]), (2, "a", own[2] + "2" + shared), (None, "a", own[3] + "3" + shared),
            (None, "a", own[4])]
    left = corpus_pipeline.cut_repeated_passages(spark, _documents(spark, rows), "").collect()
    expected = [(1, own[0] + "1" + shared), (2, own[1]), (2, own[2] + "2"), (None, own[3] + "3"), (None, own[4])]
    assert Counter((r.doc_id, r.text) for r in left) == Counter(expected)
    assert all(r.n_chars == len(r.text) for r in left)


def test_toxic_rows_go_by_their_own_text_whatever_their_ids(spark, tmp_path):
    # Made-up documents: one vocabulary stands for toxic wording.
    rng = random.Random(5)
    fine, foul = ([f"{stem}{i}" for i in range(30)] for stem in ("garden", "slur"))
    labelled = [(i, "a", " ".join(rng.choices(foul if i % 2 else fine, k=40))) for i in range(400)]
    spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    odd = [(None, "a", labelled[1][2]), (None, "a", labelled[0][2]), (0, "a", labelled[1][2]), (500, "a", "")]
    documents = _documents(spark, labelled + odd).unionByName(spark.createDataFrame([(501, "a", None, None)], SCHEMA))
    kept = corpus_pipeline.drop_toxic(spark, documents, str(tmp_path))
    assert kept.columns == documents.columns
    expected = [(i, t) for i, _, t in labelled if i % 2 == 0] + [(None, labelled[0][2]), (500, ""), (501, None)]
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter(expected)


def test_packing_places_every_token_of_every_row(spark):
    rows = [(None, "a", "one two"), (1, "a", "one two"), (1, "a", "word " * 5000), (2, None, "")]
    packed = corpus_pipeline.pack_sequences(spark, _documents(spark, rows), "").collect()
    assert sorted(r.length for r in packed if r.doc_id != 1) == [1, 3] and sum(r.length for r in packed) == 3 + 3 + 5001 + 1


def test_stages_take_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, _documents(spark, []), str(tmp_path)).isEmpty()


def test_cuts_leave_replacement_characters_that_a_text_has_itself(spark):
    texts = ["a\ufffdb\x01b\x01é".encode() + "é".encode()[:1], "é".encode()[1:] + b"\x01a", b""]
    rows = spark.createDataFrame([(i, bytearray(t)) for i, t in enumerate(texts)], "i int, kept binary")
    found = rows.select("i", corpus_pipeline.whole_characters(rows.kept)).collect()
    assert [t for _, t in sorted(found)] == ["a\ufffdb\x01b\x01é", "\x01a", ""]
