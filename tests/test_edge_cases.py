"""Edge cases of the operators on small tables built here. All rows are made up for the tests."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starlens.functions.text import clean_words
from starlens.plans import conversions, retail, text
from starlens.sources import delimited, feeds, keyed_text, sinks
from starlens.sources.text import scan_text_lines

FACT_DDL = ("conversion_id bigint, time_id int, date_id int, user_id bigint, pin_id bigint, campaign_id bigint, "
            "merchant_id bigint, category_id bigint, event_type_id string, conversion_value decimal(18,2), "
            "conversion_count bigint, event_ts timestamp, ingest_ts timestamp")
TS = dt.datetime(2025, 1, 1, 12, 0, 0)


def fact(cid, date_id=20250101, user=1, campaign=1, merchant=1, category=1, kind="PURCHASE", value="1.00",
         ingest=None, event=None):
    value = None if value is None else Decimal(value)
    return (cid, 0, date_id, user, 0, campaign, merchant, category, kind, value, 1, event or TS, ingest or TS)


def lines_df(spark, lines, feed="conversions"):
    rows = [(i + 1, feed, "f.csv", i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id bigint, feed string, file_name string, line_no int, line string")


def write_text(folder, name, text_body):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text_body)


# ----------------------------------------------------------------- feeds


def test_decimal_comma_amounts_are_repaired(spark):
    head = "1,2,20250101,3,4,5,6,7,PURCHASE,"
    lines = ["CONVERSION_ID,TIME_ID,DATE_ID,USER_ID,PIN_ID,CAMPAIGN_ID,MERCHANT_ID,CATEGORY_ID,EVENT_TYPE_ID,"
             "CONVERSION_VALUE,CONVERSION_COUNT,",
             head + "12,75,1", head + "30,1,", head + "8,5,1", head + "7,05,2", ""]
    rows = feeds.ingest_conversion_lines(lines_df(spark, lines)).orderBy("line_no").collect()
    assert [(r.conversion_value, r.conversion_count) for r in rows] == [
        (Decimal("12.75"), 1), (Decimal("30.00"), 1), (Decimal("8.50"), 1), (Decimal("7.05"), 2)]


def test_bad_feed_lines_are_quarantined_with_a_reason(spark):
    lines = ["1,2,20250101,,4,5,6,7,PAGE_VISIT,0,1,",      # empty user: accepted with null user
             "1,N/A,20250101,3,4,5,6,7,PURCHASE,0,1,",     # bad number
             "1,2,20250101,3,4,5",                          # truncated
             "1,2,20250101,3,4,5,6,7,PURCHASE,5,123,1",     # three decimals
             "   "]
    classified = feeds.classify_conversion_lines(lines_df(spark, lines))
    got = {r.line_no: (r.status, r.reason) for r in classified.collect()}
    assert got == {1: ("accepted", None), 2: ("rejected", "bad_value"), 3: ("rejected", "field_count"),
                   4: ("rejected", "bad_value"), 5: ("skipped", None)}
    accepted = feeds.accepted_conversions(classified).first()
    assert accepted.user_id is None


def test_snapshot_lines_parse_split_revenue_and_real_dates(spark):
    lines = ["DATE_ID,CAMPAIGN_ID,CATEGORY_ID,MERCHANT_ID,TOTAL_REVENUE,TOTAL_CONVERSIONS,SNAPSHOT_DATE,",
             "20250104,3009,11,2004,12,5,3,07/02/2025", "20250104,3009,11,2004,40,2,07/02/2025,",
             "20250104,3009,11,2004,40,2,31/02/2025,"]
    classified = feeds.classify_snapshot_lines(lines_df(spark, lines, "snapshots"))
    rows = {r.line_no: r for r in classified.collect()}
    assert rows[1].status == "skipped"
    assert (rows[2].total_revenue, rows[2].total_conversions, rows[2].snapshot_date) == (
        Decimal("12.50"), 3, dt.date(2025, 2, 7))
    assert rows[3].total_revenue == Decimal("40.00")
    assert (rows[4].status, rows[4].reason) == ("rejected", "bad_value")


def test_landing_folder_skips_the_header_of_every_file(spark, scratch_dir):
    header = "CONVERSION_ID,TIME_ID,DATE_ID,USER_ID,PIN_ID,CAMPAIGN_ID,MERCHANT_ID,CATEGORY_ID,EVENT_TYPE_ID,"
    header += "CONVERSION_VALUE,CONVERSION_COUNT,\n"
    land = os.path.join(scratch_dir, "landing")
    write_text(land, "a.csv", header + "1,2,20250101,3,4,5,6,7,PURCHASE,10,5,1\n\n")
    write_text(land, "b.csv", header + "2,2,20250101,3,4,5,6,7,PURCHASE,10,1,\nbroken\n")
    paths = feeds.ingest_conversion_folder(spark, land, os.path.join(scratch_dir, "out"))
    accepted = spark.read.parquet(paths["accepted"]).collect()
    rejected = spark.read.parquet(paths["rejected"]).collect()
    assert sorted(r.conversion_value for r in accepted) == [Decimal("10.00"), Decimal("10.50")]
    assert [(r.line_no, r.reason) for r in rejected] == [(3, "field_count")]


# --------------------------------------------------------- delimited sources


def test_csv_with_quoted_commas_keeps_columns_in_place(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "orders")
    write_text(folder, "part.csv", 'row_id,name,sales,quantity,profit\n1,"Desk, oak ""large""",10.5,2,-1.25\n')
    df = delimited.scan_csv(spark, folder, "row_id bigint, name string, sales decimal(18,4), quantity bigint, "
                                           "profit decimal(18,4)")
    row = df.first()
    assert row.name == 'Desk, oak "large"' and row.quantity == 2 and row.profit == Decimal("-1.2500")


def test_pipe_table_keeps_outer_spaces_and_drops_the_trailing_pipe(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "tbl")
    write_text(folder, "c.tbl", "1|Shopper#1| spaced comment |\n2|Shopper#2|plain|\n")
    df = delimited.scan_pipe_table(spark, folder, "key bigint, name string, comment string")
    assert df.columns == ["key", "name", "comment"]
    assert df.orderBy("key").first().comment == " spaced comment "


def test_ragged_rows_pick_fields_from_both_ends(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "ragged")
    write_text(folder, "a.csv", "id,name,sales,qty,\n1,Desk, oak,10.5,2,\n\n2,Chair,3,1,\n")
    df = delimited.scan_ragged_rows(spark, folder, {"id": 0}, {"sales": 2, "qty": 1})
    assert sorted((r.id, r.sales, r.qty) for r in df.collect()) == [("1", "10.5", "2"), ("2", "3", "1")]


# ----------------------------------------------------------------- keyed text


def test_keyed_text_round_trip_keeps_positions_of_nulls(spark, scratch_dir):
    rows = spark.createDataFrame([(1, None, "FR ", Decimal("1.50")), (2, "2024-01", "", None)],
                                 "user_id bigint, cohort_month string, country string, conversion_value decimal(18,2)")
    path = os.path.join(scratch_dir, "keyed")
    keyed_text.write_keyed_text(rows, ["user_id", "cohort_month", "country"], ["conversion_value"], path)
    back = keyed_text.read_keyed_text(spark, path, [("user_id", "bigint"), ("cohort_month", "string"),
                                                    ("country", "string")], [("conversion_value", "decimal(18,2)")])
    assert sorted(back.collect()) == [(1, None, "FR ", Decimal("1.50")), (2, "2024-01", None, None)]


def test_keyed_text_rejects_a_delimiter_inside_a_value(spark, scratch_dir):
    rows = spark.createDataFrame([(1, "a|b")], "user_id bigint, country string")
    with pytest.raises(Exception, match="contains a delimiter"):
        keyed_text.write_keyed_text(rows, ["user_id", "country"], [], os.path.join(scratch_dir, "bad"))


def test_keyed_text_reads_a_headerless_file_from_its_first_row(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "plain")
    write_text(folder, "part-0", "Sports|Spring Sale\t12.50\nHome|Fall\t3\n")
    df = keyed_text.read_keyed_text(spark, folder, [("category", "string"), ("campaign", "string")],
                                    [("value", "decimal(18,2)")])
    assert df.count() == 2 and df.orderBy("category").first().campaign == "Fall"


def test_run_folders_are_never_overwritten(spark, scratch_dir):
    df = spark.createDataFrame([("x",)], "v string")
    out = sinks.run_folder(os.path.join(scratch_dir, "wc-"), started=1_700_000_000)
    assert out.endswith("wc-1700000000")
    sinks.write_lines(df, F.col("v"), out)
    with pytest.raises(PySparkException):
        sinks.write_lines(df, F.col("v"), out)


# ------------------------------------------------------------- relational ops


def test_date_range_bounds_are_inclusive_and_optional(spark):
    facts = spark.createDataFrame([fact(i, d) for i, d in enumerate([20241231, 20250101, 20250102, 20250131,
                                                                      20250201])], FACT_DDL)

    def ids(lo, hi):
        return sorted(r.date_id for r in conversions.filter_date_range(facts, lo, hi).collect())

    assert ids(20250101, 20250131) == [20250101, 20250102, 20250131]
    assert len(ids(None, None)) == 5
    assert ids(20250101, 20250115) + ids(20250116, 20250131) == ids(20250101, 20250131)


def test_many_to_many_join_multiplies_and_drops_orphans_and_nulls(spark):
    facts = spark.createDataFrame([fact(1, campaign=7), fact(2, campaign=7), fact(3, campaign=8),
                                   fact(4, campaign=None)], FACT_DDL)
    camps = spark.createDataFrame([(7, "a", Decimal(1)), (7, "b", Decimal(2)), (7, "c", Decimal(3)),
                                   (9, "x", Decimal(4))], "campaign_id bigint, campaign_name string, budget decimal(18,2)")
    assert conversions.join_conversions_campaigns(facts, camps).count() == 6


def test_word_frequency_thresholds(spark):
    body = ["chat chats"] * 10 + ["zebra"] * 9
    lines = spark.createDataFrame([(i, "f", i, t) for i, t in enumerate(body)], "line_id bigint, file_name string, "
                                                                               "line_no int, line string")
    got = {r.word: r.word_count for r in text.word_frequency(lines).collect()}
    assert got == {"chats": 10}


def test_cleaning_drops_letters_outside_the_alphabet(spark):
    df = spark.createDataFrame([("Contrôle l'État",)], "line string")
    assert df.select(clean_words("line").alias("w")).first().w == ["contr", "le", "l", "état"]


@pytest.mark.parametrize("k,expected", [(2, ["a", "b"]), (0, ["a"]), (99, ["a", "b", "c", "d"])])
def test_top_k_ties_go_to_the_smaller_word(spark, k, expected):
    lines = spark.createDataFrame([(1, "f", 1, "b a c b a c d")], "line_id bigint, file_name string, line_no int, "
                                                                  "line string")
    assert [r.word for r in text.top_k_words(lines, k).collect()] == expected


def test_top_k_rejects_a_non_integer_k(spark):
    lines = spark.createDataFrame([(1, "f", 1, "a")], "line_id bigint, file_name string, line_no int, line string")
    with pytest.raises(ValueError):
        text.top_k_words(lines, 2.5)


def test_raw_tokens_of_an_indented_line(spark):
    lines = spark.createDataFrame([(1, "f", 1, "\t  Word word word,  ")], "line_id bigint, file_name string, "
                                                                          "line_no int, line string")
    got = {r.word: r.word_count for r in text.top_k_words(lines, 10).collect()}
    assert got == {"Word": 1, "word": 1, "word,": 1}


def test_text_keys_sort_by_utf8_bytes(spark):
    df = spark.createDataFrame([(k, k) for k in ["2", "10", "a", "Z", "é"]], "product_id string, order_id string")
    rows = retail.sort_product_ids_ascending(df).collect()
    assert [r.product_id for r in rows] == ["10", "2", "Z", "a", "é"]
    assert [r.position for r in rows] == [1, 2, 3, 4, 5]


def test_basket_and_line_summaries_differ_on_a_repeated_product(spark):
    df = spark.createDataFrame([("o1", "p1", 2), ("o1", "p1", 3)], "order_id string, product_id string, quantity bigint")
    basket = retail.order_basket_summary(df).first()
    lines = retail.order_line_summary(df).first()
    assert (basket.distinct_products, basket.total_quantity, lines.line_count) == (1, 5, 2)


def test_namesake_merchants_merge_in_the_merchant_report(spark):
    facts = spark.createDataFrame([fact(1, merchant=1, date_id=20251201), fact(2, merchant=2, date_id=20251207)],
                                  FACT_DDL)
    merchants = spark.createDataFrame([(1, "Shop", "FR"), (2, "Shop", "FR")],
                                      "merchant_id bigint, merchant_name string, country string")
    rows = conversions.merchant_revenue_report(facts, merchants).collect()
    assert [(r.merchant_name, r.total_revenue) for r in rows] == [("Shop", Decimal("2.00"))]


def test_category_and_campaign_names_stay_separate(spark):
    facts = spark.createDataFrame([fact(1, category=1, campaign=1, value="0"), fact(2, category=2, campaign=2)],
                                  FACT_DDL)
    cats = spark.createDataFrame([(1, "A B"), (2, "A")], "category_id bigint, category_name string")
    camps = spark.createDataFrame([(1, "C"), (2, "B C")], "campaign_id bigint, campaign_name string")
    rows = conversions.category_campaign_report(facts, cats, camps).collect()
    assert sorted((r.category_name, r.campaign_name, r.conversion_count) for r in rows) == [
        ("A", "B C", 1), ("A B", "C", 1)]


def test_cohort_counts_users_with_events(spark):
    facts = spark.createDataFrame([fact(1, user=1), fact(2, user=1), fact(3, user=2)], FACT_DDL)
    users = spark.createDataFrame([(1, "2024-01", "FR"), (2, "2024-01", "FR"), (3, "2024-01", "FR")],
                                  "user_id bigint, cohort_month string, country string")
    assert conversions.cohort_country_report(facts, users).first().distinct_users == 2


def test_empty_input_gives_an_empty_result_with_its_schema(spark):
    facts = spark.createDataFrame([], FACT_DDL)
    merchants = spark.createDataFrame([], "merchant_id bigint, merchant_name string, country string")
    report = conversions.merchant_revenue_report(facts, merchants)
    assert report.count() == 0
    assert report.columns == ["merchant_name", "country", "total_revenue"]


def test_blank_lines_add_nothing_to_word_counts(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "corpus")
    write_text(folder, "a.txt", "alpha beta\n\n   \nalpha\n")
    counts = {r.word: r.word_count for r in text.word_counts(scan_text_lines(spark, folder), 1).collect()}
    assert counts == {"alpha": 2, "beta": 1}


def test_text_helpers(spark):
    from starlens.functions.columns import join_leading, plain_decimal, strip_control, strip_prefix

    df = spark.createDataFrame([("\t x y \n", "C:name", "a|b|c", Decimal("-12.5"))],
                               "s string, t string, k string, d decimal(18,2)")
    row = df.select(strip_control("s").alias("s"), strip_prefix("t", "C:").alias("t"),
                    join_leading(F.split("k", "[|]"), "|").alias("k"), plain_decimal("d").alias("d")).first()
    assert tuple(row) == ("x y", "name", "a|b", "-12.50")


def test_line_numbers_run_across_input_splits(spark, scratch_dir):
    from starlens.sources.text import scan_numbered_lines

    folder = os.path.join(scratch_dir, "big")
    write_text(folder, "a.txt", "".join(f"line {i:05d} of the first file\n" for i in range(1, 3001)))
    write_text(folder, "b.txt", "only line\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = scan_numbered_lines(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    first = sorted((r.line_no, r.line) for r in rows if r.file_name.endswith("a.txt"))
    assert first == [(i, f"line {i:05d} of the first file") for i in range(1, 3001)]
    assert [(r.line_no, r.line) for r in rows if r.file_name.endswith("b.txt")] == [(1, "only line")]


def test_a_file_without_words_still_gets_a_distinct_count(spark):
    lines = spark.createDataFrame([(1, "a.txt", 1, "mot mots mot"), (2, "b.txt", 1, "  ... "), (3, "c.txt", 1, "")],
                                  "line_id bigint, file_name string, line_no int, line string")
    got = {r.file_name: r.distinct_words for r in text.approx_distinct_words(lines).collect()}
    assert got == {"a.txt": 2, "b.txt": 0, "c.txt": 0, None: 2}


def test_pair_counts_match_a_brute_force_count_across_chunks(spark):
    from itertools import combinations

    from starlens.operators.cooccurrence import item_pair_counts

    # Made-up incidence: one group with many items, repeats, a null item, groups in several chunks.
    rows = [(1, m) for m in range(12)] + [(2, 1), (2, 2), (2, 2), (3, 5), (3, 1), (4, None), (5, 7), (5, 11)]
    rows += [(g, g % 4) for g in range(6, 40)] + [(g, (g + 1) % 4) for g in range(6, 40)]
    df = spark.createDataFrame(rows, "grp long, item long")
    previous = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")   # groups straddle Arrow batches
    try:
        got = {(r.item_a, r.item_b): r.shared for r in item_pair_counts(df, "grp", "item", partitions=3, chunk=3)
               .collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", previous)
    by_group = {}
    for g, i in rows:
        if i is not None:
            by_group.setdefault(g, set()).add(i)
    expected = {}
    for items in by_group.values():
        for pair in combinations(sorted(items), 2):
            expected[pair] = expected.get(pair, 0) + 1
    assert got == expected


def test_the_cube_counts_each_user_once_in_every_group(spark):
    from itertools import product

    from starlens.plans.cube import conversion_cube

    # Made-up facts: rows without a user, merchant or category, repeated rows, and an id that a dimension has twice.
    rows = [(date, user, merchant, category, Decimal(n % 5) if n % 7 else None) for n, (date, user, merchant, category) in enumerate(
        product((20250131, 20250201, 20250228), (1, 2, 3, None), (1, 2, 3, None), (1, 2, None))) if n % 4 != 1] * 2
    countries, names = {1: ["DE"], 2: ["FR", "DE"], 3: [None]}, {1: ["a"], 2: ["b"]}
    expected = {}
    for date, user, merchant, category, value in rows:
        for values in product(countries.get(merchant, [None]), names.get(category, [None]), [date // 100]):
            for flags in product((True, False), repeat=3):
                group = expected.setdefault(flags + tuple(v if by else None for v, by in zip(values, flags)), ([], set()))
                group[0].append(value)
                group[1].add(user)
    got = conversion_cube(
        spark.createDataFrame(rows, "date_id int, user_id long, merchant_id long, category_id long, conversion_value decimal(18,2)"),
        spark.createDataFrame([(k, v) for k, vs in countries.items() for v in vs], "merchant_id long, country string"),
        spark.createDataFrame([(k, v) for k, vs in names.items() for v in vs], "category_id long, category_name string")).collect()
    assert {tuple(r)[:6]: tuple(r)[6:] for r in got} == {
        key: (sum(v for v in values if v is not None) if any(v is not None for v in values) else None, len(values), len(users - {None}))
        for key, (values, users) in expected.items()}
    assert len(got) == len(expected)
