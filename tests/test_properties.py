"""Property tests of the text formats: made-up values are formatted, parsed back and compared."""

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starlens.sources import feeds, keyed_text

AMOUNTS = st.decimals(min_value=Decimal("-99999999.99"), max_value=Decimal("99999999.99"), places=2,
                      allow_nan=False, allow_infinity=False)
TEXT = st.text(alphabet=st.characters(blacklist_characters="|\t\n\r", blacklist_categories=("Cs",)), max_size=12)


def _landed_amount(value: Decimal) -> str:
    """How the landing files write an amount: whole amounts plain, cents after a decimal comma."""
    whole, _, cents = f"{value:.2f}".partition(".")
    if cents == "00":
        return whole + ",1,"
    trimmed = cents.rstrip("0") if cents.endswith("0") else cents
    return f"{whole},{trimmed},1"


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(AMOUNTS, min_size=1, max_size=60))
def test_decimal_comma_amounts_parse_back(spark, amounts):
    lines = [f"{i},1,20250101,2,3,4,5,6,PURCHASE,{_landed_amount(a)}" for i, a in enumerate(amounts)]
    rows = [(i, "conversions", "f.csv", i + 1, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "line_id bigint, feed string, file_name string, line_no int, line string")
    got = {r.conversion_id: r.conversion_value for r in feeds.ingest_conversion_lines(df).collect()}
    assert got == dict(enumerate(amounts))


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(-2**62, 2**62), TEXT, TEXT, AMOUNTS), min_size=1, max_size=40))
def test_keyed_text_round_trips_any_text_without_delimiters(spark, scratch_dir, rows):
    import os
    import uuid

    df = spark.createDataFrame(rows, "user_id bigint, cohort_month string, country string, "
                                     "conversion_value decimal(18,2)")
    path = os.path.join(scratch_dir, uuid.uuid4().hex)
    keyed_text.write_keyed_text(df, ["user_id", "cohort_month", "country"], ["conversion_value"], path)
    back = keyed_text.read_keyed_text(spark, path, [("user_id", "bigint"), ("cohort_month", "string"),
                                                    ("country", "string")], [("conversion_value", "decimal(18,2)")])
    expected = sorted((u, c or None, k or None, v) for u, c, k, v in rows)
    assert sorted(back.collect(), key=repr) == sorted(expected, key=repr)
