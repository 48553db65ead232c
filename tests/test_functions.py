import sys
from datetime import UTC, date, datetime

from pyspark.sql import functions as F

from cartilha.functions.measures import weighted_literacy_rate
from cartilha.functions.numbers import as_double, clamp, parse_finite, parse_integer
from cartilha.functions.text import WHITE_SPACE, loose_label, state_code, strip
from cartilha.functions.times import to_utc, parse_instant, utc_day
from tests.support import collect_rows, settings, table


def assert_maps(spark, column_fn, cases: dict, input_type: str = "string") -> None:
    input_df = table(spark, f"x {input_type}", *[(value,) for value in cases])
    outputs = [
        value for (value,) in collect_rows(input_df.select(column_fn(F.col("x"))))
    ]
    assert dict(zip(cases, outputs, strict=True)) == cases


def test_whitespace_matches_unicode_definition():
    python_whitespace = {
        chr(code) for code in range(sys.maxunicode) if chr(code).isspace()
    }
    assert set(WHITE_SPACE) == python_whitespace - set("\x1c\x1d\x1e\x1f")


def test_strip_removes_only_leading_and_trailing_whitespace(spark):
    cases = {
        f"{WHITE_SPACE}São  João{WHITE_SPACE}": "São  João",
        "\t\n": "",
        None: None,
    }
    assert_maps(
        spark, strip, cases | {"\N{ZERO WIDTH SPACE}a": "\N{ZERO WIDTH SPACE}a"}
    )


def test_state_codes_and_labels_are_normalised(spark):
    assert_maps(spark, state_code, {" ro\n": "RO", "": "", None: None})
    spellings = [" MUNICÍPIO", "Munici\N{COMBINING ACUTE ACCENT}pio", "municipio"]
    assert_maps(spark, loose_label, dict.fromkeys(spellings, "municipio"))


def test_parse_integer_returns_null_for_malformed_or_overflowing_input(spark):
    invalid_cases = dict.fromkeys(["2024.0", "n/d", "", "2024\n", "9" * 20, None])
    assert_maps(spark, parse_integer, {"2024": 2024, "-7": -7} | invalid_cases)


def test_parse_finite_accepts_only_finite_decimals(spark):
    invalid_cases = dict.fromkeys(
        ["61,5", "NaN", "Infinity", "1e400", "1d", "0x1p3", ".", "", None]
    )
    assert_maps(
        spark, parse_finite, {"61.5": 61.5, "-3": -3.0, "1.5E2": 150.0} | invalid_cases
    )


def test_as_double_returns_null_for_nan_and_non_numeric_input(spark):
    df = table(spark, "x string", ("NaN",), ("n/a",), ("1.5",))
    assert collect_rows(df.select(as_double("x"))) == [(None,), (None,), (1.5,)]


def test_clamp_preserves_null(spark):
    cases = {-1.0: 0.0, 5.0: 5.0, 101.0: 100.0, None: None}
    assert_maps(spark, lambda value: clamp(value, 0.0, 100.0), cases, "double")


def test_parse_instant_defaults_to_utc_regardless_of_session_timezone(spark):
    noon = datetime(2026, 6, 1, 12)
    cases = {
        "2026-06-01T12:00:00": noon,
        "2026-06-01 12:00:00Z": noon,
        "2026-06-01T09:00:00-03:00": noon,
        "2026-06-01T17:30:00+05:30": noon,
        "2026-06-01T12:00:00.5": noon.replace(microsecond=500_000),
        "2026-06-01T12:00:00.000001": noon.replace(microsecond=1),
    }
    out_of_range = [
        "2026-02-30T12:00:00",
        "2026-06-01T24:00:00",
        "2026-06-01T12:00:00+25:00",
    ]
    unsupported_formats = [
        "01/06/2026 12:00",
        "ontem",
        "now",
        "2026",
        "12:00:00",
        "",
        None,
    ]
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert_maps(
            spark,
            parse_instant,
            cases | dict.fromkeys(out_of_range + unsupported_formats),
        )


def test_utc_day_rolls_over_at_midnight_utc(spark):
    cases = {
        datetime(2026, 6, 1, tzinfo=UTC): date(2026, 6, 1),
        datetime(2026, 5, 31, 23, 59, 59, 999_999, tzinfo=UTC): date(2026, 5, 31),
        datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC): date(1969, 12, 31),
    }
    assert_maps(spark, utc_day, cases, "timestamp")


def test_naive_datetime_is_treated_as_utc():
    assert to_utc(datetime(2026, 7, 1, 3)) == datetime.fromisoformat(
        "2026-07-01T00:00-03:00"
    )


def test_weighted_literacy_rate(spark):
    pupils_df = table(
        spark,
        "group string, proficiencia double, peso_aluno double",
        ("mixed", 743.0, 1.0),
        ("mixed", 742.99, 3.0),
        ("mixed", 800.0, None),
        ("mixed", None, 5.0),
        ("none literate", 700.0, 2.0),
        ("weightless", 800.0, 0.0),
        ("unweighted", 800.0, None),
    )
    rates = dict(collect_rows(pupils_df.groupBy("group").agg(weighted_literacy_rate())))
    assert rates == {
        "mixed": 25.0,
        "none literate": 0.0,
        "weightless": None,
        "unweighted": None,
    }
